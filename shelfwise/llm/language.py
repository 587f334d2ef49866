"""Language identification by fusing independent evidence.

A text's byte trigrams give a likelihood for each language, and one for none of
them: that of letters in no order.  To it are added
what the document declares about itself and a prior from where it comes from:
the languages seen on its host, smoothed by those of its domain, its address
suffix and the whole corpus.  Each level is a grouped aggregation of the
texts' own votes, so a host with few documents follows its domain, and short
texts follow their host.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.url_rules import host_of
from shelfwise.sources.workspace import new_work_dir

BUCKETS = 1 << 15
CHUNK = 2_000_000
HOST_PARTS = 16
# Letters in lower case; other ASCII characters say nothing about the language.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def language_code(declared: Column) -> Column:
    """``en`` from ``en``, ``EN-us`` or ``en_GB``; null from anything else."""
    code = F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})([-_].*)?$", 1)
    return F.when(code != "", code)


def letters_of(text: bytes | None) -> np.ndarray:
    """A text's words in lower case with a blank around each."""
    words = (text or b"").translate(_LETTERS).split()
    return np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)


def _bucket(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    mixed = (a.astype(np.uint32) * 0x1F0F + b) * 0x2C1B + c
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)


def trigrams(letters: np.ndarray) -> np.ndarray:
    """The hashed trigrams of a text's letters."""
    return _bucket(letters[:-2], letters[1:-1], letters[2:])


def unordered(counts: np.ndarray) -> np.ndarray:
    """Probabilities of trigram buckets if letters followed each other by
    chance, from the counts of all bytes.  A tenth is spread evenly, for letters
    that no labelled text has."""
    used = np.unique(np.frombuffer(_LETTERS, np.uint8))
    p = counts[used] / max(counts.sum(), 1)
    a, b, c = np.meshgrid(used, used, used, indexing="ij", sparse=True)
    chance = p[:, None, None] * p[:, None] * p
    return 0.9 * np.bincount(_bucket(a, b, c).ravel(), chance.ravel(), BUCKETS) + 0.1 / BUCKETS


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of trigram buckets, a column per language and a last
    one for texts in none of them."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, text: bytes | None) -> np.ndarray:
        """The text's log-likelihood under each language, then under none."""
        found = trigrams(letters_of(text))
        total = np.zeros(len(self.languages) + 1)
        for i in range(0, len(found), CHUNK):
            total += self.weights[found[i : i + CHUNK]].sum(axis=0, dtype=np.float64)
        return total


def fit_text_model(labelled: DataFrame, text_col: str, language: Column, least_texts: int = 5) -> TextModel:
    """Count the trigrams of all texts by their declared language.

    A code that fewer than ``least_texts`` texts declare is taken for a slip, not
    a language; in a small corpus, fewer than one in 200 texts.

    Each language is smoothed by letters in no order, so a trigram that it lacks
    speaks for no language; a twentieth at least, for the names and codes that
    any text may hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if code not in counts:
                    counts[code] = np.zeros(BUCKETS + 257, np.int64)
                letters = letters_of(text)
                found = trigrams(letters)
                if len(found) > BUCKETS // 4:
                    counts[code][:BUCKETS] += np.bincount(found, minlength=BUCKETS)
                else:
                    np.add.at(counts[code], found, 1)
                counts[code][BUCKETS:-1] += np.bincount(letters, minlength=256)
                counts[code][-1] += 1
        for code, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([code] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at])], names=["code", "bucket", "n"]
            )

    rows = labelled.select(labelled[text_col].cast("binary").alias("text"), language.alias("code")).where("code IS NOT NULL AND text IS NOT NULL")
    # One number for each code and bucket or byte at most, then the number of texts.
    found = rows.mapInArrow(count, "code string, bucket int, n long").groupBy("code", "bucket").agg(F.sum("n").alias("n")).toPandas()
    texts = found[found["bucket"] == BUCKETS + 256].set_index("code")["n"]
    languages = sorted(texts.index[texts >= min(least_texts, texts.sum() / 200)])
    found = found[found["code"].isin(languages) & (found["bucket"] < BUCKETS + 256)]
    table = np.zeros((BUCKETS + 256, len(languages)))
    table[found["bucket"], np.searchsorted(languages, found["code"])] = found["n"]
    none = unordered(table[BUCKETS:].sum(axis=1))[:, None]
    table = table[:BUCKETS] + np.maximum(BUCKETS / 2, table[:BUCKETS].sum(axis=0) / 20) * none
    return TextModel(languages, np.log(np.hstack([table / table.sum(axis=0), none])).astype(np.float32))


def _host_priors(votes: DataFrame, n_choices: int, strength: float) -> DataFrame:
    """(host, prior): smoothed shares of the choices (the languages, then none)
    that texts of a host, its domain, its suffix and the corpus voted for.  A
    level with no other texts than the one above adds nothing and is skipped."""
    names = [f"n{i}" for i in range(n_choices)]
    sums = [F.sum(n).alias(n) for n in names]
    hosts = votes.groupBy("host").agg(*[F.sum((F.col("vote") == i).cast("long")).alias(n) for i, n in enumerate(names)])
    hosts = hosts.select("*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    seen = [(total[n] or 0) + 1 for n in names]
    everywhere = F.array(*[F.lit(s / sum(seen)) for s in seen])

    votes_here = functools.reduce(lambda a, b: a + b, map(F.col, names))

    def smoothed(above: Column) -> Column:
        return F.zip_with(F.array(*names), above, lambda c, p: (c + p * strength) / (votes_here + strength))

    def below(level: DataFrame, name: str, upper: DataFrame, key: str) -> DataFrame:
        prior = F.when(votes_here == F.col("votes_above"), F.col("above")).otherwise(smoothed(F.col("above")))
        return level.join(upper, key).select(name, prior.alias("prior"), votes_here.alias("n"))

    def handed_down(level: DataFrame, name: str) -> DataFrame:
        return level.select(name, F.col("prior").alias("above"), F.col("n").alias("votes_above"))

    by_suffix = suffixes.select("suffix", smoothed(everywhere).alias("prior"), votes_here.alias("n"))
    by_domain = below(domains, "domain", handed_down(by_suffix, "suffix"), "suffix")
    return below(hosts, "host", handed_down(by_domain, "domain"), "domain").drop("n")


def identify_languages(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    declared: Column,
    host: Column,
    model: TextModel | None = None,
    trust: float = 0.9,
    strength: float = 20.0,
    overlap: float = 0.3,
) -> DataFrame:
    """The most probable language of every row of ``docs``.

    ``declared`` is the language that the document names (null if none) and
    ``host`` where it comes from; ``trust`` is the probability that a
    declaration is right, ``strength`` how many documents a prior counts for,
    and ``overlap`` discounts trigrams for sharing bytes.  Without a ``model``
    one is fitted on all declared languages.  Returns the id, ``text_key`` (a
    hash of the text), ``language``, ``confidence`` (its probability) and
    ``n_letters``.  The language is null where none of the declared ones explains
    the text better than letters in no order do.  A null, empty or letterless text is judged by declaration and host
    alone; texts of fewer than 20 letters have no say in the priors.  Without any language declared in the corpus, languages are null.
    Repeated rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    code = language_code(declared)
    model = model or fit_text_model(docs, text_col, code)
    languages = model.languages
    rows = docs.select(
        docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"), code.alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"), docs[text_col].cast("binary").alias("text"),
    )
    if not languages:
        return rows.select(
            F.col("id").alias(id_col), "text_key", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
            F.lit(0).cast("long").alias("n_letters"),
        )
    schema = T.StructType([
        *rows.schema.fields[:4], T.StructField("n_letters", T.LongType()), T.StructField("evidence", T.ArrayType(T.DoubleType())),
    ])
    shared = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(4).to_pylist()
            letters = [len(t) - t.translate(_LETTERS).count(b" ") if t else 0 for t in texts]
            evidence = [overlap * shared.value.evidence(t) if n else np.zeros(len(languages) + 1) for t, n in zip(texts, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(letters, pa.int64()), pa.array(evidence, pa.list_(pa.float64()))], names=schema.names
            )

    folder = new_work_dir(spark, "languages")
    rows.mapInArrow(read, schema).write.parquet(folder)
    found = spark.read.parquet(folder)
    # Texts too short to vote still make their host known, so it follows its domain.
    vote = F.when(F.col("n_letters") >= 20, F.array_position("evidence", F.array_max("evidence")) - 1).otherwise(-1)
    priors = _host_priors(found.select("host", vote.alias("vote")), len(languages) + 1, strength)
    names = F.array(*map(F.lit, languages), F.lit(None))
    told, other = math.log(trust), math.log((1 - trust) / max(len(languages) - 1, 1))
    chance = -math.log(len(languages))  # a text in no language may declare any

    def said(name: Column) -> Column:
        known = F.col("declared").isin(languages)
        said_known = F.when(name.isNull(), chance).when(F.col("declared") == name, told).otherwise(other)
        return F.when(F.coalesce(known, F.lit(False)), said_known).otherwise(0.0)

    flat = F.array_repeat(F.lit(1.0 / (len(languages) + 1)), len(languages) + 1)
    prior = F.transform(F.coalesce("prior", flat), lambda p: F.log(p))
    # Each prior stands there several times, so a host with very many texts is met by several tasks.
    copies = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("host_part")
    part = F.pmod(F.xxhash64("id", "text_key"), F.lit(HOST_PARTS)).cast("int")
    joined = found.withColumn("host_part", part).join(priors.select("*", copies), ["host", "host_part"], "left")
    fused = F.zip_with(F.zip_with("evidence", prior, lambda a, b: a + b), F.transform(names, said), lambda a, b: a + b)
    best = joined.withColumn("fused", fused).withColumn("top", F.array_max("fused"))
    mass = F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    return best.select(
        F.col("id").alias(id_col), "text_key", F.element_at(names, F.array_position("fused", F.col("top")).cast("int")).alias("language"),
        (1 / mass).alias("confidence"), "n_letters",
    )


def keep_identified(
    docs: DataFrame, id_col: str, text_col: str, declared: Column, host: Column, least_confidence: float = 0.5, **options
) -> DataFrame:
    """``docs`` without the rows whose text has no letters or is in no declared
    language, or whose language stays uncertain.  All columns are kept."""
    spark = docs.sparkSession
    found = identify_languages(docs, id_col, text_col, declared, host, **options)
    folder = new_work_dir(spark, "unidentified")
    out = found.where((F.col("n_letters") == 0) | F.col("language").isNull() | (F.col("confidence") < least_confidence))
    out.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct().write.parquet(folder)
    rejected = spark.read.parquet(folder)
    same = docs[id_col].eqNullSafe(rejected["_id"]) & (F.xxhash64(docs[text_col]) == rejected["_key"])
    return docs.join(rejected, same, "left_anti")


def markup_language(html: Column) -> Column:
    """The language that a page's html element declares, or null."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z_-]+)""", 1)
    return F.when(found != "", found)


def markup_text(html: Column) -> Column:
    """A page's text: without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from its text, label and source."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return identify_languages(docs, "doc_id", "text", docs["lang"], docs["source"]).drop("text_key")


def page_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select(
        "page_id", markup_text(F.col("html")).alias("text"), markup_language(F.col("html")).alias("declared"), host_of(F.col("url")).alias("host")
    )
    return identify_languages(pages, "page_id", "text", pages["declared"], pages["host"]).drop("text_key")
