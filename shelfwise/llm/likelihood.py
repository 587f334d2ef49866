"""Document scores from a masked window network: pseudo-likelihood.

A small network predicts each word of a text from the two words before and the two
behind it; the summed log-probabilities score the document, so words in an order
that the corpus knows score higher.  Words share 4,096 ids by a hash.  The network
first predicts one of 64 groups of ids, then the id within the group, so its
probabilities are exact and cheap.

Texts become word ids once.  Each round trains on another part of all documents:
tasks train on shares of bounded length, and the driver averages their networks.
Every word of the corpus is trained on, once in a large corpus and several times
in a small one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.workspace import new_work_dir

PLACES = (-2, -1, 1, 2)  # words seen, by distance
REACH = 2
GROUPS, MEMBERS = 64, 64
IDS = GROUPS * MEMBERS
HIDDEN = 32
BATCH = 16384
SHARE_WORDS = 2_000_000  # trained on by one task in one round
ROUNDS = 6
SPAN = 512  # weights that travel as one row
Weights = dict[str, np.ndarray]

# ASCII characters but letters and digits end a word, and so do the marks of
# Latin-1, general punctuation, CJK punctuation and full-width forms.
BREAKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
WIDE_BREAKS = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff0f]")
# Thai, Lao, kana and Han are written without spaces: each character is a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


def word_ids(text: str | None) -> np.ndarray:
    """Ids of the words of a text, whatever their case."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", WIDE_BREAKS.sub(" ", text))
    words = text.encode().translate(BREAKS).split()
    return (np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % IDS).astype(np.uint16)


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one row, with gaps around each text, and where the words are."""
    gap = np.full(REACH, IDS, np.uint16)
    row = np.concatenate([gap, *(part for ids in texts for part in (ids, gap))])
    return row, np.flatnonzero(row < IDS)


# ---- the network ----------------------------------------------------------------


def new_weights(seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"seen": (len(PLACES), IDS + 1, HIDDEN), "group": (HIDDEN, GROUPS), "member": (GROUPS, HIDDEN, MEMBERS)}
    drawn = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    even = {"bias": HIDDEN, "group_bias": GROUPS, "member_bias": (GROUPS, MEMBERS)}
    return drawn | {name: np.zeros(shape, np.float32) for name, shape in even.items()}


def _choose(logits: np.ndarray, right: np.ndarray, learns: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the right choices (one column each), and how far all
    probabilities are from them if the network learns.  Works in place."""
    each = np.arange(len(right))
    logits -= logits.max(axis=0)
    chosen = logits[right, each]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if learns:
        logits /= total
        logits[right, each] -= 1
    return chosen - np.log(total), logits


def predict(w: Weights, row: np.ndarray, at: np.ndarray, slopes: Weights | None = None) -> np.ndarray:
    """Log-probabilities of the words at some places of a row, each given its
    neighbours.  Fills in the ``slopes`` of their negative sum if asked for."""
    learns = slopes is not None
    order = np.argsort(row[at], kind="stable")  # words of a group stand together
    at = at[order]
    group, member = np.divmod(row[at], np.uint16(MEMBERS))
    seen = [row[at + place] for place in PLACES]
    hidden = sum(w["seen"][i].take(ids, axis=0) for i, ids in enumerate(seen))
    hidden = np.ascontiguousarray(np.tanh(hidden + w["bias"]).T)
    logs, error = _choose(w["group"].T @ hidden + w["group_bias"][:, None], group, learns)
    if learns:
        back = w["group"] @ error
        slopes |= {"group": hidden @ error.T, "group_bias": error.sum(axis=1)}
        slopes |= {name: np.zeros_like(w[name]) for name in ("seen", "member", "member_bias")}
    ends = np.searchsorted(group, np.arange(GROUPS + 1))
    for g in np.unique(group).tolist():
        mine = slice(ends[g], ends[g + 1])
        found, error = _choose(w["member"][g].T @ hidden[:, mine] + w["member_bias"][g, :, None], member[mine], learns)
        logs[mine] += found
        if learns:
            back[:, mine] += w["member"][g] @ error
            slopes["member"][g], slopes["member_bias"][g] = hidden[:, mine] @ error.T, error.sum(axis=1)
    if learns:
        back *= 1 - hidden**2
        slopes["bias"] = back.sum(axis=1)
        for i, ids in enumerate(seen):
            for unit, column in enumerate(back):
                slopes["seen"][i, :, unit] = np.bincount(ids, column, IDS + 1)
    out = np.empty_like(logs)
    out[order] = logs
    return out


def train(w: Weights, texts: Iterator[list[np.ndarray]], passes: int, rate: float, seed: int) -> tuple[Weights, int]:
    """Adagrad on every word of lists of texts; the network and the words seen."""
    w = {name: value.copy() for name, value in w.items()}
    past = {name: np.full_like(value, 1e-4) for name, value in w.items()}
    rng, words = np.random.default_rng(seed), 0
    for held in texts:
        row, places = laid_out(held)
        words += len(places)
        batches = -(-len(places) // min(BATCH, max(1024, len(places) // 32)))
        for _ in range(passes if len(places) else 0):
            for at in np.array_split(rng.permutation(places), batches):
                slopes: Weights = {}
                predict(w, row, at, slopes)
                for name, slope in slopes.items():
                    slope /= np.float32(len(at) ** 0.5)
                    past[name] += slope * slope
                    slope /= np.sqrt(past[name])
                    slope *= np.float32(rate)
                    w[name] -= slope
    return w, words


# ---- on Spark -------------------------------------------------------------------


def _lists(batches: Iterator[pa.RecordBatch], most: int = SHARE_WORDS) -> Iterator[list[np.ndarray]]:
    """The texts of a task in lists of about ``most`` words."""
    held, words = [], 0
    for batch in batches:
        for ids in batch.column(0):
            held.append(np.frombuffer(ids.as_buffer(), np.uint16))
            words += len(held[-1])
            if words >= most:
                yield held
                held, words = [], 0
    yield held


def fit(docs: DataFrame, text_col: str = "text", rate: float = 0.1) -> Weights:
    """Train on every word of ``docs``.  Without any word the weights are new."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "words")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [word_ids(text) for text in batch.column(0).to_pylist()]
            sizes = pa.array([len(i) for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([i.tobytes() for i in ids], pa.binary()), sizes], names=["ids", "n"])

    texts = docs.select(docs[text_col].alias("text")).mapInArrow(read, "ids binary, n long")
    texts.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(ROUNDS))).write.partitionBy("part").parquet(folder)
    texts = spark.read.schema("ids binary, n long, part int").parquet(folder)
    total = texts.agg(F.sum("n")).first()[0] or 0
    # A small corpus is trained on whole, in one round of several passes.
    rounds = ROUNDS if total > ROUNDS * SHARE_WORDS else 1
    passes = min(12, -(-SHARE_WORDS // total)) if total else 0
    shares = max(1, round(total / rounds / SHARE_WORDS))
    weights = new_weights()
    ends = np.cumsum([value.size for value in weights.values()])
    spans = -(-int(ends[-1]) // SPAN)

    for number in range(rounds if total else 0):
        shared = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            learnt, words = train(shared.value, _lists(batches), passes, rate, number)
            if words:
                flat = np.concatenate([learnt[name].ravel() for name in shared.value])
                flat = np.pad(flat, (0, spans * SPAN - len(flat)))
                rows = pa.FixedSizeListArray.from_arrays(pa.array(flat), SPAN).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(spans)), rows, pa.array(np.full(spans, words))], names=["span", "w", "n"])

        def average(parts: pa.Table) -> pa.Table:
            values = parts["w"].combine_chunks().flatten().to_numpy().reshape(-1, SPAN)
            mean = np.average(values, axis=0, weights=parts["n"].to_numpy())
            return pa.table({"span": parts["span"][:1], "w": pa.array([mean], pa.list_(pa.float64()))})

        mine = texts if rounds == 1 else texts.where(F.col("part") == number)
        # Stored files are put together, so ids stay where they are.
        learnt = mine.select("ids").coalesce(shares).mapInArrow(learn, "span long, w array<float>, n long")
        mean = learnt.groupBy("span").applyInArrow(average, "span long, w array<double>").orderBy("span").toArrow()  # the size of the network
        flat = mean["w"].combine_chunks().flatten().to_numpy().astype(np.float32)
        parts = np.split(flat, ends)
        weights = {name: part.reshape(value.shape) for (name, value), part in zip(weights.items(), parts, strict=False)}
        shared.destroy()
    return weights


def score(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``log_likelihood`` (the sum over all words,
    each predicted from both sides) and ``per_word`` (their mean).

    A text without words, null or empty ones included, has a sum of 0 and a null
    mean.  Repeated rows each give a row; other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("log_likelihood", T.DoubleType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word_ids(text) for text in batch.column(1).to_pylist()]
            row, places = laid_out(texts)
            upto = np.zeros(len(places) + 1)
            for i in range(0, len(places), BATCH):
                upto[i + 1 : i + BATCH + 1] = predict(shared.value, row, places[i : i + BATCH])
            sizes = np.array([len(ids) for ids in texts], np.int64)
            ends = np.cumsum(sizes)
            upto = np.cumsum(upto)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(upto[ends] - upto[ends - sizes])], names=schema.names)

    rated = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(rate, schema)
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return rated.withColumn("per_word", mean).withColumnRenamed("id", id_col)


def scored_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on all documents, then score each of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score(docs, fit(docs))
