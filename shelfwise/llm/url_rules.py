"""Allow and block rules for web addresses, looked up in a Bloom filter cascade.

A rule is a host and the start of a path, such as ``example.org/es/``; it fits
the host, its subdomains, and every path that starts so.  Each address gives
a few candidate keys, one for each shape (labels, path length) that rules have.
The first filter encodes the listed keys, the second those other keys of the
corpus that the first lets through, the third the listed keys that the second
lets through, and so on until none is left.  So every key that the corpus can
ask for is answered exactly, by bit tests in the row, without a join.  Only
built-in functions run.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.workspace import new_work_dir

LEAST_BITS_PER_KEY = 12
TESTS_PER_KEY = 4
# The language sections that the crawl keeps and leaves out.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Filter:
    """A Bloom filter: its bits and the seed of its hashes."""

    bits: bytes
    seed: int

    @staticmethod
    def positions(key: Column, n_bits: int, seed: int) -> list[Column]:
        first = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_bits))
        step = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_bits))
        return [F.pmod(first + step * i + i * i, F.lit(n_bits)) for i in range(TESTS_PER_KEY)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, others: int, seed: int) -> Filter:
        """Encode ``count`` keys, to be told from ``others`` more.

        The filter is wide enough to let through about as many others as it
        encodes, so the next one is no larger: no filter grows with the corpus,
        but for the fourth root that this width takes.
        """
        width = max(LEAST_BITS_PER_KEY, math.ceil(TESTS_PER_KEY * (others / count) ** (1 / TESTS_PER_KEY)))
        n_bytes = max(8, -(-count * width // 8))
        set_bits = keys.select(F.explode(F.array(*cls.positions(F.col("key"), 8 * n_bytes, seed))).alias("at"))
        by_byte = set_bits.groupBy((F.col("at") / 8).cast("int").alias("byte")).agg(
            F.bit_or(F.pow(F.lit(2), F.pmod("at", F.lit(8))).cast("int")).alias("value")
        )
        bits = bytearray(n_bytes)
        for row in by_byte.toLocalIterator():
            bits[row.byte] = row.value
        return cls(bytes(bits), seed)

    def has(self, key: Column) -> Column:
        def test(at: Column) -> Column:
            byte = F.conv(F.hex(F.substring(F.lit(self.bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.pmod((byte / F.pow(F.lit(2), F.pmod(at, F.lit(8)))).cast("int"), F.lit(2)) == 1

        found = F.lit(True)
        for at in self.positions(key, 8 * len(self.bits), self.seed):
            found = found & test(at)
        return found


def build_cascade(keys: DataFrame) -> list[Filter]:
    """Filters that tell ``listed`` keys from the others of ``keys`` (distinct)."""
    levels: list[Filter] = []
    left, other = keys.where("listed"), keys.where("NOT listed")
    others = other.count()
    while count := left.count():
        levels.append(Filter.of(left, count, others, len(levels)))
        left, other, others = other.where(levels[-1].has(F.col("key"))), left, count
    return levels


def is_listed(key: Column, levels: Sequence[Filter]) -> Column:
    """Exact for every key that the cascade was built over."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.has(key) & ~found
    return found


def candidate_keys(host: Column, path: Column, shapes: Sequence[tuple[int, int]]) -> Column:
    """The keys under which rules of the given shapes would fit an address."""
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    keys = [
        F.when((labels >= n) & (F.length(path) >= length), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length)))
        for n, length in shapes
    ]
    return F.array_compact(F.array(*keys))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """The longest fitting rule and the verdict for every row of ``pages``.  Of
    equally long ones, the last in code-point order counts.

    ``rules`` has ``rule`` (host and path) and ``verdict`` (allow or block); a
    rule given both ways blocks, and null rules are ignored.  Returns the id,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (``default`` if none fits: an address that no list names).  A null address
    or one without ``://`` has an empty host and path.  Repeated rows and null
    ids are judged like others; other columns are ignored.
    """
    spark = pages.sparkSession
    slash = F.instr("rule", F.lit("/"))
    host_end = F.when(slash > 0, slash - 1).otherwise(F.length("rule"))
    listed = rules.where("rule IS NOT NULL").select(
        F.concat(lower_ascii(F.substring("rule", F.lit(1), host_end)), F.substring("rule", host_end + 1, F.length("rule"))).alias("key"),
        (F.size(F.split(F.substring("rule", F.lit(1), host_end), r"\."))).alias("labels"),
        (F.length("rule") - host_end).alias("path_length"),
        (F.col("verdict") == "block").alias("blocks"),
    )
    shapes = [tuple(r) for r in listed.select("labels", "path_length").distinct().sort("labels", "path_length").toLocalIterator()]
    urls = pages.select(pages[id_col].alias("id"), host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"))
    if not shapes:
        return urls.select(F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    candidates = candidate_keys(F.col("host"), F.col("path"), shapes)
    asked = urls.select(F.explode(candidates).alias("key"), F.lit(False).alias("listed"))
    folder = new_work_dir(spark, "url-keys")
    asked.union(listed.select("key", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed")).write.parquet(folder)
    any_rule = build_cascade(spark.read.parquet(folder))
    blocking = build_cascade(listed.groupBy("key").agg(F.max("blocks").alias("listed")))
    fitting = F.filter(candidates, lambda key: is_listed(key, any_rule))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))["key"]
    verdict = F.when(F.col("rule").isNull(), default).when(is_listed(F.col("rule"), blocking), "block").otherwise("allow")
    return urls.withColumn("rule", longest).select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))


def judged_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's address judged by the site rules."""
    rules = " UNION ALL ".join(f"SELECT '{rule}' AS rule, '{verdict}' AS verdict" for rule, verdict in SITE_RULES)
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), spark.sql(rules))
