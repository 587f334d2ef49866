"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint is the bitwise majority over the hashes of a document's word
shingles.  Distinct fingerprints are laid out in tiles by the population counts
of their four 16-bit words.  The counts of two fingerprints differ in sum by at
most their distance, so tile pairs whose counts lie further apart than the
radius are skipped; every other pair is compared whole with exclusive-or and
bit counts.  A task returns a spanning forest of the links it found, never all
pairs of a group, and the forests are joined into components.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import connected_components
from shelfwise.sources.workspace import new_work_dir

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = functools.partial(xxhash.xxh64_digest, seed=HASH_SEED)
    hashes = np.frombuffer(b"".join(map(digest, map(b" ".join, zip(*shifted)))), np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(hashes[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, text_key, fingerprint) per row; ``text_key`` is a hash of the text.
    A null text counts as empty."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("fingerprint", T.LongType()),
    ])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            prints = pa.array([fingerprint(t or b"", shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], prints], names=schema.names)

    texts = docs.select(
        docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"), docs[text_col].cast("binary").alias("text")
    )
    return texts.mapInArrow(compute, schema)


def _cell(fp: Column) -> Column:
    """The population counts of the four 16-bit words, packed into a number."""
    counts = [F.bit_count(F.shiftright(fp, s).bitwiseAND(F.lit(0xFFFF))) for s in (0, 16, 32, 48)]
    return functools.reduce(lambda a, b: a * 17 + b, counts).cast("int")


def _counts_of(cells: np.ndarray) -> np.ndarray:
    return np.stack([cells // 17**i % 17 for i in range(3, -1, -1)], axis=1)


def lay_tiles(cells: np.ndarray, sizes: np.ndarray, tile_rows: int) -> list[np.ndarray]:
    """Split cells (by index) at weighted medians of their widest count until a
    tile has at most ``tile_rows`` fingerprints or is a single cell."""
    counts, tiles, open_ = _counts_of(cells), [], [np.arange(len(cells))] if len(cells) else []
    while open_:
        part = open_.pop()
        spread = np.ptp(counts[part], axis=0)
        if sizes[part].sum() <= tile_rows or not spread.any():
            tiles.append(part)
            continue
        along = counts[part, spread.argmax()]
        by_value = np.bincount(along, sizes[part]).cumsum()
        cut = np.clip(np.searchsorted(by_value, by_value[-1] / 2), along.min(), along.max() - 1)
        open_ += [part[along <= cut], part[along > cut]]
    return tiles


def near_boxes(low: np.ndarray, high: np.ndarray, to_low: np.ndarray, to_high: np.ndarray, radius: int) -> np.ndarray:
    """Which boxes of counts come within ``radius`` of one given box."""
    return np.maximum(0, np.maximum(low - to_high, to_low - high)).sum(axis=-1) <= radius


class Forest:
    """Union-find whose labels are kept flat enough for vectorized reading."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return int(x)

    def flatten(self) -> None:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up

    def link(self, x: int, others: np.ndarray) -> None:
        labels = self.parent[others]
        if (labels == self.parent[x]).all():
            return
        roots = {self.find(x), *map(self.find, np.unique(labels).tolist())}
        top = min(roots)
        for root in roots:
            self.parent[root] = top
        if len(roots) > 16:
            self.flatten()


def link_tiles(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root) that join all pairs within ``radius`` between
    two tiles, or within one if ``b`` is None."""
    rows, columns = 128, 1024
    both = []
    for tile in (a,) if b is None else (a, b):
        words = np.bitwise_count(tile.view(np.uint16).reshape(-1, 4)).astype(np.int8)
        order = np.lexsort(words.T)
        both.append((tile[order], words[order]))
    (a, of_a), (b, of_b) = both[0], both[-1]
    base = 0 if len(both) == 1 else len(a)
    forest = Forest(base + len(b))
    starts = np.arange(0, len(b), columns)
    low, high = np.minimum.reduceat(of_b, starts), np.maximum.reduceat(of_b, starts)
    for i in range(0, len(a), rows):
        part, counts = a[i : i + rows, None], of_a[i : i + rows]
        for j in starts[near_boxes(low, high, counts.min(axis=0), counts.max(axis=0), radius)].tolist():
            if not base and j + columns <= i:
                continue  # met before, from the other side
            near = np.bitwise_count(part ^ b[j : j + columns]) <= radius
            for row in np.flatnonzero(near.any(axis=1)).tolist():
                forest.link(i + row, base + j + np.flatnonzero(near[row]))
    forest.flatten()
    values = np.concatenate([a, b]) if base else a
    linked = np.flatnonzero(forest.parent != np.arange(len(values)))
    return values[linked], values[forest.parent[linked]]


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = 16384) -> DataFrame:
    """Links (a, b) that connect every two of the distinct fingerprints in
    column ``fingerprint`` whose distance is at most ``radius``, directly or
    through others.  A tile travels as one row; tiles grow beyond ``tile_rows``
    where there would be more than about a thousand of them."""
    spark = prints.sparkSession
    cells = prints.groupBy(_cell(F.col("fingerprint")).alias("cell")).count().toPandas()  # 17^4 rows at most
    cell, size = cells["cell"].to_numpy(np.int64), cells["count"].to_numpy(np.int64)
    tile_rows = max(tile_rows, int(size.sum()) // 1000)
    places, low, high = [], [], []
    for tile in lay_tiles(cell, size, tile_rows):
        counts, parts = _counts_of(cell[tile]), -(-int(size[tile].sum()) // tile_rows)
        places += [(int(c), len(low), parts) for c in cell[tile]]
        low += [counts.min(axis=0)] * parts
        high += [counts.max(axis=0)] * parts
    low, high = np.array(low).reshape(-1, 4), np.array(high).reshape(-1, 4)
    pairs = [
        (i, int(j)) for i in range(len(low)) for j in i + np.flatnonzero(near_boxes(low[i:], high[i:], low[i], high[i], radius))
    ]
    sides = [(t, n, s) for n, (i, j) in enumerate(pairs) for s, t in enumerate((i, j)[: 1 + (i != j)])]
    tiles = spark.createDataFrame(places, "cell int, first int, parts int")
    partners = spark.createDataFrame(sides, "tile int, pair int, side int")
    placed = prints.select("fingerprint", _cell(F.col("fingerprint")).alias("cell")).join(tiles, "cell")
    tile = (F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("parts"))).cast("int")

    def compare(table: pa.Table) -> pa.Table:
        sides = dict(zip(table.column("side").to_pylist(), table.column("fingerprints"), strict=True))
        a, b = (sides[i].values.to_numpy().view(np.uint64) if i in sides else None for i in (0, 1))
        found = link_tiles(a, b, radius) if a is not None else (np.zeros(0, np.uint64),) * 2
        return pa.table({k: v.view(np.int64) for k, v in zip("ab", found)})

    return (
        placed.groupBy(tile.alias("tile"))
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .join(partners, "tile")
        .select("pair", "side", "fingerprints")
        .groupBy("pair")
        .applyInArrow(compare, "a long, b long")
    )


def _with_heads(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(id, text_key, fingerprint, head) per row: ``head`` holds the id and text
    key of the document that stands for the row's group, that with the smallest
    id; a null id comes last."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    with_fingerprints(docs, id_col, text_col, shingle_words).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("head")
    prints.groupBy("fingerprint").agg(first).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    fingerprint_links(distinct.select("fingerprint"), radius).write.parquet(f"{folder}/links")
    roots = connected_components(spark.read.parquet(f"{folder}/links"), "a", "b")
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "head", F.coalesce("component", "fingerprint").alias("root")
    )
    heads = grouped.groupBy("root").agg(F.min("head").alias("head"))
    return prints.join(grouped.select("fingerprint", "root").join(heads, "root").drop("root"), "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Fingerprint and group of every document.

    Two documents are linked if their fingerprints differ in at most
    ``radius`` bits.  Returns (id, ``fingerprint`` as a long, ``component_id``:
    the smallest id that links reach, its own included).  A null text counts as
    empty; empty texts have fingerprint 0 and link like others.  Repeated rows
    each give a row.  A null id is never a ``component_id``, unless its group
    has no other.  Other columns are ignored.
    """
    found = _with_heads(docs, id_col, text_col, shingle_words, radius)
    return found.select(F.col("id").alias(id_col), "fingerprint", F.col("head.id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id.

    A row with a null id stays only if its group has no other.  Where an id
    repeats, its texts are told apart; repeated rows count as copies.  All
    columns are kept.
    """
    spark = docs.sparkSession
    found = _with_heads(docs, id_col, text_col, **options)
    is_head = F.col("id").eqNullSafe(F.col("head.id")) & (F.col("text_key") == F.col("head.text_key"))
    folder = new_work_dir(spark, "simhash-copies")
    found.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.bool_or(is_head).alias("_head"), F.count("*").alias("_n")
    ).where("NOT _head OR _n > 1").write.parquet(folder)
    copies = spark.read.parquet(folder)

    def same(rows: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(rows["_id"]) & (F.xxhash64(docs[text_col]) == rows["_key"])

    kept, repeated = docs.join(copies, same(copies), "left_anti"), copies.where("_head")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col]))


def near_duplicate_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
