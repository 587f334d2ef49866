"""Benchmark passages in training documents: found, and removed.

Benchmark texts become a hash set of normalised word n-grams that is broadcast
in blocks of bounded size.  Each document's word windows are hashed with the
same polynomial; windows found in the set are then verified word by word.
Documents are scanned where they are read: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.workspace import new_work_dir

# Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FACTOR = 0x9E3779B97F4A7C15


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def _window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every window of ``size`` word numbers."""
    n = len(ids) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_FACTOR) + ids[i : i + n]
    return out


@dataclass
class Grams:
    """Hash sets of n-grams by length, with the items that hold each n-gram."""

    size: int
    word_ids: dict[bytes, int] = field(default_factory=dict)
    items: dict[tuple[int, ...], set | frozenset] = field(default_factory=dict)
    hashes: dict[int, np.ndarray] = field(default_factory=dict)

    def add(self, item: object, text: bytes) -> None:
        words = words_of(text)
        ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words]
        alone = frozenset([item])  # shared by all n-grams that only this item has
        for i in range(max(len(ids) - self.size, 0) + 1 if ids else 0):
            held = self.items.setdefault(gram := tuple(ids[i : i + self.size]), alone)
            if isinstance(held, set):
                held.add(item)
            elif item not in held:
                self.items[gram] = {*held, item}

    def seal(self) -> Grams:
        by_size: dict[int, list] = {}
        for gram in self.items:
            by_size.setdefault(len(gram), []).append(gram)
        self.hashes = {
            n: np.unique([_window_hashes(np.array(g, np.uint64), n)[0] for g in grams]) for n, grams in by_size.items()
        }
        return self

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set]:
        """The number of words, a mask of those inside a hit, and the items hit."""
        words = words_of(text)
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.uint64, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size)  # all words known
            if not len(starts):
                continue
            found = _window_hashes(ids, size)[starts]
            near = np.searchsorted(hashes, found).clip(max=len(hashes) - 1)
            for start in starts[hashes[near] == found].tolist():
                if held := self.items.get(tuple(ids[start : start + size].tolist())):
                    hit[start : start + size] = True
                    items |= held
        return len(words), hit, items


def gram_blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int, block_bytes: int) -> Iterator[Grams]:
    """The benchmark's n-grams, from about ``block_bytes`` of its text at a time."""
    rows = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[text_col].cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        grams = Grams(size)
        for item, text in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator():
            grams.add(item, bytes(text or b""))
        yield grams.seal()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Which words of each document lie in a window that the benchmark has.

    Windows are ``size`` consecutive words of an item; a shorter item is one
    window, an item without words none.  Returns per row of ``docs``: its id,
    ``n_words``, ``hits`` (first word and number of words of each run of hit
    words) and ``items`` (distinct item ids as strings, sorted).  A null text
    has no words; items with a null id mark words but are not listed.
    Repeated rows each give a row; other columns are ignored.  A benchmark of
    more than ``block_bytes`` of text is matched in several passes.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("text", T.BinaryType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ])
    spark = docs.sparkSession
    state = docs.select(
        docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit([]).cast(schema["hits"].dataType).alias("hits"), F.lit([]).cast(schema["items"].dataType).alias("items"),
    )
    folder, last = new_work_dir(spark, "contamination"), None
    for number, grams in enumerate(gram_blocks(benchmark, item_col, item_text_col, size, block_bytes)):
        if last is not None:  # what the passes before found, with their n-grams released
            state.write.parquet(f"{folder}/{number}")
            state = spark.read.parquet(f"{folder}/{number}")
            last.destroy()
        last = spark.sparkContext.broadcast(grams)
        state = state.mapInArrow(_scanner(last, schema), schema)
    return state.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def _scanner(shared, schema: T.StructType):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        for batch in batches:
            counts, hits, items = [], [], []
            texts, before, held = (batch.column(i) for i in (1, 3, 4))
            for row, text in enumerate(texts.to_pylist()):
                n, mask, found = grams.scan(text or b"")
                if mask.any() or len(before[row]):
                    for start, length in before[row].as_py():
                        mask[start : start + length] = True
                    found = {*held[row].as_py(), *(found - {None})}
                counts.append(n)
                hits.append(runs(mask))
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), texts, pa.array(counts, pa.int64()),
                    pa.array(hits, pa.list_(pa.list_(pa.int32()))), pa.array(items, pa.list_(pa.string())),
                ],
                names=schema.names,
            )

    return scan


def runs(mask: np.ndarray) -> list[list[int]]:
    """[first, length] of each run of true values."""
    if not mask.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))).reshape(-1, 2)
    return [[int(a), int(b - a)] for a, b in edges]


def cut_words(text: bytes, mask: np.ndarray) -> bytes:
    """The text without the given words and what stands between them."""
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, length in runs(mask):
        kept.append(text[at : spans[first][0]])
        at = spans[first + length - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
    remove: str = "documents",
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """``docs`` without its benchmark passages, all columns kept.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps
    all documents and cuts the hit words out of their texts.  Null texts stay.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    place, spark = docs.columns.index(text_col), docs.sparkSession

    def cleaner(shared):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            grams = shared.value
            for batch in batches:
                texts = batch.column(place)
                masks = [grams.scan(t or b"")[1] for t in texts.cast(pa.binary()).to_pylist()]
                if remove == "documents":
                    yield batch.filter(pa.array([not m.any() for m in masks], pa.bool_()))
                    continue
                cut = [
                    cut_words(t.as_py().encode(), m).decode() if m.any() else t.as_py()
                    for t, m in zip(texts, masks, strict=True)
                ]
                columns = [*batch.columns[:place], pa.array(cut, texts.type), *batch.columns[place + 1 :]]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        return clean

    folder, last = new_work_dir(spark, "decontaminated"), None
    for number, grams in enumerate(gram_blocks(benchmark, item_col, item_text_col, size, block_bytes)):
        if last is not None:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
            last.destroy()
        last = spark.sparkContext.broadcast(grams)
        docs = docs.mapInArrow(cleaner(last), docs.schema)
    return docs


def contaminated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words hit by benchmark windows, and a digest of the items."""
    found = find_contamination(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run[1])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
