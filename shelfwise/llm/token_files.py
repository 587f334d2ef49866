"""Token-id files for training: documents packed best-fit-decreasing.

Each task gathers pieces of documents up to a bounded number of tokens,
assigns the longest first to the sequence with the tightest sufficient room (a
segment tree over room sizes finds it), and writes one ``.npz`` file per block:

- ``ids``: the packed matrix, a sequence per row, padded with zeros
- ``lengths``: the used places of each row
- ``cu_seqlens``: cumulative segment lengths over the used places of all rows
- ``resets``: a packed bit per place, set where position ids start again at 0

Blocks are packed where their documents are read, so no token is shuffled.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.llm.files import read_file, write_once
from shelfwise.llm.tokens import default_tokenizer, load_encoder
from shelfwise.sources.workspace import new_work_dir


class RoomTree:
    """Counts of sequences by free places, in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, step: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += step
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least ``need`` that some sequence has."""
        node, count = need + self.leaves, self.count
        if count[node]:
            return need
        while node > 1 and (node & 1 or not count[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and offset of each piece, and the number of rows used."""
    rows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, by_room, used = RoomTree(capacity), [[] for _ in range(capacity + 1)], 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        room = tree.tightest(need)
        if room is None:
            room, row, used = capacity, used, used + 1
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        if room > need:
            by_room[room - need].append(row)
            tree.add(room - need, 1)
        rows[piece], offsets[piece] = row, capacity - room
    return rows, offsets, used


def block_bytes(pieces: list[np.ndarray], capacity: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The file of one block, with the row and offset of each of its pieces."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    rows, offsets, used = best_fit_decreasing(lengths, capacity)
    ids = np.zeros((used, capacity), np.uint32)
    resets = np.zeros((used, capacity), np.uint8)
    for piece, row, offset in zip(pieces, rows, offsets, strict=True):
        ids[row, offset : offset + len(piece)] = piece
        resets[row, offset] = 1
    order = np.lexsort((offsets, rows))
    if not len(ids) or ids.max() < 1 << 16:
        ids = ids.astype(np.uint16)
    out = io.BytesIO()
    np.savez(
        out,
        ids=ids,
        lengths=np.bincount(rows, lengths, used).astype(np.int32),
        cu_seqlens=np.concatenate([[0], np.cumsum(lengths[order])]).astype(np.int64),
        resets=np.packbits(resets, axis=1),
    )
    return out.getvalue(), rows, offsets


def load_block(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of one file, with ``position_ids`` counted from the resets."""
    with np.load(io.BytesIO(read_file(folder, name))) as f:
        block = dict(f)
    n, capacity = block["ids"].shape
    place = np.arange(capacity)
    starts = np.unpackbits(block["resets"], axis=1, count=capacity) * place
    block["position_ids"] = place - np.maximum.accumulate(starts, axis=1) if n else block["ids"]
    return block


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    block_tokens: int = 4_000_000,
    tokenizer: str | None = None,
    end_id: int | None = None,
) -> DataFrame:
    """Write all documents as packed token files and return where they went.

    The manifest has a row per piece: the document's id, ``piece`` (from 0),
    ``start`` (its document's tokens before it), ``length``, ``file``, ``row``
    and ``offset``.  Documents longer than ``capacity`` are cut into full
    pieces and a last shorter one; nothing is dropped.  A null or empty text
    without ``end_id`` has no token: its row has length 0 and no file.
    Repeated rows and null ids are written like any other; other columns are
    ignored.  The manifest is stored beside the files, so reading it does not
    write them again.  It names the files that count: a task lost half way may
    leave others.
    """
    path = tokenizer or default_tokenizer()
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("offset", T.IntegerType()),
    ])
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, block = load_encoder(path), TaskContext.get(), 0
        held: list[tuple] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, tokens, block
            full = [h for h in held if len(h[3])]
            name = f"tokens-{task.partitionId():06d}-{block:05d}-{task.taskAttemptId()}.npz"
            rows = offsets = np.zeros(0, np.int64)
            if full:
                content, rows, offsets = block_bytes([h[3] for h in full], capacity)
                write_once(folder, name, content)
            empty = [h for h in held if not len(h[3])]
            none = [None] * len(empty)
            ids, number, start, pieces = zip(*full, *empty)
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([i.as_py() for i in ids], id_type),
                    pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(map(len, pieces), pa.int32()),
                    pa.array([name] * len(full) + none, pa.string()),
                    pa.array([*rows.tolist(), *none], pa.int32()),
                    pa.array([*offsets.tolist(), *none], pa.int32()),
                ],
                names=schema.names,
            )
            held, tokens, block = [], 0, block + 1
            return out

        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([encode(text.as_py() or ""), end]).astype(np.uint32)
                for i, s in enumerate(range(0, max(len(ids), 1), capacity)):
                    held.append((key, i, s, ids[s : s + capacity]))
                    tokens += len(held[-1][3])
                    if tokens >= block_tokens:
                        yield flush()
        if held:
            yield flush()

    written = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(write, schema)
    written.withColumnRenamed("id", id_col).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token files in a new folder, and where each piece lies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return write_token_files(docs, new_work_dir(spark, "token-files"))
