"""Online best-fit packing of tokenized documents into fixed-length sequences.

Each task streams over its documents and keeps a fixed number of open
sequences.  A bitset has bit f set while some open sequence has f free places,
so the tightest fit is one shift and one lowest-bit search.  When no open
sequence fits and all are in use, the fullest one closes.  Memory is bounded
by the open sequences and one batch of documents, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tokens import default_tokenizer, load_encoder

# Sequence numbers of a task start at its partition number shifted by this.
_TASK_SHIFT = 36


class OpenSequences:
    """A fixed number of unfinished sequences, found by their free places."""

    def __init__(self, capacity: int, most_open: int, first: int = 0):
        self.capacity, self.most_open, self.next = capacity, most_open, first
        self.rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.n_open = 0

    def _take(self, room: int) -> int:
        sequence = self.rooms[room].pop()
        if not self.rooms[room]:
            self.bits ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset where ``length`` tokens go."""
        fits = self.bits >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.next
            self.next += 1
            if length < room and self.n_open == self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)  # the fullest closes
        left = room - length
        if left:
            self.rooms[left].append(sequence)
            self.bits |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - room


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else pieces of
    ``capacity`` tokens after a first piece that holds the remainder."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def pack_best_fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    most_open: int = 4096,
    tokenizer: str | None = None,
    end_id: int | None = 2,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: the document's id, ``piece`` (from 0), ``start``
    (its document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` (its place there, without
    gaps from 0).  ``end_id`` follows each document's last token.  Only
    documents longer than ``capacity`` are cut.  A null or empty text is packed
    as its end token alone (and gives no row if ``end_id`` is None); repeated
    rows and null ids are packed like any other; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    end = np.array([] if end_id is None else [end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        bins = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << _TASK_SHIFT)
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.concatenate([encode(text or ""), end]).astype("<u4")
                if len(ids):
                    pieces += [(row, i, s, n, ids[s : s + n].tobytes()) for i, (s, n) in enumerate(cut_points(len(ids), capacity))]
            # The long pieces of a batch first: short ones then fill the gaps.
            pieces.sort(key=lambda p: -p[3])
            places = [bins.place(p[3]) for p in pieces]
            rows, number, start, length, ids = zip(*pieces) if pieces else ((),) * 5
            sequence, offset = zip(*places) if places else ((),) * 2
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                names=schema.names,
            )

    packed = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_col)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack_best_fit(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
