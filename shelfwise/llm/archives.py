"""Zstandard web archives (``.warc.zst``): written from pages, and read back.

An archive starts with a skippable frame that holds the compression
dictionary, followed by one frame per record.  The reader splits a file at its
frame boundaries, decodes each record on its own and checks its headers,
lengths and digest.  A payload that an earlier record holds is stored once;
later records revisit it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.files import write_once
from shelfwise.sources.workspace import new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
PAGE_URN = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that does not follow the format."""


# ---- frames -----------------------------------------------------------------


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, from its headers alone."""
    try:
        magic, flags = struct.unpack_from("<IB", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:  # skippable
            end = at + 8 + struct.unpack_from("<I", data, at + 4)[0]
        elif magic != FRAME_MAGIC:
            raise ArchiveError(f"no frame at byte {at}")
        else:
            single = flags >> 5 & 1
            size_bytes = (single, 2, 4, 8)[flags >> 6]
            end = at + 5 + (not single) + (0, 1, 2, 4)[flags & 3] + size_bytes
            last = False
            while not last:
                block = int.from_bytes(data[end : end + 3], "little")
                if end + 3 > len(data):
                    raise ArchiveError(f"frame at byte {at} is cut off")
                last, kind = block & 1, block >> 1 & 3
                end += 3 + (1 if kind == 1 else block >> 3)  # a repeated byte is stored once
            end += 4 * (flags >> 2 & 1)  # checksum
    except struct.error:
        raise ArchiveError(f"frame at byte {at} is cut off") from None
    if end > len(data):
        raise ArchiveError(f"frame at byte {at} is cut off")
    return end


def records_of(content: bytes) -> Iterator[bytes]:
    """The decoded records of one archive, one at a time."""
    data, at, options = memoryview(content), 0, {}
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        at = frame_end(data, 0)
        dictionary = bytes(data[8:at])
        if dictionary[:4] == struct.pack("<I", FRAME_MAGIC):
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
    reader = zstandard.ZstdDecompressor(**options)
    while at < len(data):
        end = frame_end(data, at)
        if struct.unpack_from("<I", data, at)[0] == FRAME_MAGIC:
            yield reader.decompressobj().decompress(data[at:end])
        at = end


# ---- records ----------------------------------------------------------------


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _read_head(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields (names in lower case) and what follows them."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not gap or not lines[0].startswith(first):
        raise ArchiveError(f"the header does not start with {first.decode()} or does not end")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ArchiveError("a header line has no colon")
        fields[name.strip().lower().decode()] = value.strip().decode()
    return fields, rest


def record(page: object, url: str | None, payload: bytes, first_page: object, date: str) -> bytes:
    """A response record, or a revisit of ``first_page`` unless that is None."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = first_page is not None
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{PAGE_URN}{first_page}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict[str, object]:
    """The fields of one record; raises ArchiveError if a check fails."""
    fields, rest = _read_head(data, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"missing header {min(missing)}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"the content length is {length}, the record has {len(rest) - 4}")
    out = {
        "record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": None, "payload": None,
    }
    if "msgtype=response" in fields.get("content-type", ""):
        http, payload = _read_head(rest[:-4], b"HTTP/")
        out["payload_bytes"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        if out["record_type"] == "response":
            if out["payload_bytes"] not in (None, len(payload)):
                raise ArchiveError("the payload is shorter or longer than its HTTP header says")
            if out["payload_digest"] and hashlib.sha256(payload).hexdigest() != out["payload_digest"]:
                raise ArchiveError("the payload does not match its digest")
            out |= {"payload": payload, "payload_bytes": len(payload)}
    return out


# ---- writing and reading on Spark --------------------------------------------


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or one sample if there are too few to train on."""
    try:
        return zstandard.train_dictionary(65536, samples).as_bytes()
    except zstandard.ZstdError:
        return max(samples, key=len, default=b"")[:65536] or b"WARC/1.1\r\nWARC-Type: response\r\n"


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(id, digest, first): the rows whose payload a row with a smaller id holds."""
    slim = pages.select("id", F.octet_length("payload").alias("n"), F.sha2("payload", 256).alias("digest"))
    large = slim.where((F.col("n") >= least_bytes) & F.col("id").isNotNull()).select("id", "digest").distinct()
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return large.join(firsts, "digest").where("id != first").select("id", "digest", "first")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 100,
    file_bytes: int = 16_000_000,
    dictionary_pages: int = 256,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record per page into ``.warc.zst`` files of about ``file_bytes``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest id is stored and the others revisit it.  A null payload
    is stored as empty, a null address is left out, and pages with a null id
    are always stored whole.  The dictionary is trained on the first
    ``dictionary_pages`` pages; it affects size only.
    """
    spark = pages.sparkSession
    rows = pages.select(
        pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"),
        F.coalesce(pages[payload_col].cast("binary"), F.lit(b"")).alias("payload"),
    )
    samples = rows.select(F.substring("payload", 1, 16384).alias("part")).limit(dictionary_pages).collect()
    dictionary = _dictionary([bytes(r.part) for r in samples if r.part])
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    revisits(rows, least_revisit_bytes).write.parquet(f"{folder}/revisits")
    again = spark.read.parquet(f"{folder}/revisits")
    marked = (
        rows.withColumn("digest", F.sha2("payload", 256)).join(again, ["id", "digest"], "left")
        # In a fixed order, so a task that runs again writes the same files.
        .sortWithinPartitions("id", "digest", "url").select("id", "url", "payload", "first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary)
        writer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        task, number, frames, size, count = TaskContext.get().partitionId(), 0, [lead], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"pages-{task:06d}-{number:05d}.warc.zst"
            write_once(f"{folder}/archives", name, b"".join(frames))
            return pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64())})

        for batch in batches:
            for page, url, payload, first in zip(*(c for c in batch.columns)):
                frames.append(writer.compress(record(page.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)))
                size, count = size + len(frames[-1]), count + 1
                if size >= file_bytes:
                    yield flush()
                    number, frames, size, count = number + 1, [lead], 0, 0
        if count or not number:
            yield flush()

    marked.mapInArrow(write, "file string, records long").write.parquet(f"{folder}/files")
    if not samples:  # without pages no task writes a file; an archive without records is one
        write_once(f"{folder}/archives", "pages.warc.zst", lead)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the ``.warc.zst`` files in a folder.

    ``record_type``, ``record_id``, ``url``, ``refers_to``, ``payload_digest``,
    ``payload_bytes``, ``payload`` (null for revisits) and ``problem``: null, or
    what a check found wrong with the record.  A file that breaks off gives the
    records before the break and a row with the problem.  Files must be smaller
    than 2 GB, the most that Spark reads as one value.
    """
    schema = (
        "record_type string, record_id string, url string, refers_to string, payload_digest string, "
        "payload_bytes long, payload binary, problem string"
    )
    names = T.StructType.fromDDL(schema).names
    types = [*[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]

    def rows_of(content: bytes) -> Iterator[dict]:
        try:
            for data in records_of(content):
                try:
                    yield parse_record(data)
                except (ArchiveError, UnicodeDecodeError) as e:
                    yield {"problem": str(e)}
        except (ArchiveError, zstandard.ZstdError) as e:
            yield {"problem": str(e)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for row in rows_of(content.as_py()):
                    held.append(row)
                    size += len(row.get("payload") or b"")
                    if size >= 16_000_000:
                        yield to_batch(held)
                        held, size = [], 0
                yield to_batch(held)

    def to_batch(held: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(n) for r in held], t) for n, t in zip(names, types, strict=True)], names=names
        )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("content").mapInArrow(read, schema)


def archived_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    folder = new_work_dir(spark, "page-archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)

    def page(column: str) -> Column:
        return F.substring(column, len(PAGE_URN) + 1, 40).cast("long")

    return read_archives(spark, f"{folder}/archives").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem",
    )
