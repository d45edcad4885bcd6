"""Web archives as ``.warc.zst``: one Zstandard frame per record, with the dictionary in a leading skippable frame.

Writing and reading run on the executors.  Each task writes archives of its own
through a temporary name, and the returned manifest lists the finished ones, so
a task that is run again or lost leaves nothing that a reader would see.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.runtime import run_dir, write_table

#: Magic number of the skippable frame that holds the dictionary, and of a compressed frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
READ_BYTES = 1 << 16
#: What a reader returns per record; ``payload`` can be left out.
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes`` and ``refers_to``.

    Of the rows with equal payloads of at least ``min_bytes``, the largest id
    keeps the payload and the others refer to it.  A row without an id refers to
    it too; where no row has an id, all keep their payload.
    """
    sized = pages.withColumn("payload_digest", F.sha1(payload_col)).withColumn(
        "payload_bytes", F.octet_length(payload_col).cast("long"))
    kept = write_table(sized.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                       .agg(F.max(id_col).alias("_kept"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "_kept"),
                       run_dir(pages.sparkSession, "repeated-payloads"))
    return sized.join(kept, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("_kept").eqNullSafe(F.col(id_col)), F.col("_kept"))).drop("_kept")


def sample_dictionary(records: DataFrame, payloads: int = 200, payload_bytes: int = 512) -> bytes:
    """Compression dictionary: the starts of some payloads. It changes the size of archives, never their content."""
    starts = records.where("payload is not null").select(F.substring("payload", 1, payload_bytes).alias("p")).limit(payloads)
    return b"".join(bytes(r.p) for r in starts.collect()) or b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 64 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` as archives in ``folder``; returns the manifest (``path``, ``records``).

    Takes the columns of ``RECORD``.  Records with ``refers_to`` become revisits
    without a payload; a NULL payload is empty.  An archive ends once it has
    ``archive_bytes``.
    """
    dictionary = sample_dictionary(records)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, store = TaskContext.get(), _store(folder)
        names = (f"part-{task.partitionId():06d}-{i:04d}.warc.zst" for i in range(1 << 30))
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        done = {"path": [], "records": []}
        row = next(rows, None)
        while row is not None:
            name, n = next(names), 0
            hidden = _path(f"{folder}/.{name}.{task.taskAttemptId()}")
            with store.open_output_stream(hidden, compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                while row is not None and out.tell() < archive_bytes:
                    out.write(compressor.compress(_record(row, date)))
                    row, n = next(rows, None), n + 1
            store.move(hidden, _path(f"{folder}/{name}"))
            done["path"].append(f"{folder}/{name}")
            done["records"].append(n)
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))

    _store(folder).create_dir(_path(folder), recursive=True)
    return write_table(records.mapInArrow(write, "path string, records long"), f"{folder}/manifest")


def read_archives(manifest: DataFrame, payload: bool = True) -> DataFrame:
    """The records of the archives at ``path``, checked; without their payloads if ``payload`` is false.

    ``payload_digest`` and ``payload_bytes`` are computed from the payload where
    there is one; a revisit states those of the record it refers to.
    """
    schema = RECORD if payload else RECORD.rpartition(",")[0]
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with _store(path).open_input_stream(_path(path), compression=None) as stream:
                    for record in archive_records(stream):
                        rows.append([record[c] for c in names])
                        size += record["payload_bytes"] if payload else 100
                        if size > 8 << 20:
                            yield _batch(rows, names)
                            rows, size = [], 0
                yield _batch(rows, names)

    return manifest.select("path").repartition(manifest.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, schema)


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds.get(c, pa.string())) for i, c in enumerate(names)], names)


def _record(row: dict, date: str) -> bytes:
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % (0 if revisit else len(payload))
    block = http + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"] or ""),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else "",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else "",
        "Payload-Length": str(row["payload_bytes"]) if revisit else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def archive_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of one archive; raises ValueError where headers, lengths or digests do not hold."""
    data, dictionary = stream.read(8), None
    magic, size = struct.unpack("<II", data) if len(data) == 8 else (0, 0)
    if magic == DICTIONARY_FRAME:
        dictionary, data = stream.read(size), b""
        if len(dictionary) != size:
            raise ValueError("the dictionary frame is cut off")
        if dictionary[:4] == struct.pack("<I", ZSTD_FRAME):
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    decompressor = zstandard.ZstdDecompressor(**options)
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(READ_BYTES)
        yield parse_record(b"".join(parts))


def parse_record(data: bytes) -> dict:
    """The one record that a frame holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]
    if not version.startswith("WARC/1.") or missing:
        raise ValueError(f"not a WARC record: {version[:20]!r}, without {missing}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not as long as its header says")
    payload, digest = rest[:-4].partition(b"\r\n\r\n")[2], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "payload_digest": digest or hashlib.sha1(payload).hexdigest(),
            "payload_bytes": int(fields["payload-length"]) if revisit else len(payload), "payload": None if revisit else payload}


def _store(uri: str) -> fs.FileSystem:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))[0]


def _path(uri: str) -> str:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))[1]


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as archive records; equal pages of 1000 bytes or more are stored once."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    marked = mark_revisits(pages.select("page_id", "url", payload.alias("payload")), "page_id", "payload")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return marked.select(
        name("page_id").alias("record_id"), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))


def page_number(record: Column) -> Column:
    """The page id in a record's name; NULL for a page without one."""
    return F.regexp_extract(record, r"^urn:page:(.*)$", 1).try_cast("bigint")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and read their records back, without payloads."""
    manifest = write_archives(page_records(pages), run_dir(spark, "archives"))
    back = read_archives(manifest, payload=False)
    return back.select(page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       page_number(F.col("refers_to")).alias("refers_to"))
