"""Web archives that can be read from the middle.

Records are written in WARC format and grouped into independent Zstandard
frames.  Each bundle ends with a seek table in a skippable frame (the
"seekable format": compressed and decompressed size per frame), so a plain
``zstd`` tool still reads the whole file, while a reader that knows a record's
frame and its offset in that frame decompresses only that frame.

Tasks write bundles under names that no other attempt uses and return one
index row per record.  The index is a Spark table: only bundles of committed
tasks are in it, so a lost executor leaves unused files at worst.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import file_system, new_folder, table, written

SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
REVISIT_BYTES = 1000
INDEX = "record_id string, bundle string, frame long, frame_bytes long, offset long, length long"
RECORD = ("record_id string, uri string, record_type string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def record_bytes(record_id: str, uri: str | None, payload: bytes | None, digest: str,
                 payload_bytes: int, refers_to: str | None, date: str) -> bytes:
    """One WARC record.  A revisit has no payload of its own; its digest and
    length are those of the payload it refers to."""
    kind = "response" if refers_to is None else "revisit"
    block = (payload or b"") if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:record:{quote(record_id)}>",
             f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(uri or '', safe=':/?#[]@!$&()*+,;=%')}",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {payload_bytes}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:record:{quote(refers_to)}>"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at an offset, and the offset after it."""
    body = data.index(b"\r\n\r\n", start) + 4
    head = dict(line.split(": ", 1) for line in data[start:body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    name = lambda key: unquote(head[key][len("<urn:record:"):-1]) if key in head else None
    payload = data[body:end] if head["WARC-Type"] == "response" else None
    return {"record_id": name("WARC-Record-ID"), "uri": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"], "refers_to": name("WARC-Refers-To"),
            "payload_bytes": len(payload) if payload is not None
            else int(head["WARC-Payload-Length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if payload is not None
            else head["WARC-Payload-Digest"][len("sha1:"):],
            "payload": payload}, end + 4


class BundleWriter:
    """Writes frames to one file and closes it with the seek table."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = file_system(self.uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.size = 0

    def add_frame(self, data: bytes) -> tuple[int, int]:
        """Position and compressed size of the new frame."""
        packed, at = self.compressor.compress(data), self.size
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)
        return at, len(packed)

    def close(self) -> None:
        table_bytes = (b"".join(struct.pack("<II", *f) for f in self.frames)
                       + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC))
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table_bytes)) + table_bytes)
        self.out.close()


def seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Position and compressed size of each frame, from the end of a bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    source.seek(size - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", source.read(8 * count))[::2]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes))


def write_bundles(records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes records (record_id, uri, payload, payload_digest, payload_bytes,
    refers_to) and returns their index, read from a committed table.

    ``date`` is when the payloads were captured; by default now.
    """
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, data, held = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            at, size = bundle.add_frame(bytes(data))
            rows = [{"record_id": i, "bundle": bundle.uri, "frame": at, "frame_bytes": size,
                     "offset": start, "length": length} for i, start, length in held]
            data.clear()
            held.clear()
            return pa.RecordBatch.from_pylist(rows, schema=INDEX_SCHEMA)

        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: c[k].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                record = record_bytes(**row, date=stamp)
                if bundle is None:
                    bundle = BundleWriter(folder)
                held.append((row["record_id"], len(data), len(record)))
                data += record
                if len(data) >= FRAME_BYTES:
                    yield flush()
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if held:
            yield flush()
        if bundle is not None:
            bundle.close()

    columns = ["record_id", "uri", "payload", "payload_digest", "payload_bytes", "refers_to"]
    return written(records.select(*columns).withColumnRenamed("payload_digest", "digest")
                   .mapInArrow(run, INDEX), "warc-index")


INDEX_SCHEMA = pa.schema([("record_id", pa.string()), ("bundle", pa.string()),
                          ("frame", pa.int64()), ("frame_bytes", pa.int64()),
                          ("offset", pa.int64()), ("length", pa.int64())])
RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("uri", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("payload", pa.binary())])


def read_bundles(bundles: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles named in column ``bundle``, frame by frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, path = file_system(uri)
                with files.open_input_file(path) as source:
                    for at, size in seek_table(source):
                        source.seek(at)
                        data = zstandard.ZstdDecompressor().decompress(source.read(size))
                        rows, start = [], 0
                        while start < len(data):
                            record, start = parse_record(data, start)
                            if not with_payload:
                                record["payload"] = None
                            rows.append(record)
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    names = bundles.select("bundle").distinct()
    return names.repartition("bundle").mapInArrow(run, RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records of some index rows; reads and unpacks only their frames."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = file_system(row["bundle"])
                with files.open_input_file(path) as source:
                    source.seek(row["frame"])
                    data = zstandard.ZstdDecompressor().decompress(source.read(row["frame_bytes"]))
                record, _ = parse_record(data, row["offset"])
                yield pa.RecordBatch.from_pylist([record], schema=RECORD_SCHEMA)

    return index.mapInArrow(run, RECORD)


def with_revisits(pages: DataFrame, id_column: str, uri_column: str,
                  payload_column: str) -> DataFrame:
    """Records for ``write_bundles``.

    Of equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id
    keeps its payload and the others refer to it.  A null payload is empty.  A
    row without id always keeps its payload.  Only ids and digests are compared;
    payloads move once, to their record, by id.
    """
    payload = F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_column}`").alias("id"),
                        F.col(f"`{uri_column}`").cast("string").alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    large = rows.where((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("id").isNotNull())
    keepers = (large.groupBy("payload_digest", "payload_bytes")
               .agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
               .where("copies > 1").drop("copies"))
    revisits = (large.select("id", "payload_digest", "payload_bytes")
                .join(keepers, ["payload_digest", "payload_bytes"]).where("id < refers_to")
                .select("id", "payload_digest", "refers_to").distinct())
    return (rows.join(revisits, ["id", "payload_digest"], "left")
            .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "uri",
                    F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "payload_digest", "payload_bytes", F.col("refers_to").cast("string")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to seekable archives and returns what reading them back gives."""
    records = with_revisits(table(spark, root, "pages"), "page_id", "url", "html")
    index = write_bundles(records, new_folder(spark, "warc"))
    return read_bundles(index, with_payload=False).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
