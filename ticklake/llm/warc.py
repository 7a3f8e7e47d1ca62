"""WARC archives: write captures, make one-stream gzip archives seekable, read them back.

Many archives come as a single gzip stream, in which no record can be reached
without inflating all before it. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and lists where each one lies in
a sidecar index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches
from ticklake.session import work_dir
from ticklake.sources.tables import read_table

RECORD_ID = "urn:x-page:"
MEMBERS = "member binary, archive int, offset long, length long, record_id string, record_type string, target_uri string"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")
#: An empty gzip member; like every member of less than 16 MiB it ends in a zero byte.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers state it."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Write one WARC record per row into gzip archives under ``path``, each a single stream.

    Of rows with equal payloads of at least ``least_bytes``, the one with the largest
    id becomes a response and the others revisits of it, which hold no payload.
    Smaller payloads are always stored. A null payload is written as an empty one,
    and a null URL leaves its header out. Ids must be unique.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.regexp_replace(url_col, "[\\r\\n]", "").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    copies = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("order").cast("string").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    size = F.octet_length("payload")
    revisit = F.coalesce((size >= least_bytes) & (F.col("stored") != F.col("id")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size,
                    F.lit("\r\n\r\n"))
    length = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(size)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), "id", F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(F.col("revisit"), F.concat(
            F.lit(f"\r\nWARC-Refers-To: <{RECORD_ID}"), "stored",
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
        .otherwise(""), F.lit("\r\nContent-Length: "), length, F.lit("\r\n\r\n"), "http")
    # A record ends in two line breaks; the text writer adds the last line feed.
    record = F.concat(header, F.when(F.col("revisit"), "").otherwise(F.col("payload").cast("string")), F.lit("\r\n\r"))
    (rows.join(copies, "digest", "left").withColumn("revisit", revisit).withColumn("http", http)
     .select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path))


def split_records(lines: Iterator[bytes]) -> Iterator[tuple[bytes, dict[bytes, bytes], bytes]]:
    """Header text, header fields and block of each record of a stream cut at line feeds."""
    for line in lines:
        if line.strip() == b"":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        header = [line]
        for line in lines:
            header.append(line)
            if line in (b"\r", b""):
                break
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in header[1:-1])}
        size, have, block = int(fields[b"content-length"]), 0, []
        while have < size:
            line = next(lines, None)
            if line is None:
                raise ValueError("the archive ends within a record")
            block.append(line)
            have += len(line) + 1
        block.append(b"")
        yield b"\n".join(header) + b"\n", fields, b"\n".join(block)[:size]


def stream_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        yield from batch.column(0).to_pylist()


def in_batches(rows: Iterator[tuple[tuple, int]], schema: pa.Schema, most: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``most`` bytes; each row comes with its size."""
    part, held = [], 0
    for row, size in rows:
        part.append(row)
        held += size + 100
        if held >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def text_of(fields: dict[bytes, bytes], name: bytes) -> str | None:
    value = fields.get(name)
    return None if value is None else value.decode("utf-8", "replace").removeprefix("<").removesuffix(">")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archive = TaskContext.get().partitionId()

    def rows() -> Iterator[tuple[tuple, int]]:
        offset = 0
        for header, fields, block in split_records(stream_lines(batches)):
            member = gzip.compress(header + block + b"\r\n\r\n", mtime=0)
            length = len(member)
            if member[-1]:
                member += EMPTY_MEMBER
            yield (member[:-1], archive, offset, length, text_of(fields, b"warc-record-id"),
                   text_of(fields, b"warc-type"), text_of(fields, b"warc-target-uri")), len(member)
            offset += len(member)

    yield from in_batches(rows(), pa.schema([
        ("member", pa.binary()), ("archive", pa.int32()), ("offset", pa.int64()), ("length", pa.int64()),
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string())]))


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """The inflated archives cut at line feeds, in order, each archive within one task."""
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return lines.select(F.col("value").cast("binary"))


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under ``source`` with one gzip member per record; return the index.

    Archives go to ``target/archives``, the index to ``target/index``: for each
    record its archive, ``offset`` and ``length`` in bytes, id, type and URI. Each
    stream is inflated once, a record at a time. Small archives read by one task
    share a file. A damaged archive stops the job.
    """
    members = map_batches(archive_lines(spark, source), _members, MEMBERS).persist(StorageLevel.DISK_ONLY)
    # The text writer adds a separator after every row. It is the zero byte that ends
    # each member, so the file holds the members and nothing else.
    archives = f"{target}/archives"
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(archives)
    named = F.format_string("%05d.warc.gz", "archive")
    members.select(named.alias("archive"), *members.columns[2:]).write.parquet(f"{target}/index")
    members.unpersist()
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = files.Path(archives)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in system.listStatus(folder):
        name = file.getPath().getName()
        if name.startswith("part-"):
            system.rename(file.getPath(), files.Path(folder, f"{name.split('-')[1]}.warc.gz"))
    return spark.read.parquet(f"{target}/index")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[tuple, int]]:
        for _, fields, block in split_records(stream_lines(batches)):
            kind = text_of(fields, b"warc-type")
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = (text_of(fields, b"warc-payload-digest") or "").removeprefix("sha1:") or None
            size = len(payload)
            if kind == "revisit":
                payload = None
                size = next((int(x[15:]) for x in http.split(b"\r\n") if x[:15].lower() == b"content-length:"), None)
            elif digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{text_of(fields, b'warc-record-id')}: the payload doesn't match its digest")
            yield (text_of(fields, b"warc-record-id"), kind, text_of(fields, b"warc-target-uri"),
                   text_of(fields, b"warc-refers-to"), digest, size, payload), len(payload or b"")

    yield from in_batches(rows(), pa.schema([
        *((name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()), ("payload", pa.binary())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The HTTP records of gzip WARC archives, of one member or many.

    A revisit has no payload; its size is the one that its HTTP header states.
    Payloads that don't match their digest stop the job.
    """
    return map_batches(archive_lines(spark, path), _records, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report each page as read back."""
    folder = work_dir(spark, "warc")
    write_captures(read_table(spark, tables_dir, "pages"), f"{folder}/captures")
    normalise(spark, f"{folder}/captures", f"{folder}/seekable")
    page_id = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_archives(spark, f"{folder}/seekable/archives").select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
