"""Web archives of zstandard frames: write pages as WARC records and read them back.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so that any record can be decompressed alone.
The reader loads the dictionary, decodes frame after frame and checks version,
lengths and digests; a damaged archive raises ``ValueError``.

Of pages with the same payload of at least ``REVISIT_BYTES`` bytes only the one
with the largest id is stored in full; the others are revisit records that name
it.  Shorter payloads are always stored.

Defined results: a null payload is empty; a null page id or url is left out of
the record and read back as null; a page without an id never revisits and is
never revisited; rows that repeat the largest id are all stored in full.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import staged, table
from martlet.sources.paths import fresh_folder

DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 1 << 20
CHUNK = 1 << 16
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a Hadoop-style location; ``file:`` may have one or three slashes, ``s3a:`` and ``s3n:`` are S3."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, with the full length, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", date),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", _name(refers_to)))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple:
    """Fields of one decompressed record in the order of ``RECORD``, after checking lengths and digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != "WARC/1.1" or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("WARC record with a wrong version or length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("WARC payload does not match its length or digest")
    url = fields.get("WARC-Target-URI")
    refers_to = _number(fields.get("WARC-Refers-To"))
    return _number(fields["WARC-Record-ID"]), url, kind, size, digest, refers_to, payload if kind == "response" else None


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict]:
    """The leading skippable frame and the dictionary in it, trained if the samples allow it."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        trained = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0"), zstandard.DICT_TYPE_RAWCONTENT)
    content = trained.as_bytes()
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content, trained


def write_archive(path: str, records: list[bytes]) -> None:
    sample, size = [], 0
    for r in records:
        if size >= SAMPLE_BYTES:
            break
        sample.append(r[:CHUNK])
        size += len(sample[-1])
    frame, trained = dictionary_frame(sample)
    compress = zstandard.ZstdCompressor(level=3, dict_data=trained).compress
    system, where = _filesystem(path)
    with system.open_output_stream(where, compression=None) as out:
        out.write(frame)
        for r in records:
            out.write(compress(r))


def read_archive(path: str) -> Iterator[tuple]:
    """The records of one archive in order, decompressed frame by frame."""
    system, where = _filesystem(path)
    with system.open_input_stream(where, compression=None) as source:
        magic, length = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} has no leading dictionary frame")
        content = source.read(length)
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        context = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        data = source.read(CHUNK)
        while data:
            frame, parts = context.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(CHUNK)
            yield parse(b"".join(parts))
            data = data or source.read(CHUNK)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest`` and ``refers_to``, the page that holds the same payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    plain = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    groups = plain.where(f"length(payload) >= {REVISIT_BYTES}").groupBy("digest")
    groups = groups.agg(F.max("page_id").alias("holder"), F.count("page_id").alias("n")).where("n > 1").drop("n")
    return plain.join(staged(groups, "payload-groups"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page into archives below ``folder`` and return their paths, one ``archive`` per row.

    Archives hold up to ``ARCHIVE_BYTES`` of records and have names of their own
    per attempt.  Only those listed by finished tasks are in the result, so a
    retried or lost task leaves no record twice.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0

        def flush() -> pd.DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_archive(path, records)
            records.clear()
            return pd.DataFrame({"archive": [path]})

        system, where = _filesystem(folder)
        system.create_dir(where, recursive=True)
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))
            for page_id, url, payload, digest, refers_to in zip(*columns):
                page, holder = (None if pd.isna(v) else int(v) for v in (page_id, refers_to))
                records.append(record(page, url, bytes(payload), digest, holder, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    size = 0
        if records:
            yield flush()

    # Ids travel as text: pandas would turn long integers beside nulls into floating-point numbers.
    rows = with_revisits(pages).select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to")
    )
    return staged(rows.mapInPandas(write, "archive string"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the listed archives, with the columns of ``RECORD``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names, dtype=object)
            return out.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

        for batch in batches:
            for path in batch["archive"]:
                rows, size = [], 0
                for row in read_archive(path):
                    rows.append(row)
                    size += row[3]
                    if size >= 16 << 20:
                        yield frame(rows)
                        rows, size = [], 0
                if rows:
                    yield frame(rows)

    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism).mapInPandas(read, RECORD)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and report every record."""
    archives = write_archives(table(spark, folder, "pages"), fresh_folder(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
