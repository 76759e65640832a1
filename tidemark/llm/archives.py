"""WARC archives compressed record by record with a shared Zstandard dictionary.

Every task writes archives of bounded size.  The first records it sees train a
dictionary, which leads the file in a skippable frame; each record then is a
frame of its own, so any record can be read alone, yet compresses as if it
followed others.  Pages whose payload another page has too are written as
revisits of it and carry no payload.

The folder must be storage that all executors reach.  File names differ with
every attempt of a task, and only archives named in the returned list count, so
a lost executor leaves nothing half-written in the result.

Defined results: a null page is an empty payload; records with payloads under
1000 bytes are never revisits; a null URL is left out; rows that repeat an id
and its payload are each written; without pages there is no archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir

LEAST_SHARED = 1000  # bytes of payload
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
ARCHIVE_BYTES = 256 << 20
DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that holds a dictionary

_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_ARCHIVE = "path string, records bigint, bytes bigint"
_RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location that Spark names, with or without a scheme."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, a response with its payload or a revisit without."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    block = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def train(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records; from too few to train on, their plain beginning."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Writes all pages below ``folder``; returns the list of archives, itself stored there."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    given = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    given = given.withColumn("digest", F.sha1("payload"))
    shared = given.where(F.octet_length("payload") >= least_shared).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1 and response is not null").drop("n")
    records = given.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = storage(folder)
        files.create_dir(root)
        rows = (r for b in batches for r in zip(*(b[c] for c in ("page_id", "url", "payload", "refers_to"))))
        made = (record(*(x.as_py() for x in r), date) for r in rows)
        number, waiting = 0, next(made, None)
        while waiting is not None:
            samples, size = [], 0
            while waiting is not None and size < SAMPLE_BYTES:
                samples.append(waiting)
                size += len(waiting)
                waiting = next(made, None)
            dictionary = train(samples)
            compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number:04d}.warc.zst"
            with files.open_output_stream(f"{root}/{name}") as out:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                count = 0
                while samples or waiting is not None and out.tell() < ARCHIVE_BYTES:
                    if samples:
                        entry = samples.pop(0)
                    else:
                        entry, waiting = waiting, next(made, None)
                    out.write(compressor.compress(entry))
                    count += 1
                written = out.tell()
            yield pa.record_batch([[f"{folder}/{name}"], [count], [written]], ["path", "records", "bytes"])
            number += 1

    listing = f"{folder}/archives.parquet"
    records.mapInArrow(write, _ARCHIVE).write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def records_of(path: str) -> Iterator[bytes]:
    """The records of one archive, decompressed one after another."""
    files, name = storage(path)
    with files.open_input_stream(name) as stream:
        magic, size = struct.unpack("<II", stream.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
        rest = stream.read(1 << 16)
        while rest:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not rest:
                    raise ValueError(f"{path} ends inside a record")
                parts.append(frame.decompress(rest))
                rest = frame.unused_data if frame.eof else stream.read(1 << 16)
            yield b"".join(parts)
            rest = rest or stream.read(1 << 16)


def parse(entry: bytes) -> tuple:
    """Page id, URL, payload length and digest, type, and the page that a revisit refers to."""
    head, _, block = entry.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest.hex(), fields["WARC-Type"], page("WARC-Refers-To")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                for entry in records_of(path):
                    rows.append(parse(entry))
                    if len(rows) == 5000:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to archives and read back from them."""
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), work_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
