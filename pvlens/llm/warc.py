"""Write pages as WARC archives in shards that come out the same in every run, and read them back.

Records are sorted by page id within ranges of ids.  Each task writes its ranges to
temporary names, starts a new file when the compressed size reaches the limit, and
renames a file once it is whole.  A manifest lists the finished files; readers open
only those, so what a lost task leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.llm.bytesops import text_slices
from pvlens.llm.ranges import range_bounds, range_number
from pvlens.llm.stored import broadcast_if_small, stored

#: A shard holds about this much payload; smaller inputs still make up to 64 shards.
SHARD_BYTES = 1 << 28
LEAST_SHARDS = 64
#: Compressed size at which a file ends.
FILE_BYTES = 1 << 27
#: Payloads from this size on are stored once; repeats refer to the first.
REVISIT_BYTES = 100
#: Higher levels take half as long again for files two hundredths smaller.
COMPRESSION = 3
DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id, digest: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(f'{page_id} {digest}'.encode()).digest()[:16], version=5)}>"


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record with its headers; a revisit has the http headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Shard:
    """The files of one shard, each under a temporary name until it is whole."""

    def __init__(self, folder: str, shard: int):
        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.number, self.stream = shard, 0, None

    def add(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.path}/_temporary/{uuid.uuid4().hex}"
            self.files.create_dir(f"{self.path}/_temporary", recursive=True)
            self.stream, self.size, self.records, self.digest = self.files.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        packed = zlib.compress(record, COMPRESSION, 31)
        self.stream.write(packed)
        self.digest.update(packed)
        self.size += len(packed)
        self.records += 1

    def close(self) -> tuple:
        self.stream.close()
        self.files.move(self.temporary, f"{self.path}/{self.name}")
        self.stream, self.number = None, self.number + 1
        return self.name, self.records, self.size, self.digest.hexdigest()


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write a record for every row and return the manifest: ``file``, ``records``, ``bytes``, ``sha256``.

    Reads ``page_id``, ``url`` and ``html``; other columns are left out.  The payload is
    the html in UTF-8, empty where it is null.  Of records with equal payloads of
    ``REVISIT_BYTES`` or more the one with the smallest page id is a response and the
    others are revisits of it; rows that repeat that id are responses too.  Without any
    id all are responses.  ``folder`` is a url that every executor can write to.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    size = F.octet_length("payload")
    rows, total = pages.agg(F.count(F.lit(1)), F.sum(size)).first()
    bounds = range_bounds(pages, "page_id", max(1, min(LEAST_SHARDS, rows // 100), math.ceil((total or 0) / shard_bytes)))
    firsts = stored(
        pages.where(size >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    records = (
        pages.join(broadcast_if_small(firsts), "digest", "left")
        .withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))
        .withColumn("shard", range_number(F.col("page_id"), bounds)).drop("first_id")
        .repartition(len(bounds) + 1, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    )

    def write(batches):
        shard, done = None, []
        for rows in text_slices(batches, "payload"):
            columns = ("page_id", "url", "payload", "digest", "refers_to", "shard")
            for page_id, url, payload, digest, refers_to, number in zip(*(rows.column(c).to_pylist() for c in columns)):
                if shard is None or shard.shard != number or shard.size >= file_bytes:
                    if shard is not None:
                        done.append(shard.close())
                    if shard is None or shard.shard != number:
                        shard = _Shard(folder, number)
                shard.add(_record(page_id, url, payload, digest, refers_to, date))
        if shard is not None:
            done.append(shard.close())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["file", "records", "bytes", "sha256"])

    spark = pages.sparkSession
    records.mapInArrow(write, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(packed):
    """Decompress a stream of gzip members, one at a time."""
    member, parts = zlib.decompressobj(31), []
    while data := member.unused_data or packed.read(1 << 20):
        if member.eof:
            member, parts = zlib.decompressobj(31), []
        parts.append(member.decompress(data))
        if member.eof:
            yield io.BytesIO(b"".join(parts))
    if parts and not member.eof:
        raise ValueError("the archive ends within a record")


def _records(stream):
    """Headers and block of every record in one member."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in the manifest of ``folder``.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to``, ``url`` as archived and ``payload`` (null for
    revisits).  A payload that does not fit its digest fails the read.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")

    def parse(headers, block):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not fit its digest")
        number = lambda name: int(headers[name]) if name in headers else None
        return number("Page-Id"), size, digest, headers["WARC-Type"], number("Refers-To-Page-Id"), headers.get("WARC-Target-URI"), None if revisit else payload

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

    def batch_of(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                files, path = fs.FileSystem.from_uri(folder)
                with files.open_input_stream(f"{path}/{name}", compression=None) as packed:
                    rows, held = [], 0
                    for headers, block in (record for member in _members(packed) for record in _records(member)):
                        rows.append(parse(headers, block))
                        held += len(block)
                        if held > 1 << 22:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    return manifest.repartition(max(1, min(manifest.count(), 10_000))).mapInArrow(read, schema)
