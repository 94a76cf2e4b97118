"""Convert legacy ARC web archives to WARC, and read WARC archives.

Archives are read as whole files and parsed record by record in a stream; they
are written by Spark's own text writer, whose line separator is the blank line
that ends a WARC record. Both work on every file system that Spark can reach.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.staging import Staging

CAPTURE = "capture_id long, record_id string, url string, ip string, archived_at string, content_type string"
NUMBER = re.compile(r"-?[0-9]{1,19}")
RECORD = f"{CAPTURE}, truncated boolean, payload_bytes long, payload_digest string"


def _open(content: bytes) -> IO[bytes]:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _http(block: bytes) -> tuple[dict[str, str], int]:
    """Headers of an HTTP response and where its payload starts; none and 0 for other blocks."""
    if not block.startswith(b"HTTP/") or (end := block.find(b"\r\n\r\n")) < 0:
        return {}, 0
    lines = block[:end].decode("latin-1").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bool]]:
    """Parse one ARC file: yields (offset, header fields, block, whether it is cut short).

    The file's version block names the fields of every later header line: five in
    version 1, ten in version 2. The last field is the length of what follows.
    """
    stream = _open(content)
    line = stream.readline()
    if not line:
        return
    if not line.startswith(b"filedesc://"):
        raise ValueError("not an ARC file: it doesn't start with a version block")
    about = io.BytesIO(stream.read(int(line.split()[-1])))
    version = about.readline().split()[0]
    names = [n.decode().lower() for n in about.readline().split()]
    if (version, len(names)) not in ((b"1", 5), (b"2", 10)):
        raise ValueError(f"unknown ARC version {version!r} with {len(names)} fields")
    while True:
        at = stream.tell()
        line = stream.readline()
        if not line:
            return
        if line == b"\n":
            continue
        fields = dict(zip(names, line.decode("utf-8", "surrogateescape").rstrip("\r\n").rsplit(" ", len(names) - 1)))
        block = stream.read(length := int(fields["archive-length"]))
        yield at, fields, block, len(block) < length


def read_arc(spark: SparkSession, path: str, id_header: str = "X-Capture-Id", with_blocks: bool = True) -> DataFrame:
    """Read a folder of ARC files, one row per record.

    ``capture_id`` comes from the HTTP header ``id_header``, else from the file and
    offset. The payload is what follows the HTTP headers, or the whole block. With
    ``with_blocks`` the rows also hold ``block``.
    """

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for at, fields, block, short in arc_records(content.as_py()):
                    headers, start = _http(block)
                    name = hashlib.sha256(f"{path.rsplit('/', 1)[-1]}:{at}".encode()).digest()
                    own = headers.get(id_header.lower(), "")
                    capture = int(own) if NUMBER.fullmatch(own) else int.from_bytes(name[:8]) >> 2
                    rows.append(
                        (capture, str(uuid.UUID(bytes=name[:16], version=5)), fields["url"], fields["ip-address"], fields["archive-date"], fields["content-type"], short)
                        + (len(block) - start, hashlib.sha256(memoryview(block)[start:]).hexdigest(), *([block] if with_blocks else []))
                    )
                    size += len(block) * with_blocks + 200
                    if size > 1 << 23:
                        yield _batch(rows, with_blocks)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, with_blocks)

    schema = RECORD + ", block binary" * with_blocks
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, schema)


def _batch(rows: list[tuple], with_blocks: bool) -> pa.RecordBatch:
    names = [c.split()[0] for c in RECORD.split(", ")] + ["block"] * with_blocks
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, id_header: str = "X-Capture-Id", revisit_bytes: int = 100) -> None:
    """Convert a folder of ARC files to gzipped WARC files in the new folder ``warc_path``.

    Record ids, dates and payload digests are made from what the ARC holds. Of
    captures with equal payloads of at least ``revisit_bytes``, that with the
    smallest ``capture_id`` becomes a response and the others become revisits that
    refer to it and hold the HTTP headers alone. A record that the ARC cuts short
    keeps what is there and is marked as truncated.
    """
    staging = Staging(spark, "arc-index")
    index = staging.write(read_arc(spark, arc_path, id_header, with_blocks=False), "records")
    named = index.filter(F.col("payload_bytes") >= revisit_bytes)
    first = named.groupBy("payload_digest").agg(F.min(F.struct("capture_id", "record_id", "url", "archived_at")).alias("first"), F.count("*").alias("n"))
    later = named.join(first.filter("n > 1"), "payload_digest").filter(F.col("record_id") != F.col("first.record_id"))
    records = read_arc(spark, arc_path, id_header).join(later.select("record_id", "first"), "record_id", "left")

    def date(c):
        return F.regexp_replace(c, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    again = F.col("first").isNotNull()
    size = F.octet_length("block")
    web = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    block = F.when(again, F.expr("substring(block, 1, octet_length(block) - int(payload_bytes))")).otherwise(F.col("block"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").when(F.col("url").startswith("dns:") & ~web, "resource").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), date("archived_at")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), "first.record_id", F.lit(">")),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), "first.url"),
        F.concat(F.lit("WARC-Refers-To-Date: "), date("first.archived_at")),
        F.concat(F.lit("Content-Type: "), F.when(web, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.when(again, size - F.col("payload_bytes")).otherwise(size).cast("string")),
    )
    text = F.concat(header, F.lit("\r\n\r\n"), block.cast("string"))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse one WARC file by its declared lengths: yields (header fields in lower case, block)."""
    stream = _open(content)
    while line := stream.readline():
        if line in (b"\r\n", b"\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't start with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, id_header: str = "X-Capture-Id") -> DataFrame:
    """Read a folder of WARC files, one row per record.

    Returns ``record_id``, ``record_type``, ``url``, ``archived_at``, ``capture_id`` (from the HTTP header
    ``id_header``, else null), ``payload_bytes``, ``payload_digest`` (bare SHA-256 of the payload read;
    for revisits, that which they declare) and ``refers_to`` (a record id).
    """

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(content.as_py()):
                    headers, start = _http(block)
                    own, kind = headers.get(id_header.lower(), ""), fields["warc-type"]
                    size, digest = len(block) - start, None
                    if kind == "revisit":
                        size = int(fields.get("x-payload-length", -1))
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
                    else:
                        digest = hashlib.sha256(memoryview(block)[start:]).hexdigest()
                    bare = [fields.get(k, "").removeprefix("<urn:uuid:").rstrip(">") or None for k in ("warc-record-id", "warc-refers-to")]
                    rows.append((bare[0], kind, fields.get("warc-target-uri"), fields.get("warc-date"), int(own) if NUMBER.fullmatch(own) else None, size, digest, bare[1]))
                if rows:
                    kinds = [*[pa.string()] * 4, pa.int64(), pa.int64(), pa.string(), pa.string()]
                    names = ["record_id", "record_type", "url", "archived_at", "capture_id", "payload_bytes", "payload_digest", "refers_to"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "record_id string, record_type string, url string, archived_at string, capture_id long, payload_bytes long, payload_digest string, refers_to string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def captures(records: DataFrame) -> DataFrame:
    """Rows of :func:`read_warc` by capture, each revisit with the ``capture_id`` it refers to.

    Returns ``capture_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    targets = records.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("capture_id").alias("target"))
    found = records.join(targets, "refers_to", "left")
    return found.select("capture_id", "payload_bytes", "payload_digest", "record_type", F.col("target").alias("refers_to"))
