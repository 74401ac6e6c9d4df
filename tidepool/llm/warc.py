"""WARC archives: writing pages as records, and a sequential reader.

Each task writes the pages of its partition to one archive, a gzip member for each record, in a
folder that all executors share.  Only archives reported by tasks that succeeded are read, so a
task that is run again leaves an unused file at worst.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.llm.common import table
from tidepool.session import work_dir

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
LEAST_REVISIT = 1000
CHUNK = 1 << 16
BATCH_BYTES = 1 << 22
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, valid boolean, record_id string, refers_to_record string, payload binary")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(uri if urlsplit(uri).scheme else f"file://{uri}")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    """The page that a record id stands for; None for ids that other writers gave."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def plain_digest(digest: str) -> tuple[str, str]:
    """Algorithm and lower-case hex value of a digest header, whose value may be in hex or base32."""
    name, _, value = digest.strip().partition(":")
    name = name.lower().replace("-", "")
    size = hashlib.new(name).digest_size if name in hashlib.algorithms_guaranteed else 0
    if size and len(value.rstrip("=")) == -(-size * 8 // 5):
        value = base64.b32decode(value.rstrip("=").upper() + "=" * (-len(value.rstrip("=")) % 8)).hex()
    return name, value.lower()


def holds(digest: str | None, content: bytes) -> bool:
    """Whether ``content`` has this digest; true for none, and for algorithms that Python lacks."""
    name, value = plain_digest(digest or "")
    known = name in hashlib.algorithms_guaranteed and not name.startswith("shake")
    return not known or hashlib.new(name, content).hexdigest() == value


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a page that refers to another is stored without its payload."""
    block = HTTP + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_uri(page_id), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:  # characters that would break the header are percent-encoded
        head["WARC-Target-URI"] = "".join(x if x.isprintable() and x != " " else quote(x) for x in url)
    if refers_to is not None:
        head["WARC-Refers-To"] = _page_uri(refers_to)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """``pages`` with ``digest`` and ``refers_to``, the largest page id with an equal payload.

    Payloads under LEAST_REVISIT bytes are never shared, and pages that hold the largest id
    themselves refer to none.  The ids are summed up for each digest before the shuffle; a digest
    that a third of the pages share is a skewed join, which Spark splits.
    """
    body = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    digested = pages.withColumn("digest", F.sha1(body))
    shared = (digested.where(F.length(body) >= LEAST_REVISIT).groupBy("digest")
              .agg(F.max(id_col).alias("first"), F.count("*").alias("pages")).where("pages > 1")
              .select(F.col("digest").alias("of"), "first"))
    return (digested.join(shared, F.col("digest") == F.col("of"), "left")
            .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col(id_col)), F.col("first"))).drop("of", "first"))


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns their paths and record counts.

    Null payloads count as empty, null ids and URLs are left out of the record.
    """
    rows = mark_revisits(pages.select("page_id", "url", "html")).select("page_id", "url", F.coalesce("html", F.lit("")), "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        path, out, count = f"{base}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                out.write(record(page_id, url, html.encode(), digest, refers_to, date))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member in turn; only one record is held at a time."""
    packed = stream.read(CHUNK)
    while packed:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not packed:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(packed))
            packed = unpacker.unused_data if unpacker.eof else stream.read(CHUNK)
        yield b"".join(parts)
        packed = packed or stream.read(CHUNK)


def parse(content: bytes) -> tuple:
    """A record's fields in the order of RECORDS; ``valid`` tells whether those digests hold that it has.

    Records of any type and writer are taken.  The payload is what follows the HTTP header, or the whole block
    where there is none.  A missing payload digest is computed; a revisit without one has none.
    """
    top, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", top.decode(errors="replace")).split("\r\n")
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(head["content-length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("the record's length differs from its Content-Length")
    block, kind, given = rest[:size], head["warc-type"], head.get("warc-payload-digest")
    http = head.get("content-type", "").startswith("application/http")
    payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2] if http else block
    valid = holds(head.get("warc-block-digest"), block) and (payload is None or holds(given, payload))
    digest = plain_digest(given)[1] if given else None if payload is None else hashlib.sha1(payload).hexdigest()
    length = head.get("warc-payload-length")
    number, source = head.get("warc-record-id"), head.get("warc-refers-to")
    return (_page_id(number), head.get("warc-target-uri"), kind, _page_id(source), int(length) if length else None if payload is None else len(payload),
            digest, valid, number, source, payload)


def read_warc(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of ``archives`` (path) in ``folder``, each archive read in sequence by one task.

    Revisits have no payload of their own.  ``payloads=False`` checks payloads but leaves them out.
    """
    spark = archives.sparkSession
    schema = to_arrow_schema(spark.createDataFrame([], RECORDS).schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for content in members(stream):
                        row = parse(content)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += 200 + len(rows[-1][-1] or b"")
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    target = work_dir(spark, "warc")
    archives = write_warc(table(spark, folder, "pages"), target)
    return read_warc(archives, target, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "valid")
