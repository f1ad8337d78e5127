"""Web archives: write pages as WARC records with an index, and read chosen records back by byte range.

Every task writes its records to new files of bounded size, each record a gzip member of its own,
and returns an index row with its file, offset, length, URL and digest. The stored index names only
files of finished tasks, so a task that is run again leaves nothing behind that is ever read.
Reading takes any selection of index rows, sorts it by place and joins neighbouring ranges into one
request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_folder, stored

ARCHIVE_BYTES = 64 << 20
REQUEST_BYTES = 8 << 20
GAP_BYTES = 64 << 10
_INDEX = "page_id long, url string, record_type string, refers_to long, payload_digest string, file string, offset long, length long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, sha1: str) -> bytes:
    """One WARC record. A revisit holds the HTTP header of the page but not its payload."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(f"%{ord(c):02X}" if c < " " else c for c in url),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Profile": profile, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": refers_to}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parsed(data: bytes) -> dict[str, object]:
    """The contents of one record; a response whose payload doesn't fit its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda k: int(fields[k]) if k in fields else None
    sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and digest(payload) != sha1:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {
        "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID"),
        "payload_digest": sha1, "payload_bytes": int(_fields(http)["Content-Length"]), "payload": payload if whole else None,
    }


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.encode("utf-8")
                sha1 = digest(payload)
                data = gzip.compress(record(page_id, url, payload, refers_to, date, sha1), 4, mtime=0)
                out.write(data)
                kind = "response" if refers_to is None else "revisit"
                index.append((page_id, url, kind, refers_to, sha1, f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            if index:
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                names = [f.split()[0] for f in _INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), types, strict=True)], names=names)
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder`` and return the stored index.

    Of pages with the same payload of at least ``least_revisit_bytes`` bytes, the one with the
    smallest id is a response and the others refer to it. Repeated rows of that id are responses
    too. A null ``html`` is an empty payload; a page without an id refers to the others of its
    payload, or is a response where none of them has an id.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("content"))
    copies = pages.select("page_id", F.sha2(html, 256).alias("content"), F.octet_length(html).alias("size")).where(F.col("size") >= least_revisit_bytes)
    # Only payloads that occur more than once go into the join.
    copies = copies.groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(copies, "content", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return stored(rows.mapInArrow(_writer(folder, date), _INDEX), "warc-index")


def _requests(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Join neighbouring ranges of one file; the rows come sorted by file and offset."""
    name, ranges = "", []
    for file, offset, length in rows:
        far = ranges and (file != name or offset > sum(ranges[-1]) + GAP_BYTES or offset + length - ranges[0][0] > REQUEST_BYTES)
        if far:
            yield name, ranges
            ranges = []
        name = file
        ranges.append((offset, length))
    if ranges:
        yield name, ranges


def _reader(with_payload: bool):
    names = [f.split()[0] for f in _RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for file, ranges in _requests(rows):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as f:
                start = ranges[0][0]
                data = f.read_at(sum(ranges[-1]) - start, start)
            found = [parsed(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in ranges]
            if not with_payload:
                found = [r | {"payload": None} for r in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in zip(names, types, strict=True)], names=names)

    return read


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that the rows of ``index`` name; ``payload`` is null for revisits, or for all when not wanted."""
    places = index.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_reader(with_payload), _RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    index = write_archives(pages, run_folder(spark, "warc"))
    return read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
