"""Writing web pages to WARC archives, and reading archives in parallel byte ranges.

Every record is a gzip member of its own, so a task can start anywhere in a file: it looks for the
next gzip magic, checks that a WARC record begins there, and reads all records that start in its
range, the last one to its end beyond it.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialise, new_folder

MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RANGE_BYTES = 32 << 20
#: Tasks that read at most; with more ranges, each reads several.
MOST_READERS = 50_000
READ_BYTES = 1 << 20
#: Bytes of a candidate that are unpacked to see whether it is a record.
PROBE_BYTES = 512

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, url string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def record(page_id: int | None, url: str | None, payload: bytes, sha1: bytes,
           refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member. A revisit has the HTTP headers of its page but no payload."""
    name = "<urn:page:{}>".format
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name("" if page_id is None else page_id)}",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    text = "\r\n".join(["WARC/1.1", *head, "", ""]).encode("utf-8", "replace")
    return gzip.compress(text + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z"
                   ) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to new archives and return their (path, bytes).

    Of pages with equal payloads of ``least_bytes`` or more, the least page_id is stored as a
    response and the others refer to it. A null html is an empty payload. Rows that repeat a page_id
    each get a record, all responses if theirs is the least; a null page_id gives a response
    without a number, and is never referred to unless all equal pages lack one. Files are complete
    before a task names them, so what a lost or repeated task left behind is never read.
    """
    folder = new_folder(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(payload))
    stored = pages.select("page_id", "url", payload.alias("payload"), digest.alias("sha1"))
    firsts = (pages.select("page_id", digest.alias("sha1"), F.length(payload).alias("n"))
              .where(F.col("n") >= least_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("sha1", "first"))
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    marked = stored.join(firsts, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", "first", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        store.create_dir(path, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    data = record(*row, date)
                    out.write(data)
                    size += len(data)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return materialise(marked.mapInArrow(write, "path string, bytes long"), "archive-list")


def _unpack(file, at: int) -> tuple[bytes, int] | None:
    """The member that begins at ``at`` and where it ends; None if it is damaged or cut off."""
    file.seek(at)
    inflate, parts, end = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof:
            data = file.read(READ_BYTES)
            if not data:
                return None
            parts.append(inflate.decompress(data))
            end += len(data)
    except zlib.error:
        return None
    return b"".join(parts), end - len(inflate.unused_data)


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _next_record(file, at: int, end: int) -> int | None:
    """Where the first record starts in [at, end)."""
    while at < end:
        file.seek(at)
        data = file.read(min(READ_BYTES, end - at) + PROBE_BYTES)
        found = data.find(MAGIC)
        while 0 <= found < end - at:
            if _is_record(data[found:found + PROBE_BYTES]):
                return at + found
            found = data.find(MAGIC, found + 1)
        at += READ_BYTES
    return None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parse(data: bytes) -> tuple:
    """A record's fields in the order of RECORD_SCHEMA."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[:int(warc.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    return (warc.get("warc-record-id"), warc.get("warc-type"), warc.get("warc-refers-to"),
            warc.get("warc-target-uri"), warc.get("warc-payload-digest", "").removeprefix("sha1:"),
            int(_fields(http).get("content-length", len(payload))), payload)


def records_between(file, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records that start in [start, end); damaged ones are passed over."""
    at = _next_record(file, start, end)
    while at is not None:
        member = _unpack(file, at)
        if member:
            yield member[0]
        # the next member follows at once, unless something else lies between
        at = _next_record(file, member[1] if member else at + 1, end)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of ``archives`` (path, bytes), in the columns of RECORD_SCHEMA.

    Every range of ``range_bytes`` is read by a task of its own. Archives without bytes have no records.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = archives.select("path", "bytes", starts.alias("start"))
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    types = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string()))
                       for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _file_system(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for data in records_between(file, start, min(size, start + range_bytes)):
                        rows.append(dict(zip(names, parse(data))))
                        held += len(data)
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, types)

    # a number of its own keeps Spark from joining the ranges, whose rows are small, into one task
    readers = min(max(1, ranges.count()), MOST_READERS)
    return ranges.repartition(readers).mapInArrow(read, RECORD_SCHEMA)
