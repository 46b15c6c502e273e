"""WARC archives with an index, read back by coalesced byte ranges.

Every task writes the records of its pages into archives of its own, each record a
gzip member, and returns where each one lies. These rows are the index. Reading starts
from it: selected records are sorted by place, neighbours are fetched in one read, and
each record is unpacked from its slice. Pages with equal payloads are stored once;
the others are revisit records that name the first.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

ARCHIVE_BYTES = 256 << 20  # an archive that has grown to this is closed
READ_BYTES = 8 << 20  # fetched at once
GAP_BYTES = 64 << 10  # of unwanted records, read over rather than skipped
INDEX = "file string, offset long, length long, url string, digest string, page_id long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, own_digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit holds no payload."""
    block = HTTP_HEADER + payload if refers_to is None else b""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="".join(map(chr, range(0x21, 0x7F)))),
        "WARC-Payload-Digest": f"sha1:{own_digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; raises if the payload doesn't match its digest."""
    raw = zlib.decompress(member, 31)
    lines, _, rest = raw.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    payload = rest[:int(head["Content-Length"])].removeprefix(HTTP_HEADER)
    if head["WARC-Type"] == "response" and f"sha1:{digest(payload)}" != head["WARC-Payload-Digest"]:
        raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
    return head, payload


def payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Payloads that a page with a smaller id has too: page_id, digest and refers_to."""
    own = pages.select("page_id", F.sha1(payload()).alias("digest"), F.octet_length(payload()).alias("size")) \
        .where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    first = own.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return own.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive every page below ``folder``, a URI that all executors reach; returns the index.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is stored and the others refer to it. A null html is an empty
    payload; a page without an id is always stored. Rows that share a page_id are told apart by their payload. A task that is repeated writes new
    archives, and the index names only those of the attempt that counted.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(_parse_datatype_string(INDEX))

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode("utf-8", "surrogatepass")
                own = digest(payload)
                member = record(page_id, url, payload, own, refers_to, date)
                out.write(member)
                rows.append((name, offset, len(member), url, own, page_id))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if out:
            out.close()

    pages.select("page_id", "url", "html", F.sha1(payload()).alias("digest")).join(revisits(pages, least_bytes), ["page_id", "digest"], "left") \
        .select("page_id", "url", "html", "refers_to").mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def ranges(places: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted (file, offset, length) joined into reads: file, start, end, and the records inside."""
    reads: list = []
    for file, offset, length in places:
        last = reads[-1] if reads else None
        if last and last[0] == file and 0 <= offset - last[2] <= GAP_BYTES and offset + length - last[1] <= READ_BYTES:
            last[2] = offset + length
            last[3].append((offset, length))
        else:
            reads.append([file, offset, offset + length, [(offset, length)]])
    return [tuple(r) for r in reads]


def read(index: DataFrame, folder: str, html: bool = False) -> DataFrame:
    """The records that ``index`` (or any selection of its rows) names, read from the archives.

    With ``html``, the stored payload comes along; it is null for revisits.
    """
    wanted = RECORD + (", html string" if html else "")
    schema = to_arrow_schema(_parse_datatype_string(wanted))

    def number(value: str | None) -> int | None:
        digits = value[len("<urn:page:"):-1] if value else ""
        return int(digits) if digits else None

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start, end, inside in ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                with store.open_input_file(f"{root}/{file}") as archive:
                    block = archive.read_at(end - start, start)
                rows = []
                for offset, length in inside:
                    head, payload = parse(block[offset - start:offset - start + length])
                    kind = head["WARC-Type"]
                    rows.append((number(head["WARC-Record-ID"]), int(head["Payload-Length"]), head["WARC-Payload-Digest"][5:], kind,
                                 number(head.get("WARC-Refers-To")), payload.decode("utf-8", "replace") if kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return index.select("file", "offset", "length").repartitionByRange("file", "offset") \
        .sortWithinPartitions("file", "offset").mapInArrow(run, wanted)
