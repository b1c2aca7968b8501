"""Web archives: writing pages as WARC records and reading selected records back.

Every record is a gzip member of its own. While records are written, their place, URL and
digest go to an index table, so that any selection of records can be read by byte range;
ranges that lie close together in an archive are read at once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import arrow_schema, in_small_batches, saved, slices
from fundcast.session import work_folder

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
FETCH_DATE = "1970-01-01T00:00:00Z"
INDEX = ("page_id bigint, url string, archive string, offset bigint, length bigint, "
         "payload_digest string")
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_digest string, payload_bytes bigint, payload binary")
_PAGE = re.compile(r"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of an equal earlier payload.

    Characters that a header cannot hold are percent-encoded in the URL.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
            f"WARC-Date: {FETCH_DATE}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of ``RECORDS`` from one record; a response's payload is checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, earlier = (_PAGE.fullmatch(fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page[1]) if page else None, "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": int(earlier[1]) if earlier else None,
            "payload_digest": digest, "payload_bytes": size, "payload": payload if response else None}


def write_archives(pages: DataFrame, revisit_from_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    Of records with equal payloads of at least ``revisit_from_bytes`` bytes the one with the
    smallest ``page_id`` is the response and the others revisit it. A null ``html`` is an
    empty payload. Rows that share the smallest id are all responses; a row without an id is
    a revisit unless no equal row has one. Archives lie in the shared work folder; an
    archive that a lost task left behind is in no index.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("key", F.when(F.length("payload") >= revisit_from_bytes, F.sha2("payload", 256)))
    copies = saved(pages.where("key is not null").groupBy(F.col("key").alias("copied")).agg(
        F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first")).where("n > 1").drop("n"),
        "page-copies")
    marked = pages.join(copies, F.col("key") == F.col("copied"), "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    folder, arrow = work_folder(pages.sparkSession, "archives"), arrow_schema(INDEX)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)
        store[0].create_dir(store[1])
        number, out, offset = 0, None, 0
        try:
            for batch in batches:
                for part in slices(batch):
                    rows = []
                    for row in part.to_pylist():
                        if out is None or offset >= archive_bytes:
                            if out:
                                out.close()
                            name = f"{TaskContext.get().taskAttemptId():08d}-{number:05d}.warc.gz"
                            out, offset, number = store[0].open_output_stream(
                                f"{store[1]}/{name}", compression=None), 0, number + 1
                        data = gzip.compress(record(**row), 3, mtime=0)
                        out.write(data)
                        rows.append({"page_id": row["page_id"], "url": row["url"],
                                     "archive": f"{folder}/{name}", "offset": offset,
                                     "length": len(data),
                                     "payload_digest": payload_digest(row["payload"])})
                        offset += len(data)
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
        finally:
            if out:
                out.close()

    return saved(in_small_batches(marked).mapInArrow(write, INDEX), "archive-index")


def read_ranges(places: list[tuple[int, int]], gap: int = GAP_BYTES,
                most: int = READ_BYTES) -> list[tuple[int, int, int]]:
    """Join sorted (offset, length) places into reads: first place, one past the last, end."""
    reads: list[tuple[int, int, int]] = []
    for i, (offset, length) in enumerate(places):
        if reads:
            first, _, end = reads[-1]
            if offset - end <= gap and offset + length - places[first][0] <= most:
                reads[-1] = (first, i + 1, max(end, offset + length))
                continue
        reads.append((i, i + 1, offset + length))
    return reads


def read_records(index: DataFrame) -> DataFrame:
    """The archived records that the rows of ``index`` name, with their payloads.

    Rows are sorted by archive and offset first, so that each task reads its archives from
    front to back. A revisit has no payload, but the size and digest of the one it refers to.
    """
    ordered = index.select("archive", "offset", "length").repartitionByRange(
        "archive", "offset").sortWithinPartitions("archive", "offset")
    arrow = arrow_schema(RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            names = list(dict.fromkeys(rows["archive"]))
            for name in names:
                start = rows["archive"].index(name)
                places = list(zip(rows["offset"], rows["length"]))[start:start + rows["archive"].count(name)]
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as file:
                    for first, last, end in read_ranges(places):
                        base = places[first][0]
                        data = file.read_at(end - base, base)
                        yield pa.RecordBatch.from_pylist(
                            [parse(gzip.decompress(data[o - base:o - base + n]))
                             for o, n in places[first:last]], schema=arrow)

    return ordered.mapInArrow(read, RECORDS)
