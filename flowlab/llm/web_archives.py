"""Web pages as WARC archives with a gzip member and an index entry for each record.

Crawlers often deliver an archive as one gzip stream, which can only be read
from its start.  ``normalise`` inflates such a file once, writes every record
as a member of its own and notes in an index where each begins, so that any
record can be read alone.  Pages whose payload another page already brought
are stored as short revisit records.
"""
from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.stored import looked_up, stored, task_for_each
from flowlab.session import work_path

CHUNK = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages carry no capture time, so that the same pages give the same records.
_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: object, url: str | None, payload: bytes, refers_to: object | None) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if refers_to is not None else payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        # a page without an id has a record name without one
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": _DATE,
        # line ends in a URL would start a new header
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def parse_headers(block: bytes) -> dict[str, str]:
    """Headers of a record by lower-case name."""
    lines = block.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}


def inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces of bounded size."""
    unpack = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            if unpack.eof:
                unpack = zlib.decompressobj(31)
            yield unpack.decompress(chunk, CHUNK)
            chunk = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
    if not unpack.eof:
        raise ValueError("the gzip stream ends in the middle")


def records(content: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with the blank lines that end them."""
    waiting = bytearray()
    needed, searched = None, 0
    for piece in content:
        waiting += piece
        while True:
            if needed is None:
                end = waiting.find(b"\r\n\r\n", max(0, searched - 3))
                if end < 0:
                    searched = len(waiting)
                    break
                needed = end + 4 + int(parse_headers(bytes(waiting[:end]))["content-length"]) + 4
            if len(waiting) < needed:
                break
            yield bytes(waiting[:needed])
            del waiting[:needed]
            needed, searched = None, 0
    if waiting:
        raise ValueError("the archive ends in the middle of a record")


def normalise(source, archive, index) -> int:
    """Copy an archive record by record from one open file to another; returns the number of records.

    Each becomes a gzip member.  The index gets a line of JSON for it with its
    id, the offset of the member and its length.
    """
    offset = count = 0
    for record in records(inflate(iter(lambda: source.read(CHUNK), b""))):
        pack = zlib.compressobj(4, zlib.DEFLATED, 31)
        member = pack.compress(record) + pack.flush()
        archive.write(member)
        name = parse_headers(record[:record.index(b"\r\n\r\n")])["warc-record-id"]
        index.write(json.dumps({"id": name, "offset": offset, "length": len(member)}).encode() + b"\n")
        offset += len(member)
        count += 1
    return count


def write_archives(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """Store pages in normalised archives under the shared folder (archive, index, records: one row each).

    A null page is stored as an empty one.  Of pages with equal payloads the
    one with the smallest id is the response and the others refer to it.  Every
    row gives one record, also where several rows share an id.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         F.coalesce(html_column, F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    digests = stored(pages.select("id", "digest"), "payloads")
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = stored(digests.join(first.drop("pages"), "digest").where("id != refers_to")
                      .select("id", "digest", "refers_to").distinct(), "revisits")
    folder = work_path(spark, "archives")
    delivered, final = f"{folder}/delivered", f"{folder}/records"
    for path in (delivered, final):
        files, place = FileSystem.from_uri(path)
        files.create_dir(place, recursive=True)

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one archive for each batch, as a single gzip stream; a repeated task writes under new names
        files, place = FileSystem.from_uri(delivered)
        for batch in batches:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with files.open_output_stream(f"{place}/{name}", compression=None) as out:
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                for page, url, html, refers_to in zip(*batch.columns, strict=True):
                    out.write(pack.compress(format_record(page.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())))
                out.write(pack.flush())
            yield pa.RecordBatch.from_pydict({"name": [name]})

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, source = FileSystem.from_uri(delivered)
        _, place = FileSystem.from_uri(final)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                target = f"{place}/{uuid.uuid4().hex}.warc.gz"
                with (files.open_input_stream(f"{source}/{name}", compression=None) as old,
                      files.open_output_stream(target, compression=None) as new,
                      files.open_output_stream(f"{target}.index", compression=None) as index):
                    count = normalise(old, new, index)
                archive = f"{final}/{target.rpartition('/')[2]}"
                yield pa.RecordBatch.from_pydict({"archive": [archive], "index": [f"{archive}.index"],
                                                  "records": pa.array([count], pa.int64())})

    names = stored(looked_up(pages, revisits, ["id", "digest"]).select("id", "url", "html", "refers_to")
                   .mapInArrow(deliver, "name string"), "delivered-archives")
    archives = stored(task_for_each(names).mapInArrow(rewrite, "archive string, index string, records long"),
                      "normalised-archives")
    files, place = FileSystem.from_uri(delivered)  # made above in this run, and no longer needed
    files.delete_dir(place)
    return archives


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives (id, url, type, digest, payload_length, refers_to, payload)."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                files, place = FileSystem.from_uri(index)
                with files.open_input_stream(place, compression=None) as f:
                    entries = [json.loads(x) for x in f.read().splitlines()]
                yield pa.RecordBatch.from_pydict({
                    "archive": pa.array([archive] * len(entries), pa.string()),
                    "offset": pa.array([e["offset"] for e in entries], pa.int64()),
                    "length": pa.array([e["length"] for e in entries], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for archive, offset, length in zip(*map(pa.Array.to_pylist, batch.slice(start, 256).columns), strict=True):
                    if archive != opened:
                        files, place = FileSystem.from_uri(archive)
                        opened, file = archive, files.open_input_file(place)
                    file.seek(offset)
                    head, _, body = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                    h = parse_headers(head)
                    payload = body[:int(h["content-length"])].partition(b"\r\n\r\n")[2]
                    rows.append({"id": _page(h["warc-record-id"]), "url": h["warc-target-uri"], "type": h["warc-type"],
                                 "digest": h["warc-payload-digest"].removeprefix("sha1:"),
                                 "payload_length": int(h["x-payload-length"]), "refers_to": _page(h.get("warc-refers-to")),
                                 "payload": payload if h["warc-type"] == "response" else None})
                yield pa.RecordBatch.from_pylist(rows, schema=fields)

    fields = pa.schema([("id", pa.string()), ("url", pa.string()), ("type", pa.string()), ("digest", pa.string()),
                        ("payload_length", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])
    return (task_for_each(archives.select("archive", "index")).mapInArrow(locate, "archive string, offset long, length long")
            .mapInArrow(read, "id string, url string, type string, digest string, payload_length long, "
                              "refers_to string, payload binary"))


def _page(name: str | None) -> str | None:
    return name.removeprefix("<urn:page:").removesuffix(">") or None if name else None
