"""WARC archives of web pages, and random access to archives without any.

Some tools compress a whole archive as one gzip stream; reading a record then
means inflating all before it.  The normaliser inflates such a stream once, from
start to end, writes every record as a gzip member of its own, and notes each
member's place in a sidecar index.  Memory stays at one record and a buffer,
whatever the archive's size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.files import read_at, read_stream, unique_path, write_stream
from millrace.llm.tables import arrow_schema, pick, read_table, record_batch, stored, text_or_empty
from millrace.session import fresh_location

GZIP = 31  # zlib's window bits for a gzip member
READ_BYTES = 1 << 20
INDEX_SUFFIX = ".idx"
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Archives start anew after so many bytes of records.
ARCHIVE_BYTES = 1 << 30


class Record(NamedTuple):
    """A WARC record: header fields and block."""

    fields: dict[str, str]
    block: bytes

    def encoded(self) -> bytes:
        head = "".join(f"{name}: {value}\r\n" for name, value in self.fields.items())
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + self.block + b"\r\n\r\n"

    def payload(self) -> bytes:
        """What follows the HTTP header of the block."""
        return self.block.partition(b"\r\n\r\n")[2]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page: object, url: str | None, date: str, payload: bytes, refers_to: object | None) -> Record:
    """A response with its payload, or a revisit that names the response holding an equal one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "about:blank").split()) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": RECORD_ID.format(refers_to)}
    return Record(fields, block)


def read_records(read: Callable[[int], bytes]) -> Iterator[Record]:
    """The records of an uncompressed stream, given how to read up to so many bytes of it."""
    held = bytearray()

    def fill(enough: Callable[[], bool]) -> bool:
        while not enough():
            more = read(READ_BYTES)
            if not more:
                return False
            held.extend(more)
        return True

    while True:
        if not fill(lambda: b"\r\n\r\n" in held):
            if held.strip():
                raise ValueError("the archive ends within a record's header")
            return
        head, _, _ = bytes(held[:held.index(b"\r\n\r\n")]).partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = next(int(v) for n, v in fields.items() if n.lower() == "content-length")
        start = len(head) + 4
        if not fill(lambda: len(held) >= start + size + 4):
            raise ValueError("the archive ends within a record")
        yield Record(fields, bytes(held[start:start + size]))
        del held[:start + size + 4]


def inflated(raw: io.RawIOBase | pa.NativeFile) -> Callable[[int], bytes]:
    """A reader of the text of a gzip file, in one or many members, with bounded memory."""
    state, rest = zlib.decompressobj(GZIP), b""

    def read(size: int) -> bytes:
        nonlocal state, rest
        while True:
            data = rest or raw.read(READ_BYTES)
            if state.eof:
                if not data:
                    return b""
                state = zlib.decompressobj(GZIP)
            elif not data:
                if state.unconsumed_tail:
                    raise ValueError("the gzip stream ends early")
                tail = state.flush()
                if not state.eof:
                    raise ValueError("the gzip stream ends early")
                return tail
            out = state.decompress(data, size)
            rest = state.unused_data if state.eof else state.unconsumed_tail
            if out:
                return out

    return read


class Place(NamedTuple):
    """A member of a normalised archive."""

    record_id: str
    offset: int
    size: int


def normalise(source: str, target: str) -> Iterator[Place]:
    """Rewrite an archive with one gzip member per record, and its sidecar index.

    The index has a line per record: offset, size and record id, tab-separated.
    """
    offset = 0
    with read_stream(source) as raw, write_stream(target) as out, write_stream(target + INDEX_SUFFIX) as index:
        for record in read_records(inflated(raw)):
            packer = zlib.compressobj(wbits=GZIP)
            member = packer.compress(record.encoded()) + packer.flush()
            out.write(member)
            place = Place(record.fields["WARC-Record-ID"], offset, len(member))
            index.write(f"{place.offset}\t{place.size}\t{place.record_id}\n".encode())
            offset += len(member)
            yield place


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write pages as gzip archives of one stream each; returns their paths (``archive``).

    ``pages`` has ``key``, ``url``, ``html`` and ``refers_to`` (null for a response).
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, packer, size = None, "", None, 0
        for batch in batches:
            for page, url, html, refers_to in zip(*(batch.column(c) for c in ("key", "url", "html", "refers_to"))):
                if out is None:
                    path = unique_path(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
                    out, packer, size = write_stream(path), zlib.compressobj(wbits=GZIP), 0
                record = page_record(page.as_py(), url.as_py(), date, html.as_py().encode(), refers_to.as_py()).encoded()
                out.write(packer.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])

    return pages.mapInArrow(run, "archive string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive; returns (archive, record_id, offset, size) of all records."""
    schema = "archive string, record_id string, offset long, size long"
    target = arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, out = unique_path(folder, "records", ".warc.gz"), []
                for place in normalise(source, path):
                    out.append((path, *place))
                    if len(out) >= 10_000:
                        yield record_batch(out, target)
                        out = []
                if out:
                    yield record_batch(out, target)

    # A task for each archive: the rows are few, and Spark would otherwise put them all into one.
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(run, schema)


def read_pages(index: DataFrame, key: str, key_type: str = "long") -> DataFrame:
    """Read the indexed records, each by its own member, and check their payloads.

    Returns the page's key, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to`` (the response's key for a revisit).
    """
    schema = f"`{key}` string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    target = arrow_schema(schema)

    def page_of(record_id: str | None) -> str | None:
        before, after = RECORD_ID.split("{}")
        name = record_id and record_id.removeprefix(before).removesuffix(after)
        return None if name == "None" else name

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, archive = "", None
        for batch in batches:
            out = []
            for path, offset, size in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "size"))):
                if path != opened:
                    opened, archive = path, io.BufferedReader(read_at(path), READ_BYTES)
                archive.seek(offset)
                record, = read_records(inflated(io.BytesIO(archive.read(size))))
                fields, digest = record.fields, record.fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and payload_digest(record.payload()) != digest:
                    raise ValueError(f"{fields['WARC-Record-ID']} in {path} doesn't match its digest")
                out.append((page_of(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), digest,
                            fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
            if out:
                yield record_batch(out, target)

    tasks = max(1, index.select("archive").distinct().count())
    order = "archive", "offset"
    places = index.select(*order, "size").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return places.mapInArrow(run, schema).withColumns({c: F.col(c).cast(key_type) for c in (key, "refers_to")})


def archive_pages(pages: DataFrame, key: str, url: str, html: str, date: str = "1970-01-01T00:00:00Z",
                  smallest_revisit: int = 0) -> DataFrame:
    """Write pages to archives with one member per record, and give the index of all records.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest key becomes a response and the others revisits of it;
    pages without a key are always responses.  A null html is an empty payload.
    Further columns are ignored.
    """
    spark = pages.sparkSession
    rows = pick(pages, key=key, url=url, html=html).withColumn("html", text_or_empty("html"))
    marked = rows.withColumn("digest", F.sha2("html", 256))
    # Stored first, so that its size is known: while few payloads repeat, no page has to move.
    shared = (marked.filter((F.octet_length("html") >= smallest_revisit) & F.col("key").isNotNull())
              .groupBy("digest").agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("digest", "holder"))
    pointed = (marked.join(stored(shared, "shared_payloads"), "digest", "left")
               .select("key", "url", "html", F.when(F.col("key") != F.col("holder"), F.col("holder")).alias("refers_to")))
    whole = stored(write_archives(pointed, fresh_location(spark, "page_archives"), date), "page_archive_list")
    return stored(normalise_archives(whole, fresh_location(spark, "page_records")), "page_record_index")


def archive_all_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back."""
    index = archive_pages(read_table(spark, source_dir, "pages"), "page_id", "url", "html")
    return read_pages(index, "page_id")
