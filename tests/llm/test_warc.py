"""Archives: an exact round trip, one gzip member per record, and broken streams."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from millrace.llm.warc import Record, archive_pages, inflated, normalise, read_pages, read_records

SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 40}\r\n\r\né</p>" * (i % 7)) for i in range(200)]
    rows += [(500, None, None), (501, "http://a b\r\nX: y", ""), (None, "http://a", "<p>lost</p>"), (502, "u", "x" * 3_000_000)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).withColumn("KEY", F.lit(1)).repartition(3)
    index = archive_pages(df, "page_id", "url", "html")
    got = {r.page_id: r for r in read_pages(index, "page_id").collect()}
    assert set(got) == {r[0] for r in rows} and index.count() == len(rows)
    for page, _, html in rows:
        equal = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        wanted = max(equal) if page is not None and page != max(equal) else None
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        assert (r.record_type, r.refers_to) == ("revisit" if wanted else "response", wanted)
    assert read_pages(archive_pages(df.limit(0), "page_id", "url", "html"), "page_id").collect() == []


def test_small_payloads_stay_responses(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long"), (4, "u", "long")], SCHEMA)
    got = read_pages(archive_pages(df, "page_id", "url", "html", smallest_revisit=3), "page_id").collect()
    assert {r.page_id for r in got if r.record_type == "revisit"} == {3}


def test_normaliser_rewrites_one_stream_into_members(tmp_path):
    records = [Record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{i}>", "Content-Length": str(len(b))}, b)
               for i, b in enumerate([b"", b"\r\n\r\n", b"abc" * 1_500_000, b"WARC/1.1\r\n"])]
    source, target = tmp_path / "whole.warc.gz", tmp_path / "records.warc.gz"
    plain = b"".join(r.encoded() for r in records)
    for data in (gzip.compress(plain), gzip.compress(plain[:90]) + gzip.compress(plain[90:])):
        source.write_bytes(data)
        places = list(normalise(str(source), str(target)))
        archive = target.read_bytes()
        assert gzip.decompress(archive) == plain
        for place, record in zip(places, records, strict=True):
            assert gzip.decompress(archive[place.offset:place.offset + place.size]) == record.encoded()
        lines = (tmp_path / "records.warc.gz.idx").read_text().splitlines()
        assert lines == [f"{p.offset}\t{p.size}\t{p.record_id}" for p in places]


def test_cut_streams_are_errors():
    whole = gzip.compress(Record({"Content-Length": "50000"}, bytes(range(250)) * 200).encoded())
    with pytest.raises(ValueError, match="ends early"):
        list(read_records(inflated(io.BytesIO(whole[:-20]))))
    with pytest.raises(ValueError, match="within a record"):
        list(read_records(inflated(io.BytesIO(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))))
