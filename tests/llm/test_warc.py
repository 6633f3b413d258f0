"""An archive gives back every page, and damage is found."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from feedmill.llm import warc

WHEN = "2024-01-01T00:00:00Z"


def test_round_trip(spark, scratch):
    long, short = "é<p>" * 40, "x"
    rows = [(7, "http://a/", long), (3, "http://b/ c\r\nX: y", long), (9, None, long), (4, "u", short), (5, "u", short),
            (6, "u", None), (8, "u", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    warc.write_archive(pages, f"{scratch}/archive", WHEN)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    got = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.refers_to} == {7: ("revisit", 3), 9: ("revisit", 3)}
    for page_id, _, html in rows:
        r, data = got[page_id], (html or "").encode()
        assert bytes(r.payload) == data and r.payload_bytes == len(data)
        assert r.payload_digest == hashlib.sha256(data).hexdigest()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) - 4 and fields["WARC-Type"] == r.record_type
        assert block[:-4] == (b"" if r.refers_to else data)


def test_damage_and_empty(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "abc")], "page_id bigint, url string, html string")
    warc.write_archive(pages.limit(0), f"{scratch}/none", WHEN)
    assert warc.read_archive(spark, f"{scratch}/none").collect() == []
    warc.write_archive(pages, f"{scratch}/good", WHEN)
    spark.read.parquet(f"{scratch}/good/records").write.parquet(f"{scratch}/bad/records")
    damaged = spark.read.parquet(f"{scratch}/good/payloads").withColumn("payload", F.lit(b"abd"))
    damaged.write.parquet(f"{scratch}/bad/payloads")
    with pytest.raises(Exception, match="damaged"):
        warc.read_archive(spark, f"{scratch}/bad").collect()
