"""Revisits resolved by Spark and by walking through the captures in order."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from salesrecon.llm.revisits import canonical_url, resolve_revisits

CAPTURES = "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>"


def test_addresses_of_one_page_meet(spark):
    same = ["http://www.Example.org/a/?b=2&a=1&utm_source=x#top", "https://u:p@example.org:443/a?a=1&b=2",
            " https://m.example.org/a/?a=1&b=2 "]
    other = ["https://example.org:8080/a?a=1&b=2", "https://example.org/A?a=1&b=2", "not an address", None, ""]
    rows = spark.createDataFrame([(u,) for u in same + other], "url string")
    got = [r[0] for r in rows.select(canonical_url(F.col("url"))).collect()]
    assert got == ["example.org/a?a=1&b=2"] * 3 + ["example.org:8080/a?a=1&b=2", "example.org/A?a=1&b=2",
                                                   "not an address", None, ""]


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**9])
def test_latest_earlier_response(spark, slice_seconds):
    rng, start = random.Random(4), datetime(2024, 1, 1)
    rows = []
    for k in range(600):
        page = 0 if k % 3 == 0 else rng.randrange(12)
        tag = {"ETag": f'"{rng.randrange(2)}"'} if rng.random() < 0.7 else {"last-modified": "d"}
        rows.append((k, f"http://a.org/{page}", start + timedelta(seconds=60 * rng.randrange(200)),
                     rng.choice([200, 304, 304, 500]), tag))
    got = {r.capture_id: (r.response_id, r.outcome) for r in
           resolve_revisits(spark.createDataFrame(rows, CAPTURES), slice_seconds).collect()}
    last, wanted = {}, {}
    for k, url, at, status, headers in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        if status == 200:
            last[url] = (k, headers)
        elif status == 304:
            page = last.get(url)
            both = page and headers.get("ETag") and page[1].get("ETag")
            agrees = page and (not both or headers["ETag"] == page[1]["ETag"])
            wanted[k] = (page[0], "resolved") if agrees else (None, "changed" if page else "missing")
    assert got == wanted


def test_headers_are_merged(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, "http://a.org", t, 200, {"ETag": 'W/"x"', "Content-Length": "9", "Date": "1", "X": "old"}),
            (2, "https://a.org/", t, 304, {"etag": '"x"', "content-length": "0", "DATE": "2", "Date": "3"}),
            (3, "https://a.org/", None, 304, None), (4, None, t, 304, {}), (5, "http://b.org", t, 304, None)]
    captures = spark.createDataFrame(rows, CAPTURES).withColumn("slice", F.lit("clash"))
    got = {r.capture_id: r for r in resolve_revisits(captures).collect()}
    assert got[2].response_id == 1
    assert got[2].headers == {"etag": 'W/"x"', "content-length": "9", "date": "3", "x": "old"}
    assert [got[k].outcome for k in (3, 4, 5)] == ["missing"] * 3
    assert resolve_revisits(captures.limit(0)).count() == 0
