"""WARC archives: exact round trip, repeats stored once, the same files in every run."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from pvlens.llm import warc
from pvlens.llm.ranges import range_bounds, range_number


def _pages():
    rand = random.Random(3)
    texts = ["".join(rand.choices("abc é\r\n", k=n)) for n in (99, 100, 300, 5000)]
    rows = [(i * 7 % 211, f"http://a.b/{i}", rand.choice(texts)) for i in range(211)]
    return rows + [(900, None, None), (901, "http://x/ é\r\ny", ""), (902, "u", "WARC/1.1\r\n\r\n" * 30), (None, "u", texts[2]), rows[3], (903, "u", "long " * 200_000)]


def _expected(rows):
    firsts = {}
    payload = lambda html: (html or "").encode()
    for page_id, _, html in rows:
        if page_id is not None:
            firsts[payload(html)] = min(page_id, firsts.get(payload(html), page_id))
    out = []
    for page_id, _, html in rows:
        data = payload(html)
        first = firsts.get(data)
        revisit = len(data) >= 100 and first is not None and page_id != first
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=repr)


def test_round_trip_and_equal_files(spark, scratch):
    rows = _pages()
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    runs = [warc.write_warc(pages.repartition(n), f"file://{scratch}/{n}", file_bytes=2000).collect() for n in (1, 5)]
    assert sorted(runs[0]) == sorted(runs[1]) and sum(r.records for r in runs[0]) == len(rows)
    assert len(runs[0]) > len({r.file.split("-")[1] for r in runs[0]})
    got = warc.read_warc(spark, f"file://{scratch}/5").collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == _expected(rows)
    texts = collections.Counter(bytes(r.payload) for r in got if r.payload is not None)
    assert set(texts) == {(r[2] or "").encode() for r in rows}


def test_a_damaged_payload_fails_the_read(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "some text")], "page_id long, url string, html string")
    (made,) = warc.write_warc(pages, f"file://{scratch}/w").collect()
    path = f"{scratch}/w/{made.file}"
    import gzip

    data = gzip.decompress(open(path, "rb").read()).replace(b"some text", b"same text")
    open(path, "wb").write(gzip.compress(data))
    with pytest.raises(Exception, match="does not fit its digest"):
        warc.read_warc(spark, f"file://{scratch}/w").collect()


def test_an_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_warc(pages, f"file://{scratch}/e").count() == 0
    assert warc.read_warc(spark, f"file://{scratch}/e").count() == 0


def test_ranges_split_by_their_bounds(spark):
    keys = [None, *range(-50, 5000, 3), 10**15]
    frame = spark.createDataFrame([(k,) for k in keys], "k long")
    bounds = range_bounds(frame, "k", 9)
    assert len(bounds) == 8
    for r in frame.select("k", range_number(frame.k, bounds).alias("n")).collect():
        assert r.n == (0 if r.k is None else sum(b <= r.k for b in bounds))
