"""Archives give back what was written, and any gzip reader can open them."""

import gzip
import hashlib
import os
import random

import pytest

from stockpulse.llm import warc


def pages():
    rng = random.Random(1)
    long = "é<p>" * 400
    rows = [(i, f"http://a.example/{i}?q=ü x\n", f"<p>{rng.random()}</p>" * rng.choice([1, 300])) for i in range(60)]
    return rows + [(100, "u", long), (300, None, long), (200, "u", long), (101, "u", "short"), (102, "u", "short"),
                   (103, "u", None), (104, "u", ""), (None, "u", "n" * 2000), (105, "u", "n" * 2000), (300, None, long)]


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "archives")
    rows = pages()
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = warc.read_archives(spark, path).collect()
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        same = [j for j, _, h in rows if h == html and len(data) >= 1000]
        last = (None if None in same else max(same)) if same else i
        expected.append((str(i), len(data), hashlib.sha1(data).hexdigest(), "revisit" if last != i else "response", True))
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.intact) for r in got
                  ) == sorted(expected)
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {100: 300, 200: 300, 105: None}
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.payload is not None and r.page_id is not None} == {
        i: html or "" for i, _, html in rows if i is not None and i not in (100, 105, 200)}
    plain = b"".join(gzip.open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert plain.count(b"WARC/1.1\r\n") == len(rows)


def test_large_records_and_damage():
    big = b"WARC/1.1\r\nContent-Length: 17000000\r\nWARC-Block-Digest: sha1:0\r\n\r\n" + bytes(17_000_000) + b"\r\n\r\n"
    packed = warc.member(big)
    assert packed[-1] == 0
    (fields, block, intact), = warc.records(packed)
    assert len(block) == 17_000_000 and not intact
    with pytest.raises(ValueError):
        list(warc.records(packed[:1000]))


def test_no_rows(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).collect() == []
