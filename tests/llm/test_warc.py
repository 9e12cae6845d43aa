"""Damage found by an audit compared with the damage done; all corruption is made up for the test."""

import random

import pytest

from plume.llm.warc import archive, audit

SCHEMA = "file long, offset long, record string"


@pytest.mark.parametrize("range_bytes,fan_out", [(1 << 20, 16), (64, 2)])
def test_finds_exactly_the_damage(spark, range_bytes, fan_out):
    rng = random.Random(1)
    rows, replica, want = [], [], []
    for file in range(5):
        offset = 0
        for _ in range(60):
            record = "x" * rng.randrange(1, 40) + str(rng.random())
            rows.append((file, offset, record))
            fate = rng.random() if file else 1
            if fate < 0.05:
                want.append((file, offset, "missing"))
            elif fate < 0.1:
                want.append((file, offset, "changed"))
                replica.append((file, offset, "y" + record[1:]))
            else:
                replica.append((file, offset, record))
            offset += len(record)
        if file == 3:
            replica.append((file, offset + 900, "more"))
            want.append((file, offset + 900, "added"))
    got = audit(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(replica, SCHEMA), range_bytes, fan_out)
    assert len(want) > 10 and sorted((r.file, r.offset, r.problem) for r in got.collect()) == sorted(want)


def test_archive_layout(spark):
    pages = [(1, "http://a.example", "é\n"), (2, None, None), (1000, "u", "later"), (None, "u", "x"), (None, "u", "x")]
    rows = archive(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, offset int")).collect()
    files = {}
    for r in sorted(rows, key=lambda r: (r.file, r.offset)):
        assert r.offset == files.get(r.file, 0)
        files[r.file] = r.offset + len(r.record.encode())
        head, body = r.record.split("\r\n\r\n", 1)
        assert head.startswith("WARC/1.1\r\n") and body.endswith("\r\n\r\n")
        assert f"Content-Length: {len(body[:-4].encode())}" in head
    assert sorted(files) == [-1, 0, 1]


def test_empty_and_null(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit(none, none).count() == 0
    one = spark.createDataFrame([(0, 0, None)], SCHEMA)
    assert audit(one, one).count() == 0 and audit(one, none).first().problem == "missing"
