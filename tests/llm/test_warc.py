"""WARC archives: exact round trips, range ownership and damaged bytes."""

import hashlib
import os
import random

import pyarrow as pa

from starhold.llm import warc


def rows_of(data: bytes, cuts: list[int]) -> list[tuple]:
    file = pa.BufferReader(data)
    return [r for a, b in zip(cuts, cuts[1:]) for r in warc.records_in_range(file, len(data), a, b)]


def test_every_record_is_read_once_for_any_ranges():
    rng = random.Random(2)
    payloads = [rng.randbytes(rng.choice([0, 5, 3000])) + warc.MAGIC * rng.choice([0, 9]) for _ in range(40)]
    members = [warc.record_bytes(i, None, p, None) for i, p in enumerate(payloads)]
    data = b"".join(members)
    for _ in range(30):
        cuts = sorted({0, len(data), *(rng.randrange(len(data)) for _ in range(6))})
        got = rows_of(data, cuts)
        assert [r[-1] for r in got] == payloads
        assert [r[0] for r in got] == [sum(map(len, members[:i])) for i in range(40)]


def test_damage_costs_only_its_own_record():
    members = [bytearray(warc.record_bytes(i, "u", b"x%d" % i * 50, None)) for i in range(5)]
    members[2][-6] ^= 255  # the checksum
    data = b"junk" + warc.MAGIC + b"junk" + b"".join(map(bytes, members)) + members[0][:-9]
    assert [r[2] for r in rows_of(data, [0, len(data)])] == [f"urn:row:{i}" for i in (0, 1, 3, 4)]


def test_round_trip_with_repeated_payloads(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a/", big), (2, None, big), (9, "http://b/\r\nX: y", big), (3, "c", "short"), (4, "c", "short"), (5, "", None), (6, "d", "")]
    rows += [(i, "hot", "z" * 1000) for i in range(100, 400)]
    pages = spark.createDataFrame(rows, "id long, uri string, payload string").selectExpr("id", "uri", "cast(payload as binary) payload", "1 path")
    archives = warc.write_warc(pages, str(tmp_path / "out"))
    got = {int(r["record_id"].removeprefix("urn:row:")): r for r in warc.read_warc(spark, archives, range_bytes=700).collect()}
    assert len(got) == len(rows)
    for i, uri, text in rows:
        payload, r = (text or "").encode(), got[i]
        first = {1: 9, 2: 9}.get(i) or (399 if 100 <= i < 399 else None)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["record_type"] == ("revisit" if first else "response")
        assert r["refers_to"] == (f"urn:row:{first}" if first else None)
        assert r["payload"] == (None if first else payload)
        assert r["uri"] == (None if uri is None else uri.replace("\r\n", "%0D%0A"))
    listed = warc.archive_files(spark, str(tmp_path / "out" / "*.warc.gz"))
    assert warc.read_warc(spark, listed).count() == len(rows)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "id long, uri string, payload binary")
    assert warc.read_warc(spark, warc.write_warc(none, str(tmp_path / "none"))).count() == 0
    assert not os.path.exists(tmp_path / "none") or not [f for f in os.listdir(tmp_path / "none") if f.endswith(".gz")]
