"""Archives give back what was written, chunk by chunk."""

from __future__ import annotations

import hashlib

from moodflow.llm import warc

# Payloads invented for the test.
PAYLOADS = [b"", b"small", b"small", b"x" * 1000, b"x" * 1000, b"x" * 1000, bytes(range(256)) * 20_000, b"\r\n\r\nWARC/1.1\r\n", None]


def test_round_trip(spark):
    rows = [(str(i), i, None if i % 3 else f"http://a/{i}\r\nx", p, "clash") for i, p in enumerate(PAYLOADS)]
    records = spark.createDataFrame(rows, "record_id string, order long, target_uri string, payload binary, digest string").repartition(2)
    files = warc.write_archives(warc.with_revisits(records))
    assert files.selectExpr("sum(records)").first()[0] == len(PAYLOADS)
    found: dict[str, list] = {}
    for r in warc.read_archives(files).collect():
        found.setdefault(r.record_id, []).append(r)
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        own = sorted(found[str(i)], key=lambda r: r.chunk)
        last = own[-1]
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        assert (last.bytes, last.digest) == (len(payload or b""), hashlib.sha1(payload or b"").hexdigest())
        assert (last.record_type, last.refers_to) == (("revisit", "5") if i in (3, 4) else ("response", None))
        assert b"".join(r.data for r in own) == (b"" if i in (3, 4) else payload or b"")
    assert len(found["6"]) > 4


def test_no_records(spark):
    records = spark.createDataFrame([], "record_id string, order long, target_uri string, payload binary")
    assert warc.read_archives(warc.write_archives(warc.with_revisits(records))).collect() == []
