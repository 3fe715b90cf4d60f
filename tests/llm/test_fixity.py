from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.llm import fixity
from shopflow.llm.fixity import archive_records, audit_replicas, record_hashes


def test_finds_planted_damage(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BITS", 9)
    monkeypatch.setattr(fixity, "WIDER_BITS", 4)
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i % 90)) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    records = record_hashes(archive_records(pages, 3)).cache()
    whole = sorted((r.archive, r.offset, r.length) for r in records.collect())
    assert all(b[1] == a[1] + a[2] if a[0] == b[0] else b[1] == 0 for a, b in zip(whole, whole[1:]))
    assert audit_replicas(records, records).count() == 0
    # Corrupted and lost on purpose.
    lost, changed, added = whole[7], whole[120], (1, 10**5, 3)
    at = lambda x: (F.col("archive") == x[0]) & (F.col("offset") == x[1])
    replica = records.where(~at(lost)).withColumn("digest", F.when(at(changed), "?").otherwise(F.col("digest")))
    new = spark.createDataFrame([(*added, "new")], "archive long, offset long, length long, digest string")
    replica = replica.unionByName(new, allowMissingColumns=True)
    got = {(r.archive, r.offset): r.fault for r in audit_replicas(records, replica).collect()}
    assert got == {lost[:2]: "missing in right", changed[:2]: "changed", added[:2]: "missing in left"}


def test_no_records(spark):
    nothing = record_hashes(archive_records(spark.createDataFrame([], "page_id long, url string, html string"), 1))
    assert audit_replicas(nothing, nothing).count() == 0


def test_repeated_pages_follow_each_other(spark):
    pages = spark.createDataFrame([(1, "http://x", "é" * 1000)] * 2 + [(1, "http://x", "a")], "page_id long, url string, html string")
    hashed = record_hashes(archive_records(pages, 1))
    assert "record" not in hashed.columns
    rows = sorted(hashed.collect(), key=lambda r: r.offset)
    assert [r.offset for r in rows] == [0, rows[0].length, rows[0].length + rows[1].length]
