"""Write-once outputs: reruns reuse the committed attempt and never delete anything."""

from __future__ import annotations

import os

from roadwatch.sources import sinks


def test_write_once_commits_first_attempt(spark, scratch):
    target = f"{scratch}/out"
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(9,)], "x int")
    first = sinks.write_once(a, target)
    again = sinks.write_once(b, target)
    assert first == again and sinks.committed(spark, target)
    assert sorted(r.x for r in spark.read.parquet(first).collect()) == [1, 2]
    # A competing attempt that lost the race stays on disk but is never read.
    b.write.parquet(f"{target}/attempt-lost")
    assert sinks.committed_folder(spark, target) == first
    assert os.path.isdir(f"{target}/attempt-lost")


def test_read_batches_sees_committed_batches_only(spark, scratch):
    root = f"{scratch}/batches"
    for k in range(3):
        sinks.write_once(spark.createDataFrame([(k,)], "x int"), f"{root}/batch_id={k}")
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{root}/batch_id=3/attempt-unfinished")
    got = sorted((r.batch_id, r.x) for r in sinks.read_batches(spark, root).collect())
    assert got == [(0, 0), (1, 1), (2, 2)]
    assert sinks.read_batches(spark, f"{scratch}/none") is None
