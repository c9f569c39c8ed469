"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest
from collections import Counter
from pyspark.sql import functions as F

from roadwatch.functions import frames as ppm
from roadwatch.functions import wire
from roadwatch.operators import evidence
from roadwatch.sources import sinks
from roadwatch.sources.topics import Topic
from roadwatch.streaming import jobs


def split_table(src: str, dst_dir: str, parts: int, start: int = 0, stop: int | None = None,
                extra_rows: pa.Table | None = None) -> None:
    """Write a table as a folder of files, oldest first, like micro-batches of a topic.

    File k holds the k-th share of every partition's offsets, as a topic read
    hands each micro-batch an offset range of every partition.
    """
    t = pq.read_table(src).sort_by([("partition", "ascending"), ("offset", "ascending")])
    parts_col = t.column("partition").to_pylist()
    counts = {p: parts_col.count(p) for p in set(parts_col)}
    seen, share = {}, []
    for p in parts_col:
        share.append(seen.get(p, 0) * parts // counts[p])
        seen[p] = seen.get(p, 0) + 1
    os.makedirs(dst_dir, exist_ok=True)
    for k in range(start, stop if stop is not None else parts):
        piece = t.filter(pa.array([s == k for s in share]))
        if extra_rows is not None and k == parts - 1:
            piece = pa.concat_tables([piece, extra_rows.cast(piece.schema)])
        path = f"{dst_dir}/part-{k:05d}.parquet"
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.fixture()
def split_root(data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    root = f"{scratch}/tables"
    os.makedirs(root)
    for name in ("frame_detections", "class_names"):
        shutil.copy(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    return src, root


def _copies(src):
    # Exact copies of early messages replayed at the end, as an overlapping read would.
    return pq.read_table(f"{src}/frame_messages.parquet").slice(0, 25)


def test_sampling_stream_equals_batch_across_restart(spark, split_root, scratch):
    # Keyed messages only: a key lives in one partition, so each camera's frames
    # arrive in (partition, offset) order whatever the micro-batch boundaries.
    src, root = split_root
    keyed = f"{scratch}/keyed.parquet"
    t = pq.read_table(f"{src}/frame_messages.parquet")
    pq.write_table(t.filter(pa.compute.is_valid(t.column("key"))), keyed)
    fm_dir = f"{root}/frame_messages.parquet"
    split_table(keyed, fm_dir, 4, 0, 2)
    out = f"{scratch}/job"
    first = jobs.sample_violations_stream(spark, root, out=out, max_files_per_trigger=1).count()
    copies = pq.read_table(keyed).slice(0, 25)
    split_table(keyed, fm_dir, 4, 2, 4, extra_rows=copies)
    got = jobs.sample_violations_stream(spark, root, out=out, max_files_per_trigger=1)
    want = evidence.evidence_from_frames(spark.read.parquet(keyed),
                                         spark.read.parquet(f"{src}/frame_detections.parquet"))
    rows = Counter(tuple(r) for r in got.select("camera", "partition", "offset", "ordinal").collect())
    assert 0 < first < sum(rows.values())
    assert rows == Counter(tuple(r) for r in want.collect())


def test_flag_stream_restart_adds_no_duplicate(spark, split_root, scratch):
    src, root = split_root
    fm_dir = f"{root}/frame_messages.parquet"
    split_table(f"{src}/frame_messages.parquet", fm_dir, 3, 0, 1)
    out = f"{scratch}/job"
    jobs.flag_frame_stream(spark, root, out=out, max_files_per_trigger=1).count()
    split_table(f"{src}/frame_messages.parquet", fm_dir, 3, 1, 3, extra_rows=_copies(src))
    got = jobs.flag_frame_stream(spark, root, out=out, max_files_per_trigger=1)
    again = jobs.flag_frame_stream(spark, root, out=out, max_files_per_trigger=1)
    keys = [(r.partition, r.offset) for r in got.collect()]
    assert len(keys) == len(set(keys)) == again.count()
    fd = spark.read.parquet(f"{src}/frame_detections.parquet")
    fm = spark.read.parquet(f"{src}/frame_messages.parquet")
    scored = fm.select("topic", "partition", "offset").distinct().join(
        fd.select("topic", "partition", "offset").distinct(), ["topic", "partition", "offset"])
    assert set(keys) == {(r.partition, r.offset) for r in scored.collect()}
    # Everything that does not decode is set aside once, scored or not.
    bad = fm.where(~ppm.frame_decodes(fm["value"])).select("partition", "offset").distinct()
    assert Counter(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("partition", "offset").collect()
                   ) == Counter(tuple(r) for r in bad.collect())


def test_frames_scored_late_are_flagged_and_written(spark, split_root, scratch):
    src, root = split_root
    shutil.copy(f"{src}/frame_messages.parquet", f"{root}/frame_messages.parquet")
    whole = pq.read_table(f"{src}/frame_detections.parquet")
    folder = f"{scratch}/late"
    os.makedirs(f"{folder}/frame_detections.parquet")
    os.symlink(f"{root}/frame_messages.parquet", f"{folder}/frame_messages.parquet")
    half = whole.num_rows // 2
    pq.write_table(whole.slice(0, half), f"{folder}/frame_detections.parquet/part-0.parquet")
    early = jobs.flag_frame_stream(spark, folder, out=f"{scratch}/flags").count()
    jobs.write_result_topic(spark, folder, out=f"{scratch}/results").count()
    pq.write_table(whole.slice(half), f"{folder}/frame_detections.parquet/part-1.parquet")
    late = jobs.flag_frame_stream(spark, folder, out=f"{scratch}/flags")
    at_once = jobs.flag_frame_stream(spark, root, out=f"{scratch}/at_once")
    assert 0 < early < late.count()
    assert Counter(map(str, late.collect())) == Counter(map(str, at_once.collect()))
    results = jobs.write_result_topic(spark, folder, out=f"{scratch}/results")
    written = sinks.read_batches(spark, f"{scratch}/results/topic")
    assert written.count() == results.count() == late.join(
        spark.read.parquet(f"{root}/frame_messages.parquet").where(ppm.frame_decodes(F.col("value"))).select(
            "partition", "offset").distinct(), ["partition", "offset"]).count()


def test_windows_stream_equals_batch_counts(spark, split_root, scratch):
    src, root = split_root
    split_table(f"{src}/frame_messages.parquet", f"{root}/frame_messages.parquet", 3, extra_rows=_copies(src))
    got = jobs.violation_windows_stream(spark, root, out=f"{scratch}/job", max_files_per_trigger=1)
    from roadwatch.operators.scored import scored_frames, with_stream_flags
    s = with_stream_flags(scored_frames(spark.read.parquet(f"{src}/frame_messages.parquet"),
                                        spark.read.parquet(f"{src}/frame_detections.parquet")))
    want = (s.groupBy("camera", F.window("ts", "10 minutes").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("is_violation"), 1)).alias("flagged")))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_evidence_consumer_stream_equals_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    root = f"{scratch}/tables"
    split_table(f"{src}/result_messages.parquet", f"{root}/result_messages.parquet", 3, 0, 2)
    out = f"{scratch}/job"
    jobs.evidence_consumer_stream(spark, root, out=out, max_files_per_trigger=1).count()
    split_table(f"{src}/result_messages.parquet", f"{root}/result_messages.parquet", 3, 2, 3)
    got = jobs.evidence_consumer_stream(spark, root, out=out, max_files_per_trigger=1)
    want = evidence.evidence_consumer(spark.read.parquet(f"{src}/result_messages.parquet"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_dedupe_and_archive_streams(spark, split_root, data_dir, scratch):
    src, root = split_root
    split_table(f"{src}/frame_messages.parquet", f"{root}/frame_messages.parquet", 2, extra_rows=_copies(src))
    d = jobs.dedupe_frame_stream(spark, root, out=f"{scratch}/d", max_files_per_trigger=1)
    fm = spark.read.parquet(f"{src}/frame_messages.parquet")
    assert d.count() == fm.select("topic", "partition", "offset").distinct().count()
    split_table(f"{data_dir}/sf0.01/result_messages.parquet", f"{root}/result_messages.parquet", 2)
    a = jobs.archive_frames(spark, root, out=f"{scratch}/a", max_files_per_trigger=1)
    b = jobs.archive_frames(spark, root, out=f"{scratch}/a", max_files_per_trigger=1)
    want = evidence.archive_frames(spark.read.parquet(f"{data_dir}/sf0.01/result_messages.parquet"))
    assert Counter(tuple(r) for r in b.collect()) == Counter(tuple(r) for r in want.select(*a.columns).collect())


def test_jobs_follow_and_write_the_topics_they_are_given(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source = Topic("parquet", {"path": f"{root}/frame_messages.parquet"})
    replayed = jobs.write_result_topic(spark, root, source=source, sink=Topic("parquet", {"path": f"{scratch}/results"}))
    written = sinks.read_batches(spark, f"{scratch}/results").select("key", "value")
    assert written.count() > 0
    assert written.exceptAll(replayed.select("key", "value")).isEmpty()
    assert replayed.select("key", "value").exceptAll(written).isEmpty()

    class FindsViolation:
        """Made-up detector: class 6 in every frame."""

        def detect(self, images):
            return [([6], [0.9], [[0.0, 0.0, 640.0, 640.0]]) for _ in images]

    drawn = jobs.detect_flag_annotate_stream(spark, root, model_factory=FindsViolation, source=source,
                                             sink=Topic("parquet", {"path": f"{scratch}/drawn"}))
    stored = sinks.read_batches(spark, f"{scratch}/drawn").select("key", "value")
    assert stored.where(wire.ends_with_marker(stored["value"])).count() == stored.count() == drawn.count() > 0
