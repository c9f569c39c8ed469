"""Sampling and evidence documents against plain Python and the stated properties."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from roadwatch.operators import evidence, sequence
from tests import brute


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_evidence_consumer_matches_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = pq.read_table(f"{root}/result_messages.parquet").to_pylist()
    want = brute.evidence_consumer([(r["key"], r["value"], r["topic"], r["partition"], r["offset"]) for r in rows])
    got = evidence.evidence_consumer(spark.read.parquet(f"{root}/result_messages.parquet")).collect()
    assert {(r.partition, r.offset): (r.key, r.ordinal, r.frame_id, r.frame) for r in got} == want


@pytest.mark.parametrize("n,kept", [(0, 0), (1, 1), (10, 1), (11, 2), (21, 3)])
def test_every_tenth_per_group(spark, n, kept):
    # Made-up flagged frames for the test: one camera and the null key.
    rows = [("cam", 0, i * 3) for i in range(n)] + [(None, 1, i) for i in range(n)]
    df = spark.createDataFrame(rows, "camera string, partition int, offset long")
    out = evidence.sample_every(df, ["camera"]).collect()
    assert len(out) == 2 * kept
    assert sorted(r.ordinal for r in out if r.camera == "cam") == [10 * k for k in range(kept)]


def test_numbering_across_blocks_equals_row_number(spark):
    # Tiny blocks force many blocks per group, and groups spanning partitions.
    rows = [(f"c{i % 3}", i % 2, i * 7) for i in range(500)]
    df = spark.createDataFrame(rows, "camera string, partition int, offset long")
    got = {(r.partition, r.offset): r.ordinal
           for r in sequence.number_in_order(df, ["camera"], block_size=16).collect()}
    want = {}
    for cam in {r[0] for r in rows}:
        for k, (p, o) in enumerate(sorted((p, o) for c, p, o in rows if c == cam)):
            want[(p, o)] = k
    assert got == want


def test_prior_max_and_previous_across_blocks(spark):
    import datetime as dt
    base = dt.datetime(2026, 5, 1)
    rows = [(i % 2, i, base + dt.timedelta(seconds=(i * 37) % 101)) for i in range(300)]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp")
    got = {(r.partition, r.offset): r.m for r in sequence.prior_max(df, "partition", "offset", "ts", "m", block_size=8).collect()}
    prev = {(r.partition, r.offset): r.p for r in sequence.previous_in_order(df, "partition", "offset", "p", block_size=8).collect()}
    for p, o, _ in rows:
        earlier = [t for q, x, t in rows if q == p and x < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)
        assert prev[(p, o)] == (max(x for q, x, _ in rows if q == p and x < o) if earlier else None)


def test_upsert_prefers_new_then_latest_then_smallest_id(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 5, 1)
    # Made-up store documents for the test, including the legacy id shared by many documents.
    store = spark.createDataFrame(
        [("d2", "f1", "old1", t0), ("d1", "f1", "old1b", t0), ("d3", "frame", "x", t0),
         ("d4", "frame", "y", t0 + dt.timedelta(1)), ("d5", "f2", "gone", t0)],
        "doc_id string, frame_id string, frame string, saved_at timestamp")
    new = spark.createDataFrame([("f2", "fresh")], "frame_id string, frame string")
    got = {r.frame_id: (r.doc_id, r.frame, r.source) for r in evidence.upsert_evidence(store, new).collect()}
    assert got == {"f1": ("d1", "old1b", "old"), "frame": ("d4", "y", "old"), "f2": (None, "fresh", "new")}


def test_ranked_running_spans_tasks(spark):
    from pyspark.sql import functions as F
    rows = [("g", float(i % 37), i, i % 3 == 0) for i in range(400)] + [("h", 1.0, i, True) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, score double, i int, hit boolean").withColumn("hit", F.col("hit").cast("int"))
    order = [F.col("score").desc(), F.col("i").asc()]
    out = sequence.ranked_running(df, ["g"], order, "hit", partitions=16)
    out = sequence.suffix_max(out.withColumn("p", F.col("running") / F.col("rank")), ["g"],
                              [F.col("score").asc(), F.col("i").desc()], "p", "pmax")
    got = {(r.g, r.i): (r["rank"], r.running, r.pmax) for r in out.collect()}
    for g in ("g", "h"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        hits, prec = 0, []
        for k, r in enumerate(ordered, 1):
            hits += r[3]
            prec.append(hits / k)
        for k, r in enumerate(ordered):
            rank, running, pmax = got[(g, r[2])]
            assert (rank, running) == (k + 1, sum(x[3] for x in ordered[:k + 1]))
            assert pmax == max(prec[k:])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_evidence_coverage_matches_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = pq.read_table(f"{root}/result_messages.parquet").to_pylist()
    docs = {d["frame_id"] for d in pq.read_table(f"{root}/evidence_docs.parquet").to_pylist()}
    kept = brute.evidence_consumer([(r["key"], r["value"], r["topic"], r["partition"], r["offset"]) for r in rows])
    want = {}
    for r in rows:
        if r["value"] is not None and r["value"].endswith(brute.MARK):
            k = None if r["key"] is None else r["key"].decode()
            want.setdefault(k, [0, 0, 0])[0] += 1
    for key, _, frame_id, _ in kept.values():
        want[key][1] += 1
        want[key][2] += frame_id in docs
    got = evidence.evidence_coverage(spark.read.parquet(f"{root}/result_messages.parquet"),
                                     spark.read.parquet(f"{root}/evidence_docs.parquet")).collect()
    assert {r.key: [r.flagged, r.sampled, r.stored] for r in got} == want
    assert all(r.missing == r.sampled - r.stored for r in got)
