"""Frame-table jobs against plain Python over the given tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadwatch.operators import messages, scored
from tests import brute


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_payloads_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    seen = {}
    for r in _rows(root, "frame_messages"):
        if r["value"] is not None:
            seen[(r["topic"], r["partition"], r["offset"])] = r
    exact = defaultdict(lambda: [0, set()])
    for r in seen.values():
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        g = exact[(None if r["key"] is None else r["key"].decode(), day)]
        g[0] += 1
        g[1].add(r["value"])
    got = messages.approx_distinct_payloads(spark.read.parquet(f"{root}/frame_messages.parquet")).collect()
    assert len(got) == len(exact)
    for r in got:
        n, values = exact[(r.camera, r.day)]
        assert r.messages == n
        assert abs(r.distinct_payloads - len(values)) <= 0.05 * len(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scored_frames_match_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    frames = {(r["topic"], r["partition"], r["offset"]): r for r in _rows(root, "frame_messages")}
    dets = {(r["topic"], r["partition"], r["offset"]): r for r in _rows(root, "frame_detections")}
    df = scored.build_scored_frames(spark.read.parquet(f"{root}/frame_messages.parquet"),
                                    spark.read.parquet(f"{root}/frame_detections.parquet"))
    got = {(r.partition, r.offset): r for r in df.collect()}
    assert len(got) == len(frames)
    for (topic, part, off), m in frames.items():
        r = got[(part, off)]
        d = dets.get((topic, part, off))
        assert r.is_valid == brute.decodes(m["value"]) and r.scored == (d is not None)
        assert r.camera == (None if m["key"] is None else m["key"].decode())
        if d is None or d["class_id"] is None:
            assert r.dets is None
            continue
        assert [x.det_idx for x in r.dets] == list(range(1, len(d["class_id"]) + 1))
        for x, c, s in zip(r.dets, d["class_id"], d["confidence"] or [None] * len(d["class_id"])):
            assert (x.class_id, x.confidence) == (c, s)
