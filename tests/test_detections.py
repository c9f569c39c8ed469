"""Per-frame detection operators against plain Python on made-up and given rows."""

from __future__ import annotations

import itertools

import pyarrow.parquet as pq
import pytest

from roadwatch.operators import detections as det
from roadwatch.operators import rules

SCHEMA = ("topic string, partition int, offset long, class_id array<int>, confidence array<double>, "
          "xyxy array<array<double>>")


def frame(offset, classes, conf=None, boxes=None):
    conf = conf or [0.5] * len(classes)
    boxes = boxes or [[0.0, 0.0, 10.0, 10.0]] * len(classes)
    return ("camera_frames", 0, offset, classes, conf, boxes)


# Made-up class lists for the test, with the null array of an undecodable frame.
RULE_CASES = [([], True, [], []), ([0], True, [0], []), ([6], True, [6], [6]), ([0, 7], True, [0], []),
              ([7, 8], False, [], []), ([0, 7, 8], False, [], [0]), ([0, 3, 7, 8], True, [0], []),
              ([6, 0, 6, 7, 8], False, [6, 6], [6, 0, 6]), (None, False, [], [])]


def test_rule_cases(spark):
    rows = [frame(i, c) if c is not None else ("camera_frames", 0, i, None, None, None)
            for i, (c, _, _, _) in enumerate(RULE_CASES)]
    df = spark.createDataFrame(rows + rows, SCHEMA)
    g = {r.offset: r.gate for r in rules.scene_gate(df).collect()}
    lit = {r.offset: r for r in rules.violating_detections(df).collect()}
    cor = {r.offset: r.violations for r in rules.flag_frames_with(df, rules.CORRECTED).collect()}
    for i, (_, gate, lv, cv) in enumerate(RULE_CASES):
        assert (g[i], lit[i].violations, cor[i]) == (gate, lv, cv), RULE_CASES[i]
    assert lit[7].violation_idx == [1, 3]


def test_all_subsets_of_rule_classes(spark):
    ids = [0, 3, 6, 7, 8]
    subsets = [list(s) for n in range(6) for s in itertools.combinations(ids, n)]
    df = spark.createDataFrame([frame(i, s) for i, s in enumerate(subsets)], SCHEMA)
    got = {r.offset: r.is_violation for r in rules.flag_frames(df).collect()}
    for i, s in enumerate(subsets):
        gate = 3 in s or 7 not in s or 8 not in s
        assert got[i] == (6 in s or (0 in s and gate))


def test_suppression_is_idempotent(spark):
    df = spark.createDataFrame([frame(0, [0, 3, 0, 5]), frame(1, [0, 5]), ("camera_frames", 0, 2, None, None, None)], SCHEMA)
    once = rules.suppress_detections(df)
    got = {r.offset: (r.class_id, r.removed) for r in once.collect()}
    assert got == {0: ([3, 5], 2), 1: ([0, 5], 0), 2: (None, 0)}
    twice = rules.suppress_detections(once.withColumn("topic", once.partition.cast("string").substr(0, 0)))
    assert {r.offset: r.class_id for r in twice.collect()} == {k: v[0] for k, v in got.items()}


def test_limit_orders_by_score_then_position(spark):
    df = spark.createDataFrame([frame(0, [1, 2, 3, 4], [0.5, 0.9, 0.5, 0.1])], SCHEMA)
    (r,) = det.limit_detections(df, max_det=3).collect()
    assert (r.class_id, r.kept) == ([2, 1, 3], 3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlapping_pairs_match_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = pq.read_table(f"{root}/frame_detections.parquet").to_pylist()
    want = set()
    for r in {(x["partition"], x["offset"]): x for x in rows}.values():
        c, b = r["class_id"], r["xyxy"]
        if c is None:
            continue
        for i, j in itertools.combinations(range(len(c)), 2):
            if c[i] is not None and c[i] == c[j] and b is not None and len(b) > j and b[i] and b[j]:
                a, d = b[i], b[j]
                inter = max(0, min(a[2], d[2]) - max(a[0], d[0])) * max(0, min(a[3], d[3]) - max(a[1], d[1]))
                union = (a[2] - a[0]) * (a[3] - a[1]) + (d[2] - d[0]) * (d[3] - d[1]) - inter
                if union != 0 and inter / union >= 0.7:
                    want.add((r["partition"], r["offset"], i + 1, j + 1))
    got = det.overlapping_same_class_boxes(spark.read.parquet(f"{root}/frame_detections.parquet")).collect()
    assert {(r.partition, r.offset, r.idx_a, r.idx_b) for r in got} == want


def test_made_up_double_detection(spark):
    df = spark.createDataFrame([frame(0, [1, 1, 2], boxes=[[0.0, 0.0, 10.0, 10.0], [0.0, 0.0, 10.0, 9.0],
                                                          [0.0, 0.0, 10.0, 10.0]])], SCHEMA)
    (r,) = det.overlapping_same_class_boxes(df).collect()
    assert (r.idx_a, r.idx_b, r.class_id, r.iou) == (1, 2, 1, pytest.approx(0.9))


def test_quantile_ranks_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{root}/frame_detections.parquet").to_pylist()
    per = {}
    for r in {(x["partition"], x["offset"]): x for x in rows}.values():
        for c, s in zip(r["class_id"] or [], r["confidence"] or []):
            per.setdefault(c, []).append(s)
    import math
    for r in det.confidence_quantiles(spark.read.parquet(f"{root}/frame_detections.parquet")).collect():
        vals = sorted(per[r.class_id])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [k + 1 for k, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_rule_from_class_names():
    names = {"bus": 0, "light_green": 2, "helmet": 3, "light_red": 6, "rider": 7, "stop_line": 8}
    r = rules.ViolationRule.from_names("named", names, ["helmet"], ["rider", "stop_line"],
                                       ["bus", "light_red"], ["light_red"])
    assert (r.any_present, r.any_absent, r.classes_if_gate, r.classes_otherwise) == ((3,), (7, 8), (0, 6), (6,))
    assert r.classes_if_gate == rules.LITERAL.classes_if_gate
    with pytest.raises(ValueError):
        rules.ViolationRule.from_names("bad", names, ["red_light_running"], [], [], [])
