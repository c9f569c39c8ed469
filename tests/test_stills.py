"""Detector evaluation on stills against a plain-Python evaluator and worked cases."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from roadwatch.operators import evaluation as ev
from tests import brute


def _inputs(root):
    files = pq.read_table(f"{root}/annotation_files.parquet").to_pylist()
    stills = pq.read_table(f"{root}/still_predictions.parquet").to_pylist()
    return files, stills


def _brute(files, stills):
    truth = brute.label_objects([(f["path"], f["content"]) for f in files])
    images = {}
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        images.setdefault(name[:-4] if name.endswith(".txt") else name, []).append(f["path"].split("/")[0])
    preds = brute.predictions([(s["image"], s["class_id"], s["confidence"], s["xyxy"]) for s in stills], images)
    return truth, preds


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_per_class_ap_matches_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    files, stills = _inputs(root)
    truth, preds = _brute(files, stills)
    want = brute.per_class_ap(preds, truth)
    df = ev.per_class_ap(spark.read.parquet(f"{root}/annotation_files.parquet"),
                         spark.read.parquet(f"{root}/still_predictions.parquet"))
    got = {(r.split, r.class_id): (r.truth, r.predictions, r.ap50, r.ap50_95, r.tp50) for r in df.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[:2] == w[:2] and g[4] == w[4], k
        assert g[2] == pytest.approx(w[2], abs=1e-9) and g[3] == pytest.approx(w[3], abs=1e-9), k


def _frames(spark, files, stills):
    f = spark.createDataFrame(files, "path string, content string")
    s = spark.createDataFrame(stills, "image string, class_id array<int>, confidence array<double>, "
                                      "xyxy array<array<double>>")
    return f, s


def test_worked_case_hit_miss_hit(spark):
    # Made-up label file and predictions: two truth boxes; predictions ranked hit, miss, hit.
    files = [("valid/labels/a.txt", "1 0.25 0.25 0.1 0.1\n1 0.75 0.75 0.1 0.1")]
    stills = [("a", [1, 1, 1], [0.9, 0.8, 0.7],
               [[128.0, 128.0, 192.0, 192.0], [0.0, 0.0, 10.0, 10.0], [448.0, 448.0, 512.0, 512.0]])]
    f, s = _frames(spark, files, stills)
    r = ev.per_class_ap(f, s).collect()[0]
    assert (r.truth, r.predictions, r.tp50) == (2, 3, 2)
    assert r.ap50 == pytest.approx(5 / 6)
    e = ev.evaluate_stills(f, s).collect()[0]
    assert e.precision == pytest.approx(2 / 3) and e.recall == pytest.approx(1.0)


def test_duplicate_prediction_is_false_positive_and_no_truth_class_left_out(spark):
    # Made-up case: two predictions on one truth box, one prediction of a class without truth.
    files = [("train/labels/b.txt", "2 0.5 0.5 0.2 0.2"), ("train/labels/empty.txt", "")]
    stills = [("b", [2, 2, 5], [0.6, 0.9, 0.99],
               [[256.0, 256.0, 384.0, 384.0], [250.0, 256.0, 384.0, 384.0], [0.0, 0.0, 5.0, 5.0]])]
    f, s = _frames(spark, files, stills)
    rows = ev.per_class_ap(f, s).collect()
    assert [(r.class_id, r.tp50, r.predictions) for r in rows] == [(2, 1, 2)]
    assert rows[0].ap50 == pytest.approx(1.0)
    errs = {r.image: (r.truth, r.predictions, r.tp, r.fp, r.fn) for r in ev.image_error_report(f, s).collect()}
    assert errs == {"b": (1, 3, 1, 2, 0), "empty": (0, 0, 0, 0, 0)}


def test_confusion_matrix_greedy_pairs(spark):
    # Made-up case: one truth box matched by a prediction of another class; one miss; one false alarm.
    files = [("test/labels/c.txt", "3 0.5 0.5 0.2 0.2\n4 0.1 0.1 0.05 0.05")]
    stills = [("c", [7, 9, 3], [0.8, 0.5, 0.1],
               [[256.0, 256.0, 384.0, 384.0], [600.0, 600.0, 640.0, 640.0], [256.0, 256.0, 384.0, 384.0]])]
    f, s = _frames(spark, files, stills)
    got = {(r.truth_class, r.pred_class): r["count"] for r in ev.confusion_matrix(f, s).collect()}
    assert got == {(3, 7): 1, (4, None): 1, (None, 9): 1}


def test_threshold_sweep_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    files, stills = _inputs(root)
    truth, preds = _brute(files, stills)
    tp = brute.true_positives(preds, truth, 0.5)
    df = ev.confidence_threshold_sweep(spark.read.parquet(f"{root}/annotation_files.parquet"),
                                       spark.read.parquet(f"{root}/still_predictions.parquet"))
    rows = df.collect()
    splits = {f["path"].split("/")[0] for f in files}
    assert len(rows) == 19 * len(splits)
    for r in rows:
        kept = [p for p in preds if p["split"] == r.split and p["conf"] >= r.t]
        hits = sum((p["split"], p["image"], p["idx"]) in tp for p in kept)
        assert (r.predictions, r.tp) == (len(kept), hits)
