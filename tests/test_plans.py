"""Plan shape: rule and report jobs stay in the JVM and never read payload bytes."""

from __future__ import annotations

import pytest

from roadwatch.plans import frames, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [frames.flag_frames, frames.flag_frames_corrected, frames.violating_detections,
                                 frames.scene_gate, frames.class_presence, frames.sample_violations,
                                 frames.class_cooccurrence])
def test_rule_jobs_read_class_ids_only(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("class_id" in s and "confidence" not in s and "xyxy" not in s for s in schemas), schemas


@pytest.mark.parametrize("job", [frames.camera_daily_report, frames.violations_per_camera_hour,
                                 frames.evidence_from_frames, frames.top_cameras_by_violations])
def test_reports_shuffle_no_payload(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan
    # The payload is read for the validity check but never crosses a shuffle.
    for exchange in plan.split("Exchange")[1:]:
        head = exchange.split("\n")[0]
        assert "value" not in head


def test_training_jobs_are_native(spark, data_dir):
    plan = _plan(training.run_leaderboard(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan


def test_perfect_predictions_score_one(spark):
    from roadwatch.operators import evaluation as ev
    # Made-up labels, and predictions equal to them.
    files = [("valid/labels/a.txt", "1 0.25 0.25 0.1 0.1\n2 0.5 0.5 0.2 0.2"), ("valid/labels/b.txt", "1 0.7 0.7 0.1 0.1")]
    stills = [("a", [1, 2], [0.9, 0.8], [[128.0, 128.0, 192.0, 192.0], [256.0, 256.0, 384.0, 384.0]]),
              ("b", [1], [0.3], [[416.0, 416.0, 480.0, 480.0]])]
    f = spark.createDataFrame(files, "path string, content string")
    s = spark.createDataFrame(stills, "image string, class_id array<int>, confidence array<double>, xyxy array<array<double>>")
    (r,) = ev.evaluate_stills(f, s).collect()
    assert (r.precision, r.recall, r.map50, r.map50_95) == pytest.approx((1.0, 1.0, 1.0, 1.0))


@pytest.mark.parametrize("job", [frames.publish_frames, frames.evidence_records, frames.duplicate_payloads])
def test_payload_jobs_shuffle_no_payload(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    # What crosses an exchange is what the step below it returns.
    for node in plan.split("Exchange hashpartitioning")[1:]:
        below = node.split("\n")[1]
        assert "value#" not in below and "image#" not in below, below


def test_frames_with_images_come_once(spark, data_dir):
    from roadwatch.operators.messages import message_frames
    fm = spark.read.parquet(f"{data_dir}/sf0.01/frame_messages.parquet")
    twice = message_frames(fm.unionByName(fm), image=True)  # no file scan: copies go by a shuffle
    once = message_frames(fm, image=True)
    position = ["topic", "partition", "offset"]
    want = fm.select(*position).distinct().count()
    assert once.count() == once.select(*position).distinct().count() == want < fm.count()
    assert twice.count() == want
