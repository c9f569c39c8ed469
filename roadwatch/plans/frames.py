"""Jobs over the frame topic, the detector output and the result topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import detections as det
from roadwatch.operators import evidence, messages, reports, rules, scored, topics
from roadwatch.sources import sinks
from roadwatch.sources.tables import read_detections, read_table, read_topic_table


def _fm(spark, root):
    return read_topic_table(spark, root, "frame_messages")


def _fd(spark, root):
    return read_detections(spark, root)


def _rm(spark, root):
    return read_topic_table(spark, root, "result_messages")


def _classes(spark, root):
    return read_table(spark, root, "class_names")


# Frames and payloads

def ingest_frame_topic(spark: SparkSession, root: str) -> DataFrame:
    """Clean frame table: decodable frames in ``frames``, by camera, and all others in ``quarantine``."""
    fm = _fm(spark, root)
    out = sinks.job_output(spark, "ingest_frame_topic", fm)
    frames = messages.ingest_frames(fm)
    kept = sinks.write_by_camera(frames.where("is_valid"), f"{out}/frames")
    return kept.unionByName(sinks.write_and_read(frames.where("not is_valid"), f"{out}/quarantine"))


def validate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reason per frame.

    The table ``valid`` lists the frames that decode; ``quarantine`` keeps the
    others as whole messages, to repair and publish them again.
    """
    fm = _fm(spark, root)
    out = sinks.job_output(spark, "validate_frames", fm)
    valid = sinks.write_and_read(messages.validate_frames(fm).where("is_valid"), f"{out}/valid")
    bad = sinks.write_and_read(messages.undecodable_messages(fm), f"{out}/quarantine")
    return valid.unionByName(bad.select("partition", "offset", F.lit(False).alias("is_valid"), "reason"))


def frame_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return messages.frame_size_profile(_fm(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return messages.duplicate_payloads(_fm(spark, root))


def evidence_records(spark: SparkSession, root: str) -> DataFrame:
    return messages.evidence_records(_fm(spark, root))


def publish_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames re-published as key and value messages to a topic folder."""
    from roadwatch.sources import topics as topic_io
    fm = _fm(spark, root)
    out = messages.publish_frames(fm)
    sinks.write_once(topic_io.as_messages(out), sinks.job_output(spark, "publish_frames", fm))
    return out


def unscored_frames(spark: SparkSession, root: str) -> DataFrame:
    """Decodable frames with no detection row yet (the detector's backlog)."""
    f = messages.message_frames(_fm(spark, root)).where("is_valid")
    d = det.distinct_detections(_fd(spark, root)).select("topic", "partition", "offset")
    return f.join(d, ["topic", "partition", "offset"], "left_anti").select("partition", "offset", "camera", "ts")


# Detections and rules

def build_scored_frames(spark: SparkSession, root: str) -> DataFrame:
    fm, fd = _fm(spark, root), _fd(spark, root)
    out = sinks.job_output(spark, "build_scored_frames", fm, fd)
    return sinks.write_by_camera(scored.build_scored_frames(fm, fd), out)


def explode_detections(spark: SparkSession, root: str) -> DataFrame:
    return det.explode_detections(_fd(spark, root), _classes(spark, root))


def limit_detections(spark: SparkSession, root: str) -> DataFrame:
    return det.limit_detections(_fd(spark, root))


def detection_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return det.detection_box_stats(_fd(spark, root))


def confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    return det.confidence_histogram(_fd(spark, root))


def approx_confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return det.confidence_quantiles(_fd(spark, root))


def class_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return det.class_cooccurrence(_fd(spark, root))


def overlapping_same_class_boxes(spark: SparkSession, root: str) -> DataFrame:
    return det.overlapping_same_class_boxes(_fd(spark, root))


def unknown_class_detections(spark: SparkSession, root: str) -> DataFrame:
    return det.unknown_class_detections(_fd(spark, root), _classes(spark, root))


def class_presence(spark: SparkSession, root: str) -> DataFrame:
    return rules.class_presence(_fd(spark, root))


def scene_gate(spark: SparkSession, root: str) -> DataFrame:
    return rules.scene_gate(_fd(spark, root))


def violating_detections(spark: SparkSession, root: str) -> DataFrame:
    return rules.violating_detections(_fd(spark, root))


def flag_frames(spark: SparkSession, root: str) -> DataFrame:
    return rules.flag_frames(_fd(spark, root))


def flag_frames_corrected(spark: SparkSession, root: str) -> DataFrame:
    return rules.flag_frames_with(_fd(spark, root), rules.CORRECTED)


def suppress_detections(spark: SparkSession, root: str) -> DataFrame:
    return rules.suppress_detections(_fd(spark, root))


def route_results(spark: SparkSession, root: str) -> DataFrame:
    """Route of each frame, stored partitioned by route."""
    fd = _fd(spark, root)
    out = sinks.job_output(spark, "route_results", fd)
    return sinks.write_and_read(rules.route_results(fd), out, partition_by=["route"])


# Reports

def bare_head_frames_per_camera_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.bare_head_frames_per_camera_day(_fm(spark, root), _fd(spark, root))


def class_counts_per_camera_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.class_counts_per_camera_day(_fm(spark, root), _fd(spark, root))


def violations_per_camera_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.violations_per_camera_hour(_fm(spark, root), _fd(spark, root))


def camera_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.camera_daily_report(_fm(spark, root), _fd(spark, root))


def top_cameras_by_violations(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cameras_by_violations(_fm(spark, root), _fd(spark, root))


def rule_preset_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.rule_preset_disagreement(_fm(spark, root), _fd(spark, root))


# Topic health

def partition_progress(spark: SparkSession, root: str) -> DataFrame:
    return topics.partition_progress(_fm(spark, root), _rm(spark, root))


def camera_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return topics.camera_key_audit(_fm(spark, root), _rm(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return topics.offset_gaps(_fm(spark, root))


def late_frames(spark: SparkSession, root: str) -> DataFrame:
    return topics.late_frames(_fm(spark, root))


def camera_uptime_sessions(spark: SparkSession, root: str) -> DataFrame:
    return topics.camera_uptime_sessions(_fm(spark, root))


def read_results(spark: SparkSession, root: str) -> DataFrame:
    from roadwatch.sources import topics as topic_io
    from roadwatch.sources.tables import table_path
    m = topic_io.read_topic(spark, "parquet", {"path": table_path(root, "result_messages")})
    return topics.read_results(m)


def untag_results(spark: SparkSession, root: str) -> DataFrame:
    return topics.untag_results(_rm(spark, root))


def result_marker_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return topics.result_marker_anomalies(_rm(spark, root))


def tag_results(spark: SparkSession, root: str) -> DataFrame:
    from roadwatch.functions import wire
    s = scored.scored_frames(_fm(spark, root), _fd(spark, root), image=True)
    flag = rules.is_violation(F.col("class_id"))
    return s.select("partition", "offset", wire.tag(F.col("image"), flag).alias("value"),
                    flag.alias("is_violation"))


# Evidence

def evidence_from_frames(spark: SparkSession, root: str) -> DataFrame:
    return evidence.evidence_from_frames(_fm(spark, root), _fd(spark, root))


def sample_violations(spark: SparkSession, root: str) -> DataFrame:
    return evidence.sample_violations(_fd(spark, root))


def upsert_evidence_store(spark: SparkSession, root: str) -> DataFrame:
    rm, docs = _rm(spark, root), read_table(spark, root, "evidence_docs")
    out = sinks.job_output(spark, "upsert_evidence_store", rm, docs)
    merged = evidence.upsert_evidence(docs, evidence.evidence_consumer(rm).select("frame_id", "frame"))
    return sinks.write_and_read(merged, out, partition_by=["source"])


def evidence_store_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return evidence.evidence_store_duplicates(read_table(spark, root, "evidence_docs"))


def evidence_decode_check(spark: SparkSession, root: str) -> DataFrame:
    return evidence.evidence_decode_check(read_table(spark, root, "evidence_docs"))


def approx_distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    return messages.approx_distinct_payloads(_fm(spark, root))


def detector_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.detector_drift_by_day(_fm(spark, root), _fd(spark, root))


def frame_rate_per_camera_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.frame_rate_per_camera_hour(_fm(spark, root))


def evidence_coverage(spark: SparkSession, root: str) -> DataFrame:
    return evidence.evidence_coverage(_rm(spark, root), read_table(spark, root, "evidence_docs"))


def watermark_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    return topics.watermark_lateness_profile(_fm(spark, root))
