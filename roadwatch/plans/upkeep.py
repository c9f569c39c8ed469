"""Repairs and hand-overs: stores, flags, topics and pictures brought up to date.

Each job writes its tables once per input; a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import evidence, incidents, pixels, privacy, rescoring
from roadwatch.operators.scored import scored_frames, with_stream_flags
from roadwatch.sources import sinks
from roadwatch.sources import topics as topic_io
from roadwatch.sources.tables import read_detections, read_table, read_topic_table


def _frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_topic_table(spark, root, "frame_messages"), read_detections(spark, root)


def violation_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Runs of flagged frames per camera, each with its best picture."""
    return incidents.violation_incidents(*_frames(spark, root))


def restate_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stores the current flag of every frame; returns those that newer weights changed."""
    inputs = *_frames(spark, root), read_table(spark, root, "rescored_detections")
    out = sinks.job_output(spark, "restate_violations", *inputs)
    return rescoring.changed_flags(sinks.write_and_read(rescoring.current_flags(*inputs), out))


def redact_people(spark: SparkSession, root: str) -> DataFrame:
    """Stores frames with people blacked out, and lists the withheld ones in a second table."""
    inputs = _frames(spark, root)
    out = sinks.job_output(spark, "redact_people", *inputs)
    sinks.write_once(privacy.withheld_frames(*inputs), f"{out}/withheld")
    return sinks.write_and_read(privacy.redact_people(*inputs), f"{out}/frames")


def migrate_evidence_store(spark: SparkSession, root: str) -> DataFrame:
    """Stores each picture once under its frame id, and broken documents in a quarantine table."""
    docs = read_table(spark, root, "evidence_docs")
    out = sinks.job_output(spark, "migrate_evidence_store", docs)
    sinks.write_once(evidence.broken_documents(docs), f"{out}/quarantine")
    return sinks.write_and_read(evidence.merge_copies(docs), f"{out}/documents")


def republish_missing_frames(spark: SparkSession, root: str, fmt: str = "parquet",
                             options: dict | None = None) -> DataFrame:
    """Publishes frames of stored videos that the frame topic lacks, in order per camera.

    The topic is a folder beside the job's other output unless ``fmt`` and
    ``options`` name one (``fmt="kafka"`` for a broker).
    """
    videos, messages = read_table(spark, root, "video_files"), read_topic_table(spark, root, "frame_messages")
    out = sinks.job_output(spark, "republish_missing_frames", videos, messages)
    missing = sinks.write_and_read(pixels.missing_frames(videos, messages), f"{out}/frames")
    ordered = missing.repartition("key").sortWithinPartitions("key", "started_at", "path", "frame_no")
    if options:
        topic_io.write_topic(ordered, fmt, options)
    else:
        sinks.write_once(topic_io.as_messages(ordered), f"{out}/topic", fmt=fmt)
    return missing.select("path", "frame_no", "key", "value")


def evidence_within_budget(spark: SparkSession, root: str) -> DataFrame:
    """Stores the pictures of at most ten flagged frames per camera and day; returns which these are.

    The store follows its input: when late frames have arrived, the next run
    writes it anew, without the frames they displace.
    """
    inputs = _frames(spark, root)
    out = sinks.job_output(spark, "evidence_within_budget", *inputs)
    flagged = with_stream_flags(scored_frames(*inputs)).where("is_violation")
    kept = sinks.write_and_read(evidence.with_pictures(evidence.sample_within_budget(flagged), inputs[0]), out)
    return kept.select("partition", "offset", "camera", "day", "flagged")
