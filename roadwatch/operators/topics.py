"""Topic health: progress, gaps, late frames, keys, sessions and the result wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import calendar, wire
from roadwatch.functions import frames as ppm
from roadwatch.operators import sequence
from roadwatch.operators.messages import distinct_positions



def _both(frame_messages: DataFrame, result_messages: DataFrame, cols: list[str]) -> DataFrame:
    return distinct_positions(frame_messages.select(*cols).unionByName(result_messages.select(*cols)))


def partition_progress(frame_messages: DataFrame, result_messages: DataFrame) -> DataFrame:
    m = _both(frame_messages, result_messages, ["topic", "partition", "offset", "timestamp"])
    return (m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts")))


def camera_key_audit(frame_messages: DataFrame, result_messages: DataFrame) -> DataFrame:
    m = _both(frame_messages, result_messages, ["topic", "partition", "offset", "key"])
    legacy = F.col("key") == F.lit(wire.LEGACY_KEY)
    other = F.when(F.col("key").isNotNull() & ~legacy, F.col("key"))
    return (m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("null_keys"),
        F.count(F.when(legacy, F.lit(1))).alias("legacy_keys"), F.countDistinct(other).alias("cameras")))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of offsets missing between a partition's first and last offset."""
    m = distinct_positions(messages.select("topic", "partition", "offset"))
    p = sequence.previous_in_order(m, "partition", "offset", "prev")
    return (p.where(F.col("offset") - F.col("prev") > 1)
            .select("partition", (F.col("prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev") - 1).alias("missing")))


def late_frames(messages: DataFrame, max_lateness_s: float = 60.0) -> DataFrame:
    """Messages captured more than ``max_lateness_s`` before an earlier-appended one."""
    m = distinct_positions(messages.select("topic", "partition", "offset", "key", "timestamp"))
    p = sequence.prior_max(m, "partition", "offset", "timestamp", "max_prior_ts")
    late = calendar.seconds_between(F.col("max_prior_ts"), F.col("timestamp"))
    return (p.withColumn("lateness_s", late).where(F.col("lateness_s") > max_lateness_s)
            .select("partition", "offset", wire.key_text(F.col("key")).alias("camera"),
                    F.col("timestamp").alias("ts"), "max_prior_ts", "lateness_s"))


def camera_uptime_sessions(messages: DataFrame, max_silence_s: float = 300.0) -> DataFrame:
    """Per camera, periods of sending with no silence longer than ``max_silence_s``."""
    m = distinct_positions(messages.select("topic", "partition", "offset", "key", "timestamp"))
    m = (m.where(F.col("key").isNotNull() & (F.col("key") != F.lit(wire.LEGACY_KEY)))
         .withColumn("camera", wire.key_text(F.col("key"))))
    s = sequence.gap_sessions(m, ["camera"], "timestamp", max_silence_s, ["partition", "offset"])
    return (s.groupBy("camera", "session").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("messages")).drop("session"))


def read_results(result_messages: DataFrame) -> DataFrame:
    return result_messages.select("partition", "offset", wire.key_text(F.col("key")).alias("key"),
                                  F.col("timestamp").alias("ts"), "value")


def untag_results(result_messages: DataFrame) -> DataFrame:
    """Marker detected at the very end only, stripped, key as text, validity of the rest."""
    v = F.col("value")
    image = wire.strip_marker(v)
    return result_messages.select(
        "partition", "offset", wire.key_text(F.col("key")).alias("key"), image.alias("image"),
        wire.ends_with_marker(v).alias("is_violation"), ppm.frame_decodes(image).alias("is_valid"))


def result_marker_anomalies(result_messages: DataFrame) -> DataFrame:
    v = F.col("value")
    ends, inner = wire.ends_with_marker(v), wire.marker_inside(v)
    cut = ends & ~inner & ~ppm.frame_decodes(wire.strip_marker(v))
    kind = (F.when(inner & ~ends, F.lit("inner_only")).when(inner & ends, F.lit("inner_and_end"))
            .when(cut, F.lit("cut_flagged")))
    return (result_messages.where(v.isNotNull())
            .select("partition", "offset", wire.key_text(F.col("key")).alias("key"), kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


# Lateness allowances profiled, in seconds: a minute, ten minutes, an hour, a day.
LATENESS_STEPS = (60, 600, 3600, 86400)


def watermark_lateness_profile(messages: DataFrame, steps=LATENESS_STEPS) -> DataFrame:
    """Per camera: messages, and how many arrive more than each allowance behind the stream.

    "Behind" is the gap to the latest capture time already appended to the
    same partition, the quantity a watermark delay must cover.
    """
    m = distinct_positions(messages.select("topic", "partition", "offset", "key", "timestamp"))
    p = sequence.prior_max(m, "partition", "offset", "timestamp", "max_prior_ts")
    behind = calendar.seconds_between(F.col("max_prior_ts"), F.col("timestamp"))
    return p.groupBy(wire.key_text(F.col("key")).alias("camera")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(behind > s, F.lit(1))).alias(f"late_{s}s") for s in steps],
        F.max(F.greatest(behind, F.lit(0.0))).alias("max_behind_s"))
