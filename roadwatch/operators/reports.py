"""Per camera, day and hour operations reports.

All of these are partial aggregations: a hot camera is combined map-side
before the shuffle, so skew costs no more than one row per task and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import calendar
from roadwatch.operators import rules
from roadwatch.operators.detections import class_counts_in_frame
from roadwatch.operators.scored import scored_frames



def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def bare_head_frames_per_camera_day(messages: DataFrame, detections: DataFrame,
                                    rider: int = 7, bare_head: int = 4) -> DataFrame:
    c = F.col("class_id")
    s = scored_frames(messages, detections).where("arrays_valid")
    return (s.groupBy("camera", "day").agg(
        F.count(F.lit(1)).alias("frames"),
        _count_if(F.array_contains(c, rider)).alias("rider_frames"),
        _count_if(F.array_contains(c, bare_head)).alias("bare_head_frames"),
        F.sum(F.size(F.filter(c, lambda x: x == bare_head))).cast("bigint").alias("bare_heads")))


def class_counts_per_camera_day(messages: DataFrame, detections: DataFrame) -> DataFrame:
    s = scored_frames(messages, detections).where("arrays_valid")
    per_frame = s.select("camera", "day", F.explode(class_counts_in_frame()).alias("c"))
    return (per_frame.groupBy("camera", "day", F.col("c.class_id").alias("class_id"))
            .agg(F.sum("c.n").alias("detections"), F.count(F.lit(1)).alias("frames")))


def violations_per_camera_hour(messages: DataFrame, detections: DataFrame,
                               rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    s = scored_frames(messages, detections)
    return (s.groupBy("camera", calendar.utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("scored"), _count_if(F.col("arrays_valid")).alias("valid"),
        _count_if(rules.is_violation(F.col("class_id"), rule)).alias("flagged")))


def camera_daily_report(messages: DataFrame, detections: DataFrame,
                        rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    s = scored_frames(messages, detections, how="left")
    return (s.groupBy("camera", "day").agg(
        F.count(F.lit(1)).alias("messages"), _count_if(~F.col("is_valid")).alias("invalid"),
        _count_if(F.col("scored")).alias("scored"),
        _count_if(F.col("scored") & rules.is_violation(F.col("class_id"), rule)).alias("flagged")))


def top_cameras_by_violations(messages: DataFrame, detections: DataFrame, top: int = 5,
                              rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """The ``top`` cameras by flagged frames; ties by camera name."""
    s = scored_frames(messages, detections).where(F.col("camera").isNotNull())
    per_cam = s.groupBy("camera").agg(_count_if(rules.is_violation(F.col("class_id"), rule)).alias("flagged"))
    order = [F.col("flagged").desc(), F.col("camera").asc()]
    # Distributed top-k (each task keeps its best rows); only the kept rows are numbered.
    best = per_cam.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "camera", "flagged")


def rule_preset_disagreement(messages: DataFrame, detections: DataFrame,
                             a: rules.ViolationRule = rules.LITERAL,
                             b: rules.ViolationRule = rules.CORRECTED) -> DataFrame:
    c = F.col("class_id")
    fa, fb = rules.is_violation(c, a), rules.is_violation(c, b)
    s = scored_frames(messages, detections)
    return s.groupBy("camera").agg(
        F.count(F.lit(1)).alias("frames"), _count_if(fa & ~fb).alias("literal_only"),
        _count_if(~fa & fb).alias("corrected_only"), _count_if(fa & fb).alias("both"))


def detector_drift_by_day(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Per class and UTC capture day: detections, mean score and box area, and frames holding it.

    A shift in these after a model update shows drifting weights before any
    label is checked.
    """
    from roadwatch.operators.detections import dets_column
    s = scored_frames(messages, detections).where("arrays_valid")
    d = s.select("day", "partition", "offset", F.explode(dets_column()).alias("d"))
    area = (F.col("d.x2") - F.col("d.x1")) * (F.col("d.y2") - F.col("d.y1"))
    # Per frame first, so "frames holding the class" needs no distinct count.
    per_frame = d.groupBy("day", "partition", "offset", F.col("d.class_id").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("d.confidence").alias("conf"), F.count("d.confidence").alias("conf_n"),
        F.sum(area).alias("area"), F.count(area).alias("area_n"))
    return per_frame.groupBy("class_id", "day").agg(
        F.sum("n").alias("detections"), (F.sum("conf") / F.sum("conf_n")).alias("mean_conf"),
        (F.sum("area") / F.sum("area_n")).alias("mean_area"), F.count(F.lit(1)).alias("frames"))


def frame_rate_per_camera_hour(messages: DataFrame) -> DataFrame:
    """Per camera and UTC hour: frames received and the mean frame rate over the hour's span."""
    from roadwatch.functions import wire
    from roadwatch.operators.messages import distinct_positions
    m = distinct_positions(messages.select("topic", "partition", "offset", "key", "timestamp"))
    g = m.groupBy(wire.key_text(F.col("key")).alias("camera"), calendar.utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("frames"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    span = calendar.seconds_between(F.col("last_ts"), F.col("first_ts"))
    return g.withColumn("fps", F.when(span > 0, (F.col("frames") - 1) / span))
