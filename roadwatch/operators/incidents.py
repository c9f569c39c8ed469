"""Incidents: consecutive flagged frames of a camera, reported once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import wire
from roadwatch.operators import evidence, rules, sequence, tracking
from roadwatch.operators.scored import scored_frames, with_stream_flags
from roadwatch.schemas import POSITION


def violation_incidents(messages: DataFrame, detections: DataFrame,
                        rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """One row per run of flagged frames with no unflagged frame between them.

    A camera's valid frames are ordered by (ts, partition, offset).  A flagged
    frame whose key names no camera is an incident of its own.  ``frame`` is the
    picture with the highest confidence among its violating detections; only
    these pictures are fetched, after the incidents are known.
    """
    frames = with_stream_flags(scored_frames(messages, detections), rule).where("is_valid")
    unnamed = F.col("camera").isNull() | (F.col("camera") == wire.LEGACY_KEY.decode())
    scores = F.transform(rules.violation_positions(F.col("class_id"), rule), lambda i: F.get("confidence", i - 1))
    rows = frames.select(
        *POSITION, "camera", "ts", "is_violation", F.array_max(scores).alias("confidence"),
        F.array_sort(F.array_distinct("violations")).alias("classes"),
        F.when(unnamed, wire.position_id(*map(F.col, POSITION))).alias("alone"),
        (~F.col("is_violation")).cast("long").alias("clear"))
    # Frames of one incident have the same number of unflagged frames before them.
    runs = sequence.running_sum(rows, ["camera", "alone"], "ts", ["partition", "offset"], "clear", "run")
    rank = -F.coalesce("confidence", F.lit(float("-inf")))
    incidents = (runs.where("is_violation").groupBy("camera", "alone", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("frames"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("classes")))).alias("classes"),
        F.min(F.struct(rank.alias("rank"), "ts", "partition", "offset", "topic", "confidence")).alias("best"))
        .select("camera", "start_ts", "end_ts", "frames", "classes", "best.confidence",
                *[f"best.{c}" for c in POSITION]))
    return evidence.with_pictures(incidents, messages).select(
        "camera", "start_ts", "end_ts", "frames", "classes", "confidence", "partition", "offset", "frame")


# Class ids of the violation rule.
GREEN, CROSSING, RED_SCENE = 3, 0, (7, 8)


def red_light_runs(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """One row per series of frames that show a vehicle crossing while the light is red.

    A camera's light is green at first and stays as last seen: class 3 turns it
    green, classes 7 and 8 without it turn it red.  So a light hidden in one
    frame changes nothing.  ``confidence`` is the highest of the crossing
    vehicles, with the frame that holds it.  Frames that name no camera are left out.
    """
    has = lambda k: F.coalesce(F.exists("dets", lambda d: d["class_id"] == k), F.lit(False))
    light = F.when(has(GREEN), "green").when(has(RED_SCENE[0]) & has(RED_SCENE[1]), "red")
    crossing = F.filter("dets", lambda d: d["class_id"] == CROSSING)
    frames = (tracking.detected_frames(messages, detections).where(tracking.names_camera(F.col("camera")))
              .select(*POSITION, "camera", "ts", light.alias("signal"), has(CROSSING).alias("crosses"),
                      F.array_max(F.transform(crossing, lambda d: d["confidence"])).alias("confidence")))
    order = ["partition", "offset"]
    seen = sequence.running_last(frames, ["camera"], "ts", order, "signal", "light")
    seen = seen.withColumn("runs", F.col("crosses") & F.coalesce(F.col("light") == "red", F.lit(False)))
    # Frames of one run have the same number of other frames before them.
    numbered = sequence.running_sum(seen.withColumn("other", (~F.col("runs")).cast("long")), ["camera"], "ts", order,
                                    "other", "run")
    rank = -F.coalesce("confidence", F.lit(float("-inf")))
    return numbered.where("runs").groupBy("camera", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("frames"),
        F.min(F.struct(rank.alias("rank"), "ts", "partition", "offset", "confidence")).alias("best")).select(
        "camera", "start_ts", "end_ts", "frames", "best.confidence", "best.partition", "best.offset")
