"""Helmet enforcement: riders followed through a camera's frames, with the heads seen on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators import evidence, tracking
from roadwatch.schemas import POSITION

# Class ids of the detector's class list.
BARE_HEAD, RIDER = 4, 7


def heads_on_riders(dets: Column) -> Column:
    """Bare heads of a frame as (rider, confidence), the rider by array position.

    A head belongs to the rider whose box holds its centre, edges included; of
    several to the smallest, ties to the smaller position.  Others are left out.
    """
    def rider(head):
        x, y = (head["x1"] + head["x2"]) / 2, (head["y1"] + head["y2"]) / 2
        around = F.filter(dets, lambda r: (r["class_id"] == RIDER) & x.between(r["x1"], r["x2"]) & y.between(r["y1"], r["y2"]))
        return F.array_min(F.transform(around, lambda r: F.struct(
            ((r["x2"] - r["x1"]) * (r["y2"] - r["y1"])).alias("area"), r["det_idx"].alias("rider"))))["rider"]

    heads = F.filter(dets, lambda d: d["class_id"] == BARE_HEAD)
    return F.filter(F.transform(heads, lambda h: F.struct(
        rider(h).alias("rider"), F.coalesce(h["confidence"], F.lit(float("-inf"))).alias("confidence"))),
        lambda h: h["rider"].isNotNull())


def bare_head_riders(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Everyone seen riding with a bare head in any frame, once, with the best picture.

    ``confidence`` is the highest among the rider's bare heads; position and
    ``det_idx`` name the frame that shows it and the rider's box there.
    """
    frames = tracking.detected_frames(messages, detections).withColumn("heads", heads_on_riders(F.col("dets")))
    riders = tracking.boxes(tracking.follow(frames), "heads").where(F.col("det.class_id") == RIDER)
    own = F.filter("heads", lambda h: h["rider"] == F.col("det.det_idx"))
    riders = riders.withColumn("bare", F.array_max(F.transform(own, lambda h: h["confidence"])))
    best = F.min(F.when(F.col("bare").isNotNull(), F.struct(
        (-F.col("bare")).alias("rank"), "ts", "partition", "offset", "topic", F.col("det.det_idx").alias("det_idx"))))
    found = tracking.join_pieces(
        riders, (F.count("bare").alias("bare_boxes"), F.sum("bare_boxes").alias("bare_boxes")),
        (best.alias("best"), F.min("best").alias("best"))).where("bare_boxes > 0")
    score = F.when(F.col("best.rank") < float("inf"), -F.col("best.rank"))
    rows = found.select(*[f"best.{c}" for c in POSITION], "best.det_idx", "camera", "first_ts", "last_ts", "boxes",
                        "bare_boxes", score.alias("confidence"))
    return evidence.with_pictures(rows, messages).drop("topic")
