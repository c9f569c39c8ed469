"""Frames joined to their detections: the table every rule and report reads.

Both inputs are de-duplicated on the message position and joined on it,
so the de-duplication's hash partitioning is reused by the join and the
pair costs one shuffle per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import calendar
from roadwatch.operators import rules
from roadwatch.operators.detections import dets_column, distinct_detections
from roadwatch.operators.messages import message_frames
from roadwatch.schemas import POSITION


def scored_frames(messages: DataFrame, detections: DataFrame, how: str = "inner",
                  image: bool = False) -> DataFrame:
    """Distinct frames with their detection arrays.

    ``scored`` tells whether a detection row exists (always true for an inner
    join).  ``arrays_valid`` is false when the detector could not decode the frame.
    """
    frames = message_frames(messages, image=image)
    dets = distinct_detections(detections).withColumn("scored", F.lit(True))
    out = frames.join(dets, POSITION, how)
    return (out.withColumn("scored", F.coalesce(F.col("scored"), F.lit(False)))
            .withColumn("arrays_valid", F.col("class_id").isNotNull())
            .withColumn("day", calendar.utc_date(F.col("ts"))))


def with_stream_flags(scored: DataFrame, rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """Flags as the detection job sets them: a frame must decode and have arrays.

    Invalid frames get gate false and no violations.
    """
    valid = F.col("is_valid") & F.col("arrays_valid")
    classes = F.when(valid, F.col("class_id"))
    return (scored.withColumn("is_valid", valid)
            .withColumn("gate", rules.gate(classes, rule))
            .withColumn("violations", rules.violations(classes, rule))
            .withColumn("is_violation", F.size("violations") > 0))


def build_scored_frames(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Every distinct frame with validity, whether it was scored, and nested detections."""
    s = scored_frames(messages, detections, how="left")
    return s.select("partition", "offset", "camera", "ts", "is_valid", "scored",
                    dets_column().alias("dets"))