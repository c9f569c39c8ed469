"""Flags of frames that newer detector weights have scored again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators import rules
from roadwatch.operators.messages import distinct_positions, message_frames
from roadwatch.schemas import POSITION


def _flag(rule: rules.ViolationRule) -> Column:
    complete = F.col("class_id").isNotNull() & F.col("confidence").isNotNull() & F.col("xyxy").isNotNull()
    return complete & rules.is_violation(F.col("class_id"), rule)


def current_flags(messages: DataFrame, detections: DataFrame, rescored: DataFrame,
                  rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """Every frame with its flag before and after re-scoring.

    The latest re-scoring of a frame counts (``scored_at``, then the name of the
    weights); ``weights`` is null for frames that were not scored again, and
    their flag stays.  Frames that do not decode are never flagged.
    """
    old = distinct_positions(detections.select(*POSITION, _flag(rule).alias("old")))
    new = (rescored.select(*POSITION, "scored_at", "weights", _flag(rule).alias("flag"))
           .groupBy(*POSITION).agg(F.max(F.struct("scored_at", "weights", "flag")).alias("new")))
    was = F.col("is_valid") & F.coalesce("old", F.lit(False))
    return (message_frames(messages).join(old, POSITION, "left").join(new, POSITION, "left")
            .select("partition", "offset", "camera", "ts", F.col("new.weights").alias("weights"),
                    was.alias("was_violation"),
                    F.when(F.col("new").isNull(), was).otherwise(F.col("is_valid") & F.col("new.flag"))
                    .alias("is_violation")))


def changed_flags(flags: DataFrame) -> DataFrame:
    """Frames to add to the evidence (``is_violation``) or to withdraw from it."""
    return (flags.where("weights is not null and is_violation <> was_violation")
            .select("partition", "offset", "camera", "ts", "weights", "is_violation"))
