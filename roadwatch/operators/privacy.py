"""Frames that may leave the organisation: all people in them are blacked out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.pixels import redact_boxes
from roadwatch.operators.scored import scored_frames

PEOPLE = (3, 4, 5, 7)      # helmet, bare_head, pedestrian, rider


def people_in_frames(messages: DataFrame, detections: DataFrame, image: bool = False) -> DataFrame:
    """Every frame with ``people``, the boxes of people in it, and ``withheld``.

    ``withheld`` says why a frame's people are unknown: it does not decode, has
    no detection row, or its row lacks an array, a class or a person's box.  It
    is null for frames whose people are all known.
    """
    frames = scored_frames(messages, detections, how="left", image=image)
    found = F.filter(F.arrays_zip("class_id", "xyxy"), lambda d: d["class_id"].isin(*PEOPLE))
    no_box = lambda b: b.isNull() | (F.size(b) != 4) | F.exists(b, lambda x: x.isNull() | F.isnan(x))
    unknown = (F.col("class_id").isNull() | F.col("confidence").isNull() | F.col("xyxy").isNull()
               | F.exists("class_id", lambda c: c.isNull()) | F.exists("people", no_box))
    return (frames.withColumn("people", F.transform(found, lambda d: d["xyxy"]))
            .withColumn("withheld", F.when(~F.col("is_valid"), "undecodable")
                        .when(~F.col("scored"), "unscored").when(unknown, "people unknown")))


def redact_people(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Frames whose people are known, with black boxes in place of the people."""
    known = people_in_frames(messages, detections, image=True).where("withheld is null")
    return redact_boxes(known, boxes="people").select(
        "partition", "offset", "camera", F.size("people").alias("people"), "image")


def withheld_frames(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Frames that are held back and why, without their pictures."""
    return (people_in_frames(messages, detections).where("withheld is not null")
            .select("partition", "offset", "camera", "ts", F.col("withheld").alias("reason")))
