"""Objects and events that span many frames of a camera, each reported once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import detections, incidents, riders, tracking
from roadwatch.sources.tables import read_detections, read_topic_table


def _frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_topic_table(spark, root, "frame_messages"), read_detections(spark, root)


def track_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object with the number of frames it was seen in, so that it counts once."""
    return tracking.track_objects(*_frames(spark, root))


def red_light_runs(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles crossing a red light, one row per event."""
    return incidents.red_light_runs(*_frames(spark, root))


def bare_head_riders(spark: SparkSession, root: str) -> DataFrame:
    """Riders without a helmet, each once with the best picture."""
    return riders.bare_head_riders(*_frames(spark, root))


def non_max_suppression(spark: SparkSession, root: str) -> DataFrame:
    """Detections of every frame without double boxes for one object."""
    return detections.non_max_suppression(read_detections(spark, root))
