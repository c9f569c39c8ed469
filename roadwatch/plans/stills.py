"""Jobs scoring detector output on labelled stills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import evaluation as ev
from roadwatch.sources.tables import read_table


def _inputs(spark, root):
    return read_table(spark, root, "annotation_files"), read_table(spark, root, "still_predictions")


def evaluate_stills(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluate_stills(*_inputs(spark, root))


def per_class_ap(spark: SparkSession, root: str) -> DataFrame:
    return ev.per_class_ap(*_inputs(spark, root)).drop("tp50")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(*_inputs(spark, root))


def image_error_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.image_error_report(*_inputs(spark, root))


def confidence_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ev.confidence_threshold_sweep(*_inputs(spark, root))
