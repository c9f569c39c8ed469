"""Jobs over the object label files and the class list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import annotations as ann
from roadwatch.sources import sinks
from roadwatch.sources.tables import read_table


def _files(spark, root):
    return read_table(spark, root, "annotation_files")


def _classes(spark, root):
    return read_table(spark, root, "class_names")


def load_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Objects, with the quarantine of rejected lines and the image list stored beside them."""
    files = _files(spark, root)
    out = sinks.job_output(spark, "load_annotations", files)
    sinks.write_once(ann.annotation_quarantine(files), f"{out}/quarantine")
    sinks.write_once(ann.label_images(files), f"{out}/images")
    return sinks.write_and_read(ann.load_annotations(files), f"{out}/objects", partition_by=["split"])


def annotation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ann.annotation_quarantine(_files(spark, root)).select("split", "image", "line_no", "line", "reason")


def objects_per_image(spark: SparkSession, root: str) -> DataFrame:
    return ann.objects_per_image(_files(spark, root))


def class_summary(spark: SparkSession, root: str) -> DataFrame:
    return ann.class_summary(_files(spark, root), _classes(spark, root))


def out_of_range_labels(spark: SparkSession, root: str) -> DataFrame:
    return ann.out_of_range_labels(_files(spark, root), _classes(spark, root))


def duplicate_label_files(spark: SparkSession, root: str) -> DataFrame:
    return ann.duplicate_label_files(_files(spark, root))


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    return ann.split_leakage(_files(spark, root))
