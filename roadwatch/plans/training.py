"""Jobs over training-run files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import runs as rn
from roadwatch.sources.tables import read_table


def _files(spark, root):
    return read_table(spark, root, "run_files")


def load_training_runs(spark: SparkSession, root: str) -> DataFrame:
    return rn.training_runs(_files(spark, root))


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    return rn.best_epoch(rn.history(_files(spark, root)))


def run_settings(spark: SparkSession, root: str) -> DataFrame:
    return rn.settings_entries(_files(spark, root))


def settings_diff(spark: SparkSession, root: str) -> DataFrame:
    return rn.settings_diff(_files(spark, root))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    f = _files(spark, root)
    return rn.run_leaderboard(rn.history(f), rn.settings_entries(f))


def smoothed_metric_curve(spark: SparkSession, root: str) -> DataFrame:
    return rn.smoothed_metric_curve(rn.history(_files(spark, root)))


def overfit_check(spark: SparkSession, root: str) -> DataFrame:
    return rn.overfit_check(rn.history(_files(spark, root)))


def early_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    f = _files(spark, root)
    return rn.early_stopped_runs(rn.history(f), rn.settings_entries(f))


def nan_epochs(spark: SparkSession, root: str) -> DataFrame:
    return rn.nan_epochs(_files(spark, root))


def model_size_comparison(spark: SparkSession, root: str) -> DataFrame:
    f = _files(spark, root)
    return rn.model_size_comparison(rn.history(f), rn.settings_entries(f))
