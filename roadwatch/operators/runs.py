"""Training runs: per-epoch histories (results.csv) and settings (args.yaml).

Each file is one row; it is split into lines and cells with array
functions in the row, and the header travels with its own lines, so no
file is ever re-assembled through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header names of the history file mapped to column names; the rest follow
# the header with "/" replaced by "_".
METRIC_NAMES = {
    "metrics/precision(B)": "precision",
    "metrics/recall(B)": "recall",
    "metrics/mAP50(B)": "map50",
    "metrics/mAP50-95(B)": "map50_95",
}
HISTORY_HEADERS = (
    [f"train/{loss}_{head}" for head in ("om", "oo") for loss in ("box", "cls", "dfl")]
    + list(METRIC_NAMES)
    + [f"val/{loss}_{head}" for head in ("om", "oo") for loss in ("box", "cls", "dfl")]
    + [f"lr/pg{k}" for k in range(3)]
)


def column_name(header: str) -> str:
    return METRIC_NAMES.get(header, header.replace("/", "_"))


HISTORY_COLUMNS = [column_name(h) for h in HISTORY_HEADERS]


def _files(run_files: DataFrame, suffix: str) -> DataFrame:
    return run_files.dropDuplicates(["path"]).where(F.col("path").endswith(suffix))


def _lines(content: Column) -> Column:
    return F.transform(F.split(content, "\n"), lambda l: F.regexp_replace(l, r"\r\z", ""))


# A cast alone would also take Java literals such as 0.5d or 1f.
NUMBER_CELL = r"(?i)^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\z"


def number(cell: Column) -> Column:
    """A history cell as a double; empty, non-numeric and nan cells are null."""
    return F.when(cell.rlike(NUMBER_CELL), cell.try_cast("double"))


def history_lines(run_files: DataFrame) -> DataFrame:
    """Every epoch line of every results.csv: run, header and trimmed cells."""
    f = _files(run_files, "results.csv").select("run", _lines(F.col("content")).alias("lines"))
    header = F.transform(F.split(F.element_at("lines", 1), ","), lambda c: F.trim(c))
    body = F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), lambda l: F.trim(l) != "")
    rows = f.select("run", header.alias("header"), F.explode(body).alias("line"))
    rows = rows.dropDuplicates(["run", "line"])
    return rows.withColumn("cells", F.transform(F.split("line", ","), lambda c: F.trim(c)))


def _cell(name: str) -> Column:
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def history(run_files: DataFrame) -> DataFrame:
    rows = history_lines(run_files)
    out = rows.select("run", _cell("epoch").try_cast("int").alias("epoch"),
                      *[number(_cell(h)).alias(column_name(h)) for h in HISTORY_HEADERS])
    return out.where(F.col("epoch").isNotNull()).dropDuplicates(["run", "epoch"])


def settings_entries(run_files: DataFrame) -> DataFrame:
    """(run, key, value) of every args.yaml; a key repeated in a file keeps its last line."""
    f = _files(run_files, "args.yaml").select("run", _lines(F.col("content")).alias("lines"))
    kv = F.transform(F.filter("lines", lambda l: F.instr(l, ":") > 0), lambda l: F.struct(
        F.trim(F.substring_index(l, ":", 1)).alias("key"),
        F.trim(F.substring(l, F.instr(l, ":") + 1, F.length(l))).alias("value")))
    last = F.filter(kv, lambda e, i: ~F.exists(F.slice(kv, i + 2, F.greatest(F.size(kv) - i - 1, F.lit(1))),
                                                lambda x: x["key"] == e["key"]) | (i + 1 == F.size(kv)))
    return f.select("run", F.explode(last).alias("e")).select("run", "e.key", "e.value")


def settings(run_files: DataFrame) -> DataFrame:
    e = settings_entries(run_files)
    return e.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("settings"))


def training_runs(run_files: DataFrame) -> DataFrame:
    """One row per (run, epoch): losses, metrics, learning rates and the run's settings."""
    return history(run_files).join(settings(run_files), "run", "left").select(
        "run", "epoch", *HISTORY_COLUMNS, "settings")


def nan_epochs(run_files: DataFrame) -> DataFrame:
    rows = history_lines(run_files)
    pairs = F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c"))
    bad = F.filter(pairs, lambda z: (z["h"] != "epoch") & (
        number(z["c"]).isNull()))
    out = rows.select("run", _cell("epoch").try_cast("int").alias("epoch"),
                      F.transform(bad, lambda z: z["h"]).alias("columns"))
    return out.where(F.col("epoch").isNotNull() & (F.size("columns") > 0)).dropDuplicates(["run", "epoch"])


def best_epoch(runs: DataFrame, metric: str = "map50_95") -> DataFrame:
    """Best epoch per run by ``metric`` (ties to the earliest epoch) and the last epoch."""
    m = F.col(metric)
    pick = F.when(m.isNotNull(), F.struct(m.alias("m"), (-F.col("epoch")).alias("neg_epoch"),
                                          "map50", "precision", "recall"))
    g = runs.groupBy("run").agg(F.max(pick).alias("b"), F.max("epoch").alias("last_epoch"))
    return (g.where(F.col("b").isNotNull())
            .select("run", (-F.col("b.neg_epoch")).alias("epoch"), F.col("b.m").alias(metric),
                    F.col("b.map50").alias("map50"), F.col("b.precision").alias("precision"),
                    F.col("b.recall").alias("recall"), "last_epoch"))


def setting_columns(entries: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run with the given settings as text columns."""
    return entries.groupBy("run").agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys])


def settings_diff(run_files: DataFrame) -> DataFrame:
    """Keys whose value varies across runs, or that some runs with a settings file lack."""
    entries = settings_entries(run_files)
    n_runs = _files(run_files, "args.yaml").select(F.countDistinct("run")).first()[0]
    per_key = entries.groupBy("key").agg(F.count(F.lit(1)).alias("runs"),
                                         F.countDistinct("value").alias("distinct_values"))
    return per_key.where((F.col("distinct_values") > 1) | (F.col("runs") < F.lit(n_runs)))


def run_leaderboard(runs: DataFrame, entries: DataFrame, top: int = 10) -> DataFrame:
    b = best_epoch(runs)
    order = [F.col("map50_95").desc(), F.col("run").asc()]
    # Distributed top-k; only the kept runs are numbered.
    ranked = b.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    s = setting_columns(entries, ["model", "epochs", "batch", "lr0"])
    return ranked.join(s, "run", "left").select("rank", "run", "epoch", "map50_95", "model", "epochs", "batch", "lr0")


def smoothed_metric_curve(runs: DataFrame, metric: str = "map50_95", window: int = 5) -> DataFrame:
    w = Window.partitionBy("run").orderBy("epoch").rangeBetween(-(window - 1), 0)
    return runs.select("run", "epoch", F.col(metric).alias("raw"), F.avg(metric).over(w).alias("smoothed"))


def overfit_check(runs: DataFrame) -> DataFrame:
    loss = F.col("val_box_om") + F.col("val_cls_om") + F.col("val_dfl_om")
    r = runs.withColumn("val_loss", loss)
    g = r.groupBy("run").agg(
        F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch"))).alias("best"),
        F.max("epoch").alias("last_epoch"), F.max_by("val_loss", "epoch").alias("last_val_loss"))
    return (g.where(F.col("best").isNotNull())
            .select("run", F.col("best.epoch").alias("best_val_epoch"), F.col("best.val_loss").alias("best_val_loss"),
                    "last_epoch", "last_val_loss",
                    F.coalesce(F.col("last_val_loss") > F.col("best.val_loss"), F.lit(False)).alias("rising")))


def early_stopped_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    s = setting_columns(entries, ["epochs", "patience"])
    last = runs.groupBy("run").agg(F.max("epoch").alias("last_epoch"))
    j = last.join(s, "run")
    return (j.select("run", F.col("epochs").try_cast("int").alias("epochs_set"),
                     F.col("patience").try_cast("int").alias("patience"), "last_epoch")
            .where(F.col("last_epoch") < F.col("epochs_set"))
            .withColumn("missing", F.col("epochs_set") - F.col("last_epoch")))


def model_size_comparison(runs: DataFrame, entries: DataFrame) -> DataFrame:
    b = best_epoch(runs).join(setting_columns(entries, ["model"]), "run", "left")
    return b.groupBy("model").agg(F.count(F.lit(1)).alias("runs"), F.avg("map50_95").alias("mean_best"),
                                  F.max("map50_95").alias("max_best"))
