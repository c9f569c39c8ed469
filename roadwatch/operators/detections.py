"""Detector output: nesting, exploding, limiting and per-class statistics.

A detection row holds parallel arrays (class_id, confidence, xyxy) in the
detector's order.  Work that stays within one frame (pairs of boxes,
class sets, per-frame caps) is done with higher-order array functions in
the row itself, so it needs no shuffle and no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import geometry
from roadwatch.operators.messages import distinct_positions

# Detector settings of the shipped training runs: no score floor, no class
# filter, at most 300 boxes per image.
MAX_DET = 300
SUPPRESSION_IOU = 0.7


def distinct_detections(detections: DataFrame) -> DataFrame:
    """One detection row per message position; re-scored copies are identical."""
    return distinct_positions(detections)


def class_list(classes: DataFrame) -> dict[int, str]:
    """The detector's label set, a few dozen names, by class id."""
    return {r.class_id: r.class_name for r in classes.select("class_id", "class_name").collect()}


def _at(arr: str, i: Column) -> Column:
    return F.try_element_at(F.col(arr), i + 1)


def dets_column(classes: str = "class_id") -> Column:
    """Parallel arrays as ``array<struct<det_idx, class_id, confidence, x1, y1, x2, y2>>``."""
    def one(c, i):
        box = _at("xyxy", i)
        return F.struct((i + 1).cast("int").alias("det_idx"), c.alias("class_id"),
                        _at("confidence", i).alias("confidence"),
                        F.try_element_at(box, F.lit(1)).alias("x1"),
                        F.try_element_at(box, F.lit(2)).alias("y1"),
                        F.try_element_at(box, F.lit(3)).alias("x2"),
                        F.try_element_at(box, F.lit(4)).alias("y2"))
    return F.transform(F.col(classes), one)


def explode_detections(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Long table: one row per detection with its class name (null for unknown ids)."""
    rows = (distinct_detections(detections)
            .select("partition", "offset", F.explode(dets_column()).alias("d"))
            .select("partition", "offset", "d.*"))
    # The class list is the detector's label set: a few dozen rows at most.
    names = F.broadcast(classes.select("class_id", "class_name"))
    return (rows.join(names, "class_id", "left")
            .select("partition", "offset", "det_idx", "class_id", "class_name",
                    "confidence", "x1", "y1", "x2", "y2"))


def limit_detections(detections: DataFrame, min_conf: float | None = None,
                     class_ids: list[int] | None = None, max_det: int = MAX_DET) -> DataFrame:
    """Score floor, class allow-list, then the best ``max_det`` boxes by score.

    Order is confidence descending, ties by array position; null arrays stay null.
    """
    def item(c, i):
        return F.struct(_at("confidence", i).alias("s"), i.alias("pos"), c.alias("c"),
                        _at("xyxy", i).alias("b"))

    items = F.transform(F.col("class_id"), item)
    if min_conf is not None:
        items = F.filter(items, lambda x: x["s"] >= F.lit(min_conf))
    if class_ids is not None:
        items = F.filter(items, lambda x: x["c"].isin(list(class_ids)))

    def cmp(a, b):
        return (F.when(a["s"] > b["s"], -1).when(a["s"] < b["s"], 1)
                .when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))

    kept = F.slice(F.array_sort(items, cmp), 1, max_det)
    return (distinct_detections(detections)
            .select("partition", "offset", kept.alias("k"))
            .select("partition", "offset",
                    F.transform("k", lambda x: x["c"]).alias("class_id"),
                    F.transform("k", lambda x: x["s"]).alias("confidence"),
                    F.transform("k", lambda x: x["b"]).alias("xyxy"),
                    F.when(F.col("k").isNotNull(), F.size("k")).alias("kept")))


def _long(detections: DataFrame) -> DataFrame:
    return (distinct_detections(detections)
            .select(F.explode(dets_column()).alias("d")).select("d.*"))


def detection_box_stats(detections: DataFrame) -> DataFrame:
    """Per class: detections, mean box width, height and area, and score range."""
    d = _long(detections)
    w = F.col("x2") - F.col("x1")
    h = F.col("y2") - F.col("y1")
    return d.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("detections"), F.avg(w).alias("mean_width"),
        F.avg(h).alias("mean_height"), F.avg(w * h).alias("mean_area"),
        F.avg("confidence").alias("mean_conf"), F.min("confidence").alias("min_conf"),
        F.max("confidence").alias("max_conf"))


def confidence_histogram(detections: DataFrame, buckets: int = 10) -> DataFrame:
    """Per class, detections in ``buckets`` equal score bands."""
    d = _long(detections)
    b = F.least(F.greatest(F.floor(F.col("confidence") * buckets), F.lit(0)), F.lit(buckets - 1))
    return (d.groupBy("class_id", b.cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("detections")))


def confidence_quantiles(detections: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per class (mergeable sketch)."""
    d = _long(detections)
    q = F.percentile_approx("confidence", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("class_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def class_cooccurrence(detections: DataFrame) -> DataFrame:
    """Frames holding both classes, for every pair class_a < class_b seen together."""
    s = F.array_distinct(F.col("class_id"))
    pairs = F.flatten(F.transform(s, lambda a: F.transform(
        F.filter(s, lambda b: b > a), lambda b: F.struct(a.alias("class_a"), b.alias("class_b")))))
    return (distinct_detections(detections).where(F.col("class_id").isNotNull())
            .select(F.explode(pairs).alias("p"))
            .groupBy("p.class_a", "p.class_b").agg(F.count(F.lit(1)).alias("frames")))


def overlapping_same_class_boxes(detections: DataFrame, min_iou: float = SUPPRESSION_IOU) -> DataFrame:
    """Pairs of same-class boxes in one frame with IoU at or above ``min_iou``."""
    dets = dets_column()

    def box(d):
        return (d["x1"], d["y1"], d["x2"], d["y2"])

    pairs = F.flatten(F.transform(dets, lambda a: F.transform(
        F.filter(dets, lambda b: (b["det_idx"] > a["det_idx"]) & (b["class_id"] == a["class_id"])),
        lambda b: F.struct(a["det_idx"].alias("idx_a"), b["det_idx"].alias("idx_b"),
                           a["class_id"].alias("class_id"),
                           geometry.iou(box(a), box(b)).alias("iou")))))
    close = F.filter(pairs, lambda p: p["iou"] >= F.lit(min_iou))
    return (distinct_detections(detections)
            .select("partition", "offset", F.explode(close).alias("p"))
            .select("partition", "offset", "p.idx_a", "p.idx_b", "p.class_id", "p.iou"))


def non_max_suppression(detections: DataFrame, max_iou: float = SUPPRESSION_IOU) -> DataFrame:
    """Of same-class boxes in a frame that overlap at ``max_iou`` or more, the best-scored one.

    Boxes are taken by falling score, ties by array position, and kept unless one
    kept before covers them.  Null arrays stay null; a null score ranks last.
    """
    def box(d):
        return (d["x1"], d["y1"], d["x2"], d["y2"])

    best_first = F.array_sort(F.transform(dets_column(), lambda d: F.struct(
        (-F.coalesce(d["confidence"], F.lit(float("-inf")))).alias("rank"), *[d[c].alias(c) for c in (
            "det_idx", "class_id", "x1", "y1", "x2", "y2")])))
    kept = F.aggregate(best_first, F.filter(best_first, lambda d: F.lit(False)), lambda taken, d: F.when(
        F.exists(taken, lambda t: (t["class_id"] == d["class_id"]) & (geometry.iou(box(t), box(d)) >= max_iou)),
        taken).otherwise(F.array_append(taken, d)))
    whole = F.col("class_id").isNotNull() & F.col("confidence").isNotNull() & F.col("xyxy").isNotNull()
    rows = distinct_detections(detections).withColumn(
        "_kept", F.when(whole, F.sort_array(F.transform(kept, lambda d: d["det_idx"]))))

    def left(array: str) -> Column:
        return F.when(F.col("_kept").isNull(), F.col(array)).otherwise(
            F.transform("_kept", lambda i: F.get(array, i - 1))).alias(array)

    return rows.select("partition", "offset", left("class_id"), left("confidence"), left("xyxy"),
                       (F.size("class_id") - F.when(whole, F.size("_kept"))).alias("removed"))


def class_counts_in_frame(classes: str = "class_id") -> Column:
    """``array<struct<class_id, n>>``: each distinct class of the frame and its count."""
    arr = F.col(classes)
    return F.transform(F.array_distinct(arr), lambda k: F.struct(
        k.alias("class_id"), F.size(F.filter(arr, lambda x: x == k)).cast("bigint").alias("n")))


def unknown_class_detections(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class id missing from the class list: detections and frames holding it."""
    per_frame = (distinct_detections(detections)
                 .select(F.explode(class_counts_in_frame()).alias("c")).select("c.*"))
    known = F.broadcast(classes.select("class_id"))
    return (per_frame.join(known, "class_id", "left_anti")
            .groupBy("class_id").agg(F.sum("n").alias("detections"),
                                     F.count(F.lit(1)).alias("frames")))
