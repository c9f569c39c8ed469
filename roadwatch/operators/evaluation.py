"""Scoring detector predictions against label boxes (precision, recall, AP).

Follows PASCAL VOC (Everingham et al., IJCV 2010) with COCO's ten IoU
thresholds.  Each prediction picks its highest-IoU truth box of the same
image and class.  Among predictions picking the same truth box at IoU >= t,
the best-ranked is a true positive; all others are false positives.  AP is
the area under the precision/recall curve with precision made monotone
(the highest precision at any recall at or beyond each point).

Candidate pairs only ever form within one image and class, and the
detector emits at most ``max_det`` boxes per image, so the pair join is
bounded per image.  Ranking and AP run per (split, class, threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import geometry
from roadwatch.operators import sequence
from roadwatch.operators.annotations import label_images, load_annotations

# IoU thresholds 0.50, 0.55 ... 0.95.
IOU_THRESHOLDS = [round(0.5 + 0.05 * k, 2) for k in range(10)]
# Score floors 0.05, 0.10 ... 0.95 for the threshold sweep.
SCORE_FLOORS = [round(0.05 * k, 2) for k in range(1, 20)]
# Score floor of the confusion matrix.
CONFUSION_MIN_CONF = 0.25
_BOX = ("x1", "y1", "x2", "y2")


def truth_boxes(files: DataFrame) -> DataFrame:
    return load_annotations(files).select("split", "image", "line_no", "class_id", *_BOX)


def prediction_boxes(stills: DataFrame, files: DataFrame) -> DataFrame:
    """Predicted boxes of the images of each split; ``idx`` is the 1-based array position."""
    items = F.transform("class_id", lambda c, i: F.struct(
        (i + 1).cast("int").alias("idx"), c.alias("class_id"),
        F.try_element_at("confidence", i + 1).alias("confidence"),
        *[F.try_element_at(F.try_element_at("xyxy", i + 1), F.lit(k + 1)).alias(n) for k, n in enumerate(_BOX)]))
    p = stills.select("image", F.explode(items).alias("p")).select("image", "p.*")
    return label_images(files).select("split", "image").join(p, "image")


def grouped_truth(truth: DataFrame) -> DataFrame:
    """Truth boxes as one list per (split, image, class)."""
    return truth.groupBy("split", "image", "class_id").agg(
        F.collect_list(F.struct("line_no", *_BOX)).alias("gt"))


def best_truth(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """Each prediction with the IoU and line of its best truth box (same image and class).

    Truth boxes are gathered per (split, image, class), one list per image
    and class, and each prediction scans its list in the row: no pair rows
    are materialised and no aggregation follows the join.
    """
    keys = ["split", "image", "class_id"]
    gt = truth if "gt" in truth.columns else grouped_truth(truth)
    j = preds.join(gt.select(*keys, "gt"), keys, "left")
    pbox = tuple(F.col(c) for c in _BOX)

    def step(acc, g):
        v = F.coalesce(geometry.iou(pbox, tuple(g[c] for c in _BOX)), F.lit(0.0))
        better = acc["line_no"].isNull() | (v > acc["iou"]) | ((v == acc["iou"]) & (g["line_no"] < acc["line_no"]))
        return F.when(better, F.struct(v.alias("iou"), g["line_no"].alias("line_no"))).otherwise(acc)

    init = F.struct(F.lit(0.0).alias("iou"), F.lit(None).cast("int").alias("line_no"))
    best = F.aggregate(F.coalesce(F.col("gt"), F.array().cast(
        "array<struct<line_no:int,x1:double,y1:double,x2:double,y2:double>>")), init, step)
    return j.select(*keys, "idx", "confidence", best["iou"].alias("iou"), best["line_no"].alias("line_no"))


def true_positives(best: DataFrame, thresholds: list[float]) -> DataFrame:
    """Adds ``tp0, tp1, ...``: whether each prediction is a true positive at each threshold.

    A prediction is one when its IoU with the truth box it picked reaches the
    threshold and no better-ranked prediction of the same truth box does.
    The window holds the predictions of one truth box (or of one image's
    predictions without truth), so it stays small.
    """
    w = (Window.partitionBy("split", "image", "line_no")
         .orderBy(F.col("confidence").desc(), F.col("idx").asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    out = best
    for k, t in enumerate(thresholds):
        hit = F.col("line_no").isNotNull() & (F.col("iou") >= t)
        earlier = F.coalesce(F.sum(hit.cast("int")).over(w), F.lit(0))
        out = out.withColumn(f"tp{k}", (hit & (earlier == 0)).cast("int"))
    return out


def average_precision(marked: DataFrame, truth_counts: DataFrame,
                      thresholds: list[float] = IOU_THRESHOLDS) -> DataFrame:
    """AP per (split, class_id, t) for classes with truth; 0 where a class has no predictions.

    The ranking does not depend on the threshold, so predictions are ranked
    once and every threshold's running true positives ride along as columns.
    """
    group = ["split", "class_id"]
    order = [F.col("confidence").desc(), F.col("image").asc(), F.col("idx").asc()]
    reverse = [F.col("confidence").asc(), F.col("image").desc(), F.col("idx").desc()]
    tps = [f"tp{k}" for k in range(len(thresholds))]
    # Rank and running true positives over range-partitioned rows, so one
    # large class is spread over many tasks.
    ranked = sequence.ranked_running(marked, group, order, tps)
    for k, tp in enumerate(tps):
        ranked = ranked.withColumn(f"precision{k}", F.col(f"running_{tp}") / F.col("rank"))
    # Interpolated precision: the highest precision at this rank or below.
    ranked = sequence.suffix_max(ranked, group, reverse, [f"precision{k}" for k in range(len(tps))],
                                 [f"interp{k}" for k in range(len(tps))])
    per = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("predictions"),
        *[F.sum(F.when(F.col(tp) == 1, F.col(f"interp{k}"))).alias(f"area{k}") for k, tp in enumerate(tps)],
        *[F.sum(tp).alias(f"hits{k}") for k, tp in enumerate(tps)])
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.col(f"area{k}").alias("area"),
                                         F.col(f"hits{k}").alias("tp")) for k, t in enumerate(thresholds)]))
    per_t = per.select(*group, "predictions", rows.alias("r")).select(*group, "predictions", "r.*")
    grid = truth_counts.withColumn("t", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    return (grid.join(per_t, ["split", "class_id", "t"], "left")
            .select("split", "class_id", "t", "truth",
                    F.coalesce(F.col("predictions"), F.lit(0)).alias("predictions"),
                    F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
                    F.coalesce(F.col("area") / F.col("truth"), F.lit(0.0)).alias("ap")))


def per_class_ap(files: DataFrame, stills: DataFrame) -> DataFrame:
    gt = grouped_truth(truth_boxes(files))
    counts = gt.groupBy("split", "class_id").agg(F.sum(F.size("gt")).alias("truth"))
    best = best_truth(prediction_boxes(stills, files), gt)
    ap = average_precision(true_positives(best, IOU_THRESHOLDS), counts)
    return ap.groupBy("split", "class_id").agg(
        F.first("truth").alias("truth"), F.max("predictions").alias("predictions"),
        F.max(F.when(F.col("t") == 0.5, F.col("ap"))).alias("ap50"), F.avg("ap").alias("ap50_95"),
        F.max(F.when(F.col("t") == 0.5, F.col("tp"))).alias("tp50"))


def evaluate_stills(files: DataFrame, stills: DataFrame) -> DataFrame:
    c = per_class_ap(files, stills)
    precision = F.when(F.col("predictions") > 0, F.col("tp50") / F.col("predictions")).otherwise(F.lit(0.0))
    return c.groupBy("split").agg(
        F.avg(precision).alias("precision"), F.avg(F.col("tp50") / F.col("truth")).alias("recall"),
        F.avg("ap50").alias("map50"), F.avg("ap50_95").alias("map50_95"))


def image_error_report(files: DataFrame, stills: DataFrame, iou: float = 0.5) -> DataFrame:
    truth = truth_boxes(files)
    best = best_truth(prediction_boxes(stills, files), truth)
    tp = true_positives(best, [iou]).groupBy("split", "image").agg(
        F.count(F.lit(1)).alias("predictions"), F.sum("tp0").cast("bigint").alias("tp"))
    tc = truth.groupBy("split", "image").agg(F.count(F.lit(1)).alias("truth"))
    out = (label_images(files).select("split", "image").join(tc, ["split", "image"], "left")
           .join(tp, ["split", "image"], "left").fillna(0, ["truth", "predictions", "tp"]))
    return out.select("split", "image", "truth", "predictions", "tp",
                      (F.col("predictions") - F.col("tp")).alias("fp"), (F.col("truth") - F.col("tp")).alias("fn"))


def confidence_threshold_sweep(files: DataFrame, stills: DataFrame, floors: list[float] = SCORE_FLOORS) -> DataFrame:
    """Precision, recall and F1 per split at each score floor, from one pass over predictions.

    Raising the floor removes low-scoring predictions only, and a truth box's
    true positive is its best-scoring candidate, so the true positives at a
    floor are exactly the IoU-0.5 true positives scoring at or above it.
    """
    truth = truth_boxes(files)
    best = best_truth(prediction_boxes(stills, files), truth)
    marked = true_positives(best, [0.5]).withColumnRenamed("tp0", "tp")
    conf = F.col("confidence")
    aggs = []
    for k, t in enumerate(floors):
        aggs += [F.count(F.when(conf >= t, F.lit(1))).alias(f"p{k}"),
                 F.count(F.when((conf >= t) & (F.col("tp") == 1), F.lit(1))).alias(f"t{k}")]
    per_split = marked.groupBy("split").agg(*aggs)
    splits = label_images(files).select("split").distinct()
    zero = F.lit(0).cast("bigint")
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("t"),
                                         F.coalesce(F.col(f"p{k}"), zero).alias("predictions"),
                                         F.coalesce(F.col(f"t{k}"), zero).alias("tp"))
                               for k, t in enumerate(floors)]))
    swept = splits.join(per_split, "split", "left").select("split", rows.alias("r")).select("split", "r.*")
    tc = truth.groupBy("split").agg(F.count(F.lit(1)).alias("truth"))
    full = swept.join(tc, "split", "left").fillna(0, ["truth"])
    p = F.when(F.col("predictions") > 0, F.col("tp") / F.col("predictions"))
    r = F.when(F.col("truth") > 0, F.col("tp") / F.col("truth"))
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r))
    return full.select("split", "t", "predictions", "tp", p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def confusion_matrix(files: DataFrame, stills: DataFrame, min_conf: float = CONFUSION_MIN_CONF,
                     min_iou: float = 0.5) -> DataFrame:
    """Truth class against predicted class after class-agnostic greedy matching per image.

    Pairs are taken by IoU descending (ties by truth line, then prediction
    index), each box at most once; the greedy pass runs inside the image's
    row with ``aggregate``.
    """
    truth = truth_boxes(files)
    preds = prediction_boxes(stills, files).where(F.col("confidence") >= min_conf)
    t, p = truth.alias("t"), preds.alias("p")
    iou = geometry.iou(tuple(F.col(f"t.{c}") for c in _BOX), tuple(F.col(f"p.{c}") for c in _BOX))
    pairs = (t.join(p, ["split", "image"])
             .select("split", "image", iou.alias("iou"), F.col("t.line_no").alias("line_no"),
                     F.col("p.idx").alias("idx"), F.col("t.class_id").alias("truth_class"),
                     F.col("p.class_id").alias("pred_class"))
             .where(F.col("iou") >= min_iou))
    pair_t = "struct<iou:double,line_no:int,idx:int,truth_class:int,pred_class:int>"
    per_image = pairs.groupBy("split", "image").agg(F.collect_list(
        F.struct("iou", "line_no", "idx", "truth_class", "pred_class")).alias("pairs"))

    def cmp(a, b):
        return (F.when(a["iou"] > b["iou"], -1).when(a["iou"] < b["iou"], 1)
                .when(a["line_no"] < b["line_no"], -1).when(a["line_no"] > b["line_no"], 1)
                .when(a["idx"] < b["idx"], -1).when(a["idx"] > b["idx"], 1).otherwise(0))

    init = F.struct(F.array().cast("array<int>").alias("t"), F.array().cast("array<int>").alias("p"),
                    F.array().cast(f"array<{pair_t}>").alias("m"))

    def step(acc, x):
        taken = F.array_contains(acc["t"], x["line_no"]) | F.array_contains(acc["p"], x["idx"])
        grown = F.struct(F.concat(acc["t"], F.array(x["line_no"])).alias("t"),
                         F.concat(acc["p"], F.array(x["idx"])).alias("p"),
                         F.concat(acc["m"], F.array(x)).alias("m"))
        return F.when(taken, acc).otherwise(grown)

    matched = (per_image.select("split", "image", F.aggregate(F.array_sort("pairs", cmp), init, step)["m"].alias("m"))
               .select("split", "image", F.explode("m").alias("x")).select("split", "image", "x.*"))
    hits = matched.select("split", "truth_class", "pred_class")
    misses = (truth.join(matched.select("split", "image", "line_no"), ["split", "image", "line_no"], "left_anti")
              .select("split", F.col("class_id").alias("truth_class"), F.lit(None).cast("int").alias("pred_class")))
    alarms = (preds.join(matched.select("split", "image", "idx"), ["split", "image", "idx"], "left_anti")
              .select("split", F.lit(None).cast("int").alias("truth_class"), F.col("class_id").alias("pred_class")))
    return (hits.unionByName(misses).unionByName(alarms)
            .groupBy("split", "truth_class", "pred_class").agg(F.count(F.lit(1)).alias("count")))
