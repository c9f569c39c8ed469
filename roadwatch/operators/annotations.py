"""Object label files: parsing, quarantine and dataset checks.

One label file per image, one object per line: ``class cx cy w h`` for a
box (normalised to 0..1) or ``class x1 y1 ... xk yk`` for a polygon.  Files
are parsed in the row with array functions; only the exploded lines are
shuffled, never whole folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token grammar of a label line: an integer class id, then decimal numbers
# with an optional exponent.
INT_TOKEN = r"^[+-]?[0-9]+\z"
NUMBER_TOKEN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Side of the square images the labels refer to, in pixels.
IMAGE_SIZE = 640


def split_of(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def image_of(path: Column) -> Column:
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.txt$", "")


def clean_line(raw: Column) -> Column:
    """A physical line without one trailing CR and without surrounding spaces."""
    return F.trim(F.regexp_replace(raw, r"\r\z", ""))


def label_images(files: DataFrame) -> DataFrame:
    """Every label file as an image, including files with no objects."""
    return files.select(split_of(F.col("path")).alias("split"), image_of(F.col("path")).alias("image"), "path")


def label_lines(files: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Every non-blank line with its parse: kind and coordinates, or the reason it is rejected."""
    lines = (files.select("path", F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "raw"))
             .select(split_of(F.col("path")).alias("split"), image_of(F.col("path")).alias("image"), "path",
                     (F.col("pos") + 1).cast("int").alias("line_no"), clean_line(F.col("raw")).alias("line"))
             .where(F.col("line") != ""))
    tokens = F.split(F.col("line"), " ")
    n = F.size(tokens)
    # Token by token: a pattern over the whole line would need a stack frame per
    # token, and polygons can have tens of thousands.
    numbers_ok = F.element_at(tokens, 1).rlike(INT_TOKEN) & F.forall(
        F.slice(tokens, 2, n), lambda t: t.rlike(NUMBER_TOKEN))
    shape_ok = (n == 5) | ((n >= 7) & (n % 2 == 1))
    reason = F.when(~numbers_ok, F.lit("number")).when(~shape_ok, F.lit("tokens"))
    coords = F.transform(F.slice(tokens, 2, n - 1), lambda t: t.cast("double"))
    parsed = lines.select("*", reason.alias("reason"),
                          F.when(reason.isNull(), F.element_at(tokens, 1).try_cast("int")).alias("class_id"),
                          F.when(reason.isNull(), F.when(n == 5, F.lit("box")).otherwise(F.lit("polygon"))).alias("kind"),
                          F.when(reason.isNull(), coords).alias("coords"))
    c = F.col("coords")
    xs = F.filter(c, lambda v, i: i % 2 == 0)
    ys = F.filter(c, lambda v, i: i % 2 == 1)
    box = F.col("kind") == "box"
    cx, cy, w, h = (F.element_at(c, k) for k in (1, 2, 3, 4))
    corner = {
        "x1": F.when(box, cx - w / 2).otherwise(F.array_min(xs)),
        "y1": F.when(box, cy - h / 2).otherwise(F.array_min(ys)),
        "x2": F.when(box, cx + w / 2).otherwise(F.array_max(xs)),
        "y2": F.when(box, cy + h / 2).otherwise(F.array_max(ys)),
    }
    return parsed.select("*", *[(v * size).alias(k) for k, v in corner.items()])


def load_annotations(files: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Accepted objects with pixel corners; unknown class ids are kept, nothing is clipped."""
    return (label_lines(files, size).where(F.col("reason").isNull())
            .select("split", "image", "line_no", "class_id", "kind", "coords", "x1", "y1", "x2", "y2"))


def annotation_quarantine(files: DataFrame) -> DataFrame:
    """Rejected lines with the reason (``number`` or ``tokens``) and the file path."""
    return (label_lines(files).where(F.col("reason").isNotNull())
            .select("split", "image", "line_no", "line", "reason", "path"))


def objects_per_image(files: DataFrame) -> DataFrame:
    per_file = load_annotations(files).groupBy("split", "image").agg(F.count(F.lit(1)).alias("n"))
    images = label_images(files).join(per_file, ["split", "image"], "left").fillna(0, ["n"])
    return images.groupBy("split").agg(
        F.count(F.lit(1)).alias("images"), F.count(F.when(F.col("n") == 0, F.lit(1))).alias("empty_images"),
        F.sum("n").alias("objects"), F.min("n").alias("min_objects"), F.max("n").alias("max_objects"),
        F.avg("n").alias("mean_objects"))


def class_summary(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Objects and images per (split, class), per split and overall, with class names.

    Objects are first counted per (split, class, image); the three levels
    then aggregate that small table, so distinct images need no distinct
    aggregation over the raw lines.
    """
    per = (load_annotations(files).groupBy("split", "class_id", "image")
           .agg(F.count(F.lit(1)).alias("n")))
    per_image = per.groupBy("split", "image").agg(F.sum("n").alias("n"))
    lvl0 = per.groupBy("split", "class_id").agg(F.sum("n").alias("objects"), F.count(F.lit(1)).alias("images"))
    lvl1 = per_image.groupBy("split").agg(F.sum("n").alias("objects"), F.count(F.lit(1)).alias("images"))
    lvl2 = per_image.agg(F.sum("n").alias("objects"), F.count(F.lit(1)).alias("images"))
    names = F.broadcast(classes.select("class_id", "class_name"))
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    return (lvl0.join(names, "class_id", "left")
            .select(F.lit(0).alias("level"), "split", "class_id", "class_name", "objects", "images")
            .unionByName(lvl1.select(F.lit(1).alias("level"), "split", null_int.alias("class_id"),
                                     null_str.alias("class_name"), "objects", "images"))
            .unionByName(lvl2.where(F.col("objects").isNotNull()).select(
                F.lit(2).alias("level"), null_str.alias("split"), null_int.alias("class_id"),
                null_str.alias("class_name"), "objects", "images")))


def out_of_range_labels(files: DataFrame, classes: DataFrame) -> DataFrame:
    known = F.broadcast(classes.select("class_id", F.lit(True).alias("_known")))
    a = load_annotations(files).join(known, "class_id", "left")
    bad_class = F.col("_known").isNull()
    bad_range = F.exists("coords", lambda x: (x < 0) | (x > 1))
    issue = (F.when(bad_class & bad_range, F.lit("both")).when(bad_class, F.lit("class"))
             .when(bad_range, F.lit("range")))
    return (a.select("split", "image", "line_no", "class_id", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def normal_form(content: Column) -> Column:
    """A file's lines cleaned, blank ones removed, joined by LF: equal objects, equal text."""
    lines = F.transform(F.split(content, "\n"), clean_line)
    return F.array_join(F.filter(lines, lambda l: l != ""), "\n")


def _normal_forms(files: DataFrame) -> DataFrame:
    return (files.select("path", split_of(F.col("path")).alias("split"), normal_form(F.col("content")).alias("nf"))
            .where(F.col("nf") != ""))


def duplicate_label_files(files: DataFrame) -> DataFrame:
    nf = _normal_forms(files)
    g = nf.groupBy("nf").agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"),
                             F.sort_array(F.collect_list("path")).alias("paths"),
                             F.sort_array(F.collect_set("split")).alias("splits"))
    return (g.where("files >= 2")
            .select("first_path", "paths", "splits", (F.size("splits") > 1).alias("cross_split")))


def split_leakage(files: DataFrame) -> DataFrame:
    nf = _normal_forms(files)
    # At most one row per (form, split): the join fans out by the number of splits only.
    present = nf.select("nf", F.col("split").alias("other")).distinct()
    pairs = nf.join(present, "nf").where(F.col("split") != F.col("other"))
    return (pairs.select("path", "split", "other").distinct()
            .groupBy("split", "other").agg(F.count(F.lit(1)).alias("leaked")))
