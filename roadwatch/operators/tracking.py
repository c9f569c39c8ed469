"""Objects followed through the frames of a camera, so that each counts once.

Every frame is compared with the camera's frame just before it, and boxes that
overlap enough are the same object.  A camera is cut into blocks of one hour,
so that a busy camera spans many tasks.  Within a block, objects are followed
frame by frame; an object that crosses into the next block continues a piece of
the block before, and such chains of pieces are joined by pointer doubling.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions import geometry, wire
from roadwatch.operators.detections import dets_column
from roadwatch.operators.scored import scored_frames, with_stream_flags
from roadwatch.schemas import POSITION
from roadwatch.sources import sinks

MIN_IOU = 0.3
BLOCK_US = 3_600_000_000
ORDER = ["ts", "partition", "offset"]

BOX = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                    T.StructField("offset", T.LongType()), T.StructField("det_idx", T.IntegerType())])


def names_camera(camera: Column) -> Column:
    return camera.isNotNull() & (camera != wire.LEGACY_KEY.decode())


def detected_frames(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Valid scored frames with their detections nested as ``dets``; no detection array is null."""
    return (with_stream_flags(scored_frames(messages, detections))
            .where("is_valid and confidence is not null and xyxy is not null")
            .select(*POSITION, "camera", "ts", dets_column().alias("dets")))


def same_objects(earlier: Column, later: Column, min_iou: float = MIN_IOU) -> Column:
    """Pairs (a, b) of array positions in two frames that show the same object.

    Boxes of equal class are paired by falling overlap, each at most once;
    ties go to the smaller position in the earlier frame, then in the later.
    """
    corners = lambda d: (d["x1"], d["y1"], d["x2"], d["y2"])
    pairs = F.flatten(F.transform(earlier, lambda a: F.transform(
        F.filter(later, lambda b: b["class_id"] == a["class_id"]),
        lambda b: F.struct((-geometry.iou(corners(a), corners(b))).alias("rank"),
                           a["det_idx"].alias("a"), b["det_idx"].alias("b")))))
    ranked = F.array_sort(F.filter(pairs, lambda p: p["rank"] <= -min_iou))
    return F.aggregate(ranked, F.filter(ranked, lambda p: F.lit(False)), lambda taken, p: F.when(
        F.exists(taken, lambda t: (t["a"] == p["a"]) | (t["b"] == p["b"])), taken).otherwise(F.array_append(taken, p)))


def follow(frames: DataFrame, min_iou: float = MIN_IOU) -> DataFrame:
    """Adds ``tracks``, parallel to ``dets``: per box the ``piece`` of an object it
    belongs to, named by the piece's first box, and for a first box that goes on
    from the block before, that block's box as ``earlier``.

    Frames whose key names no camera are compared with none.
    """
    part = ["camera", "block"]
    rows = frames.withColumn("block", F.floor(F.unix_micros("ts") / BLOCK_US)).withColumn(
        "frame", F.struct(*POSITION, "dets"))
    last = rows.where(names_camera(F.col("camera"))).groupBy(*part).agg(F.max_by("frame", F.struct(*ORDER)).alias("last"))
    before = last.select(*part, F.lag("last").over(Window.partitionBy("camera").orderBy("block")).alias("_before"))
    rows = (rows.withColumn("_lag", F.lag("frame").over(Window.partitionBy(*part).orderBy(*ORDER)))
            .join(before, part, "left").withColumn("_previous", F.coalesce("_lag", "_before")))
    pairs = F.when(names_camera(F.col("camera")), same_objects(F.col("_previous.dets"), F.col("dets"), min_iou))
    rows = rows.select(*frames.columns, "block", F.struct(*[f"_previous.{c}" for c in POSITION]).alias("_previous"),
                       pairs.alias("_pairs"))
    track = T.StructType([T.StructField("piece", BOX), T.StructField("earlier", BOX)])
    schema = T.StructType([*frames.schema.fields, T.StructField("tracks", T.ArrayType(track))])
    kept = frames.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, pieces = None, {}
        for batch in batches:
            column = lambda name: batch.column(name).to_pylist()
            tracks = []
            for *block, topic, partition, offset, size, previous, pairs in zip(*map(column, [
                    "camera", "block", *POSITION, "_size", "_previous", "_pairs"])):
                if block != here:
                    here, pieces = block, {}
                links = {p["b"]: p["a"] for p in pairs or ()}
                boxes = [dict(zip(BOX.names, (topic, partition, offset, k))) for k in range(1, size + 1)]
                found = {k: pieces.get(links.get(k), box) for k, box in enumerate(boxes, 1)}
                tracks.append([{"piece": found[k], "earlier": {**previous, "det_idx": links[k]}
                                if k in links and found[k] is box else None} for k, box in enumerate(boxes, 1)])
                pieces = found
            box = pa.struct([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("det_idx", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(tracks, pa.list_(pa.struct([("piece", box), ("earlier", box)])))],
                names=[*kept, "tracks"])

    return (rows.withColumn("_size", F.greatest(F.size("dets"), F.lit(0))).repartition(*part)
            .sortWithinPartitions(*part, *ORDER).mapInArrow(run, schema))


def boxes(followed: DataFrame, *columns: str) -> DataFrame:
    """One row per box of the frames from ``follow``: position, ``det``, ``piece`` and ``earlier``."""
    return (followed.select(*POSITION, "camera", "ts", *columns, F.explode(F.arrays_zip("dets", "tracks")).alias("_b"))
            .select(*POSITION, "camera", "ts", *columns, F.col("_b.dets").alias("det"), "_b.tracks.piece", "_b.tracks.earlier"))


def join_pieces(rows: DataFrame, *measures: tuple[Column, Column]) -> DataFrame:
    """One row per object from the rows of ``boxes``: its first box as ``object``,
    camera, class, number of ``boxes``, first and last time, and further measures.

    A measure is a pair of aggregates: over the boxes of a piece, and of these
    results (under the same name) over the pieces of an object.
    """
    here = F.struct(*POSITION, F.col("det.det_idx").alias("det_idx"))
    pieces = sinks.measured(rows.groupBy("piece").agg(
        F.first("camera").alias("camera"), F.first("det.class_id").alias("class_id"),
        F.count(F.lit(1)).alias("boxes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("earlier").alias("earlier"), F.max_by(here, F.struct(*ORDER)).alias("last"),
        *(m for m, _ in measures)), "object_pieces")
    origins = first_pieces(pieces)
    return (pieces.join(origins, "piece", "left").groupBy(F.coalesce("origin", "piece").alias("object")).agg(
        F.first("camera").alias("camera"), F.first("class_id").alias("class_id"), F.sum("boxes").alias("boxes"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *(m for _, m in measures)))


def first_pieces(pieces: DataFrame) -> DataFrame:
    """``origin``, the first piece of the object, for every piece that continues another.

    Each round makes a piece point twice as far back, so an object seen for
    a thousand hours takes ten rounds over the few pieces that cross blocks.
    """
    ends = pieces.select(F.col("last").alias("earlier"), F.col("piece").alias("origin"))
    links = sinks.measured(pieces.where("earlier is not null").select("piece", "earlier").join(ends, "earlier")
                           .select("piece", "origin"), "object_links")
    while True:
        further = links.select(F.col("piece").alias("origin"), F.col("origin").alias("_further"))
        links = sinks.measured(links.join(further, "origin", "left").select(
            "piece", F.coalesce("_further", "origin").alias("origin"), F.col("_further").isNotNull().alias("_moved")),
            "object_links")
        if links.where("_moved").isEmpty():
            return links.select("piece", "origin")
        links = links.drop("_moved")


def track_objects(messages: DataFrame, detections: DataFrame, min_iou: float = MIN_IOU) -> DataFrame:
    """One row per object: where its first box is, and how often and how long it was seen."""
    objects = join_pieces(boxes(follow(detected_frames(messages, detections), min_iou)))
    return objects.select("object.partition", "object.offset", "object.det_idx", "camera", "class_id",
                          "boxes", "first_ts", "last_ts")
