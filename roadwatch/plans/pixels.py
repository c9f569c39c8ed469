"""Jobs over frame pixels: stretch, detect and draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import pixels, rules
from roadwatch.operators.detections import class_list, distinct_detections
from roadwatch.operators.messages import message_frames
from roadwatch.schemas import POSITION
from roadwatch.sources.tables import read_detections, read_table, read_topic_table


def _valid_frames(spark, root):
    """Decodable frames in the file scan's own splits, or dealt to all cores if those are fewer."""
    fm = read_topic_table(spark, root, "frame_messages")
    frames = message_frames(fm, image=True).where("is_valid")
    cores = spark.sparkContext.defaultParallelism
    return frames if fm.rdd.getNumPartitions() >= cores else frames.repartition(cores, *POSITION)


def normalize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Decodable frames stretched to 640 x 640 and re-encoded (PNG, quality 90)."""
    out = pixels.normalize_frames(_valid_frames(spark, root))
    return out.select("partition", "offset", "camera", F.lit(640).alias("width"), F.lit(640).alias("height"),
                      F.col("normalized").alias("image"))


def detect_objects(spark: SparkSession, root: str, model_factory=None) -> DataFrame:
    """Detections of every decodable frame, in the detection table's layout.

    ``model_factory`` makes the detector on each worker.  Without it they are those
    of the table ``frame_detections``, null for frames that are not scored yet.
    """
    if model_factory:
        out = pixels.detect_objects(_valid_frames(spark, root), model_factory=model_factory)
        return out.select("topic", "partition", "offset", "det.class_id", "det.confidence", "det.xyxy")
    frames = message_frames(read_topic_table(spark, root, "frame_messages")).where("is_valid").select(*POSITION)
    scored = distinct_detections(read_detections(spark, root))
    return frames.join(scored, POSITION, "left").select(*POSITION, "class_id", "confidence", "xyxy")


def annotate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Scored frames with every detection drawn on, flag from the literal rule."""
    # The join's own shuffle, with its width kept: drawing is bound by cores, not by bytes.
    frames = _valid_frames(spark, root).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *POSITION)
    dets = distinct_detections(read_detections(spark, root))
    scored = frames.join(dets, POSITION).where(F.col("class_id").isNotNull())
    out = pixels.annotate_frames(scored, names=class_list(read_table(spark, root, "class_names")))
    return out.select("partition", "offset", "camera", rules.is_violation(F.col("class_id")).alias("is_violation"),
                      F.col("annotated").alias("image"))
