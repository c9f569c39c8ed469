"""Stored camera videos: their frames, the producer job, and frames behind damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import pixels
from roadwatch.sources import sinks
from roadwatch.sources import topics as topic_io
from roadwatch.sources.tables import read_table, read_topic_table
from roadwatch.sources.topics import Topic


def extract_frames(spark: SparkSession, root: str, stride: int = 1) -> DataFrame:
    """Every ``stride``-th frame of every stored video, up to its first failed read.

    Videos that lie in files are read by ``operators.pixels.read_videos`` instead.
    """
    return pixels.extract_frames(_dealt(read_table(spark, root, "video_files")), stride=stride)


def _dealt(videos: DataFrame) -> DataFrame:
    """Pixel work is bound by cores, so a table in few files is dealt to all of them."""
    cores = videos.sparkSession.sparkContext.defaultParallelism
    return videos if videos.rdd.getNumPartitions() >= cores else videos.repartition(cores, "path")


ORDER = ["key", "started_at", "path", "frame_no"]


def publish_video_frames(spark: SparkSession, root: str, size=(640, 640), quality: int = 90, encoder=None,
                         sink: Topic | None = None) -> DataFrame:
    """Publishes every video frame, stretched and encoded, in capture order per camera.

    ``encoder`` is any object with ``encode(image, quality)``, such as a JPEG codec.
    ``sink`` names the topic; without it the messages go to a folder, once per input.
    Returns the messages with the video and number of their frame.
    """
    videos = read_table(spark, root, "video_files")
    started = videos.select("path", "started_at", F.col("camera").cast("binary").alias("key"))
    # Ranges of the order become files of the folder, so a busy camera spans many tasks.
    # Spark reads its input twice to find them, so frames are stretched and encoded after that.
    frames = (pixels.extract_frames(_dealt(videos)).join(started, "path").select(*ORDER, "image")
              .repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))
    messages = pixels.normalize_frames(frames, size=size, quality=quality, encoder=encoder).where(
        F.col("normalized").isNotNull()).select(*ORDER, F.col("normalized").alias("value"))
    out = f"{sinks.job_output(spark, 'publish_video_frames', videos)}-{size[0]}x{size[1]}-{quality}"
    if encoder:
        out += f"-{type(encoder).__name__}"
    stored = sinks.write_and_read(messages, out)
    if sink:
        publish_in_order(stored, sink)
    return stored


def publish_in_order(messages: DataFrame, sink: Topic) -> None:
    """Appends messages to a topic; each key is written by one task, so its order holds."""
    topic_io.write_topic(messages.repartition("key").sortWithinPartitions(*ORDER), sink.fmt, sink.options)


def recover_damaged_videos(spark: SparkSession, root: str) -> DataFrame:
    """Frames behind damaged stretches of stored videos.

    Those that the frame topic lacks are published, each once, under their
    camera's name, to the folder ``topic`` beside the job's output.
    """
    videos, messages = read_table(spark, root, "video_files"), read_topic_table(spark, root, "frame_messages")
    out = sinks.job_output(spark, "recover_damaged_videos", videos, messages)
    found = sinks.write_and_read(pixels.recovered_frames(_dealt(videos), messages), f"{out}/frames")
    content = ["camera", F.sha2("value", 256).alias("digest"), F.length("value").alias("size")]
    first = (found.where(~F.col("in_topic")).select("path", "start", *content).groupBy("camera", "digest", "size")
             .agg(F.min(F.struct("path", "start")).alias("first")).select("first.*"))
    sinks.write_once(found.join(first, ["path", "start"]).select(F.col("camera").cast("binary").alias("key"), "value"),
                     f"{out}/topic")
    return found
