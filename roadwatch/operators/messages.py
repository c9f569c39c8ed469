"""Topic messages as frames: identity, camera, capture time and validity.

Topics are read at least once, so the same message (same topic, partition
and offset) may be read twice; such copies are identical and kept once.
Payloads cross no shuffle for that: without images a frame is a few small
columns, and with images the few copies are listed first and left out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import frames as ppm
from roadwatch.functions import wire
from roadwatch.schemas import POSITION
from roadwatch.sources import sinks

FRAME_ID_SHIFT = 1 << 40


def distinct_positions(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per message position; copies of a message are identical."""
    return df.dropDuplicates(keys or POSITION)


def same_position(left: str, right: str):
    """Join condition: the same message position in both aliases, nulls included."""
    a, b, c = (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in POSITION)
    return a & b & c


def without_copies(messages: DataFrame) -> DataFrame:
    """One row per message position, all columns kept and no payload shuffled.

    Spark tells where in its Parquet file a row stands.  Positions read more than
    once are listed with the first such place (a small table, written so that its
    size is known), and rows at other places are left out.  Messages that do not
    come straight from Parquet files are de-duplicated by a shuffle.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = messages.select("*", place.alias("_place"))
    except AnalysisException:
        return distinct_positions(messages)
    repeated = (placed.groupBy(*POSITION).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    return (placed.alias("m").join(sinks.measured(repeated, "message_copies").alias("r"), same_position("m", "r"), "left")
            .where("_first is null or _place = _first").select("m.*").drop("_place"))


def message_frames(messages: DataFrame, image: bool = False) -> DataFrame:
    """Distinct messages as frame rows.

    Columns: topic, partition, offset, key, camera, ts, is_valid, width,
    height, nbytes and, when ``image`` is set, the payload as ``image``.
    """
    value = F.col("value")
    cols = [
        "topic", "partition", "offset", "key",
        wire.key_text(F.col("key")).alias("camera"),
        F.col("timestamp").alias("ts"),
        ppm.frame_decodes(value).alias("is_valid"),
        ppm.frame_width(value).alias("width"),
        ppm.frame_height(value).alias("height"),
        F.length(value).cast("bigint").alias("nbytes"),
    ]
    if image:
        return without_copies(messages).select(*cols, value.alias("image"))
    return distinct_positions(messages.select(*cols))


def frame_id(partition: str = "partition", offset: str = "offset"):
    """Numeric frame identity: ``partition * 2^40 + offset``."""
    return F.col(partition).cast("bigint") * F.lit(FRAME_ID_SHIFT) + F.col(offset)


def ingest_frames(messages: DataFrame) -> DataFrame:
    """The clean frame table: identity, camera, capture time, size, validity, image."""
    return (message_frames(messages, image=True)
            .select(frame_id().alias("frame_id"), "partition", "offset", "camera",
                    F.col("offset").alias("seq"), "ts", "width", "height", "is_valid", "image"))


def validate_frames(messages: DataFrame) -> DataFrame:
    """Validity of each distinct message and, for bad ones, the first problem found."""
    value = F.col("value")
    rows = messages.select("topic", "partition", "offset",
                           ppm.frame_decodes(value).alias("is_valid"),
                           ppm.frame_problem(value).alias("reason"))
    return distinct_positions(rows).select("partition", "offset", "is_valid", "reason")


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not decode, with the reason and all that a repair needs."""
    value = F.col("value")
    bad = messages.where(~ppm.frame_decodes(value))
    return distinct_positions(bad).select("topic", "partition", "offset", "key", "value", "timestamp",
                                          ppm.frame_problem(value).alias("reason"))


def frame_size_profile(messages: DataFrame) -> DataFrame:
    """Per camera and frame size: frames and payload bytes of decodable frames."""
    return (message_frames(messages).where("is_valid")
            .groupBy("camera", "width", "height")
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("nbytes").alias("bytes")))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Producer retries: one row per (key, payload) sent at two or more positions."""
    # SHA-256, xxhash64 and the length stand for the bytes, so the shuffles
    # carry no payloads; two different payloads agreeing on all three is not a
    # practical concern.
    value = F.col("value")
    keyed = distinct_positions(messages.where(F.length(value) > 0).select(
        *POSITION, "key", F.sha2(value, 256).alias("digest"), F.length(value).alias("n"),
        F.xxhash64(value).alias("h")))
    groups = (keyed.groupBy(F.col("key"), "digest", "n", "h")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("partition", "offset")).alias("first"),
                   F.sort_array(F.collect_list("offset")).alias("offsets"))
              .where("copies >= 2"))
    return groups.select(wire.key_text(F.col("key")).alias("camera"),
                         F.col("first.partition").alias("partition"),
                         F.col("first.offset").alias("first_offset"),
                         "offsets", "copies")


def evidence_records(messages: DataFrame) -> DataFrame:
    """Evidence documents for decodable frames: id, base64 image and JSON document."""
    frames = message_frames(messages, image=True).where("is_valid")
    fid = wire.position_id(F.col("topic"), F.col("partition"), F.col("offset"))
    b64 = wire.base64_text(F.col("image"))
    return (frames.select("partition", "offset", fid.alias("frame_id"), b64.alias("frame"))
            .withColumn("doc", F.to_json(F.struct("frame_id", "frame"))))


def publish_frames(messages: DataFrame) -> DataFrame:
    """Decodable frames as outgoing messages: key bytes as read, payload unchanged."""
    frames = message_frames(messages, image=True).where("is_valid")
    return frames.select("partition", "offset", "key", F.col("image").alias("value"), "ts")


def approx_distinct_payloads(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per camera and UTC day: messages (exact) and distinct payloads (HyperLogLog++)."""
    from roadwatch.functions import calendar
    rows = distinct_positions(messages.where(F.col("value").isNotNull())
                              .select("topic", "partition", "offset", "key", "timestamp",
                                      F.xxhash64("value").alias("h"), F.sha2("value", 256).alias("d")))
    return (rows.groupBy(wire.key_text(F.col("key")).alias("camera"), calendar.utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("d", rsd).alias("distinct_payloads")))
