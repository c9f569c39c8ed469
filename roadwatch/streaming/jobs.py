"""Streaming jobs over the frame and result topics.

Frames and their detections are two streams joined by message position into
one narrow *flagged* table without payloads (Spark's exactly-once file sink),
so a frame counts whenever its detections arrive.  Windows and sampling follow
that table.  Jobs that hand payloads on first *land* the frame topic, each
message once.

Every job function ``(spark, root)`` runs its stream until the input is
drained (``availableNow``), then returns the sink read back.  Output and
checkpoint live under the session's checkpoint root, keyed by the job and
its source, so running a job again resumes from its checkpoint: it
handles what has arrived since, and adds nothing otherwise.  The topics are
folders under ``root`` unless ``source`` and ``sink`` name others, such as Kafka's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions import frames as ppm
from roadwatch.functions import wire
from roadwatch.operators import evidence, rules, sequence
from roadwatch.operators.detections import class_list, distinct_detections
from roadwatch.schemas import DETECTIONS_SCHEMA, POSITION, TOPIC_SCHEMA
from roadwatch.sources import sinks
from roadwatch.sources import topics as topic_io
from roadwatch.sources.tables import read_detections, read_table, table_path
from roadwatch.sources.topics import Topic
from roadwatch.streaming.evidence_store import read_documents, store_documents
from roadwatch.streaming.state import first_copies, match_detections

# Frames may arrive up to this long after later-captured ones.
ALLOWED_LATENESS = "1 day"


def run_to_end(writer, checkpoint: str, path: str | None = None) -> None:
    """Start a stream writer, process everything available, then stop; errors raise."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def dedupe_messages(stream: DataFrame) -> DataFrame:
    """Each message position once, however late it arrives and however often it is read."""
    return first_copies(stream.select("topic", "partition", "offset", "key", "value", "timestamp"))


def land_frame_topic(spark: SparkSession, source: str | Topic, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> str:
    """De-duplicate the frame topic ``source`` (a folder or a Topic) into a landed topic; returns its folder.

    Jobs land into their own folder, so streams started side by side never
    share a checkpoint; without ``out`` the folder is keyed by the input.
    """
    if out is None:
        out = sinks.stream_output(spark, "landed_frame_topic", str(source))
    stream = _follow(spark, source, max_files_per_trigger)
    landed = f"{out}/landed"
    run_to_end(dedupe_messages(stream).writeStream.format("parquet").outputMode("append"),
               f"{out}/checkpoint/landed", landed)
    return landed


def _follow(spark: SparkSession, source: str | Topic, max_files_per_trigger: int | None) -> DataFrame:
    topic = source if isinstance(source, Topic) else Topic("parquet", {"path": source})
    opts = dict(topic.options)
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return topic_io.read_topic(spark, topic.fmt, opts, stream=True)


def follow_landed(spark: SparkSession, landed: str) -> DataFrame:
    schema = T.StructType([f for f in TOPIC_SCHEMA.fields if f.name != "timestampType"])
    return spark.readStream.schema(schema).parquet(landed)


FLAGGED_SCHEMA = ("topic string, partition int, offset bigint, camera string, ts timestamp, is_valid boolean, "
                  "gate boolean, violations array<int>, is_violation boolean")


def flag_stream(messages: DataFrame, detections: DataFrame, rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """Each scored frame once, flagged; invalid frames never flag.

    Both inputs are streams.  A frame waits, without its payload, until its
    detections arrive, and the other way round.
    """
    frames = messages.select(*POSITION, wire.key_text(F.col("key")).alias("camera"), F.col("timestamp").alias("ts"),
                             ppm.frame_decodes(F.col("value")).alias("decodes"))
    scored = match_detections(frames, detections.select(*POSITION, "class_id"))
    valid = F.col("decodes") & F.col("class_id").isNotNull()
    classes = F.when(valid, F.col("class_id"))
    found = rules.violations(classes, rule)
    return scored.select(*POSITION, "camera", "ts", valid.alias("is_valid"), rules.gate(classes, rule).alias("gate"),
                         found.alias("violations"), (F.size(found) > 0).alias("is_violation"))


def flag_topic(spark: SparkSession, root: str, messages: DataFrame, out: str) -> str:
    """Bring the flagged table under ``out`` up to date; returns its folder.

    New detections arrive as new files of the table ``frame_detections``.
    """
    detections = topic_io.follow_files(spark, table_path(root, "frame_detections"), DETECTIONS_SCHEMA)
    flagged = f"{out}/flagged"
    run_to_end(flag_stream(messages, detections).writeStream.format("parquet").outputMode("append"),
               f"{out}/checkpoint/flagged", flagged)
    return flagged


def in_offsets_of(batch: DataFrame, messages: DataFrame) -> DataFrame:
    """The messages within the batch's offset range in each topic partition.

    The ranges (one row per topic partition in the batch) become a pushed-down
    filter, so a batch reads the row groups of its own offsets, not the table.
    """
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    cond = F.lit(False)
    for r in ranges:
        cond = cond | ((F.col("topic") == r.topic) & (F.col("partition") == r.partition)
                       & F.col("offset").between(r.lo, r.hi))
    return messages.where(cond)


WINDOW_SCHEMA = "camera string, window_start timestamp, scored bigint, flagged bigint, batch_id int"
MESSAGE_SCHEMA = "key binary, value binary"


def _batches(spark: SparkSession, root: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """Committed per-batch outputs under ``root`` (empty before the first batch)."""
    out = sinks.read_batches(spark, root)
    if out is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return out.select(*cols) if keep_batch else out.select(*[c for c in cols if c != "batch_id"])


def dedupe_frame_stream(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None, source: Topic | None = None) -> DataFrame:
    """The frame topic as a stream, each message position once (the landed topic)."""
    out = out or sinks.stream_output(spark, "dedupe_frame_stream", str(source or root))
    landed = land_frame_topic(spark, source or table_path(root, "frame_messages"), out, max_files_per_trigger)
    return spark.read.parquet(landed).select("topic", "partition", "offset", "key", "value", "timestamp")


def read_frame_stream(spark: SparkSession, root: str, source: Topic | None = None) -> DataFrame:
    """The frame topic followed from the earliest offset, each message once."""
    out = sinks.stream_output(spark, "read_frame_stream", str(source or root))
    return dedupe_frame_stream(spark, root, out=out, source=source).select(
        "partition", "offset", wire.key_text(F.col("key")).alias("camera"),
        F.col("offset").alias("seq"), F.col("timestamp").alias("ts"), F.col("value").alias("image"))


def flag_frame_stream(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None, source: Topic | None = None) -> DataFrame:
    """The detection job's outcome: every scored frame flagged under the literal rule.

    Messages that do not decode are kept whole in ``quarantine``, scored or not.
    """
    out = out or sinks.stream_output(spark, "flag_frame_stream", str(source or root))
    source = source or table_path(root, "frame_messages")
    flagged = flag_topic(spark, root, _follow(spark, source, max_files_per_trigger), out)
    bad = dedupe_messages(_follow(spark, source, max_files_per_trigger).where(~ppm.frame_decodes(F.col("value"))))
    run_to_end(bad.writeStream.format("parquet").outputMode("append"),
               f"{out}/checkpoint/quarantine", f"{out}/quarantine")
    return spark.read.schema(FLAGGED_SCHEMA).parquet(flagged).drop("topic")


def _write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(batch, f"{path}/batch_id={batch_id}")
    return write


def violation_windows_stream(spark: SparkSession, root: str, minutes: int = 10, out: str | None = None,
                             max_files_per_trigger: int | None = None, source: Topic | None = None) -> DataFrame:
    """Tumbling event-time windows of scored and flagged frames per camera."""
    out = out or sinks.stream_output(spark, "violation_windows_stream", str(source or root))
    messages = _follow(spark, source or table_path(root, "frame_messages"), max_files_per_trigger)
    flagged = spark.readStream.schema(FLAGGED_SCHEMA).parquet(flag_topic(spark, root, messages, out))
    counts = (flagged.withWatermark("ts", ALLOWED_LATENESS)
              .groupBy("camera", F.window("ts", f"{minutes} minutes"))
              .agg(F.count(F.lit(1)).alias("scored"),
                   F.count(F.when(F.col("is_violation"), F.lit(1))).alias("flagged"))
              .select("camera", F.col("window.start").alias("window_start"), "scored", "flagged"))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(_write_updates(f"{out}/updates")),
               f"{out}/checkpoint/windows")
    updates = _batches(spark, f"{out}/updates", WINDOW_SCHEMA, keep_batch=True)
    # The last update of a window is its final count.
    latest = updates.groupBy("camera", "window_start").agg(
        F.max_by(F.struct("scored", "flagged"), "batch_id").alias("c"))
    return latest.select("camera", "window_start", "c.scored", "c.flagged")


SAMPLE_SCHEMA = "camera string, partition int, offset bigint, ordinal bigint"


def count_on(rows: DataFrame, key: str, state: str, batch_id: int) -> DataFrame:
    """``ordinal`` of each row in its group, counted on from the earlier micro-batches.

    Rows need ``partition`` and ``offset``, which order them.  The table ``state``
    keeps one count per group and batch; a repeated batch finds the same counts.
    """
    spark = rows.sparkSession
    if batch_id:
        base = spark.read.parquet(sinks.committed_folder(spark, f"{state}/batch_id={batch_id - 1}"))
    else:
        base = rows.select(key, F.lit(0).cast("bigint").alias("count")).where(F.lit(False))
    numbered = sequence.number_in_order(rows, [key], name="_local").alias("n")
    before = F.coalesce(F.col("b.count"), F.lit(0))
    same = F.col(f"n.{key}").eqNullSafe(F.col(f"b.{key}"))
    counts = (base.unionByName(rows.groupBy(key).agg(F.count(F.lit(1)).alias("count")))
              .groupBy(key).agg(F.sum("count").alias("count")))
    sinks.write_once(counts, f"{state}/batch_id={batch_id}")
    return numbered.join(base.alias("b"), same, "left").select("n.*", (before + F.col("_local")).alias("ordinal")).drop("_local")


def sample_violations_stream(spark: SparkSession, root: str, every: int = evidence.EVERY, out: str | None = None,
                             max_files_per_trigger: int | None = None, source: Topic | None = None) -> DataFrame:
    """Every n-th flagged frame per camera, the count carried across micro-batches."""
    out = out or sinks.stream_output(spark, "sample_violations_stream", str(source or root))
    messages = _follow(spark, source or table_path(root, "frame_messages"), max_files_per_trigger)
    flagged = spark.readStream.schema(FLAGGED_SCHEMA).parquet(flag_topic(spark, root, messages, out))

    def sample(batch: DataFrame, batch_id: int) -> None:
        numbered = count_on(batch, "camera", f"{out}/counts", batch_id)
        sinks.write_once(numbered.where(F.col("ordinal") % every == 0), f"{out}/evidence/batch_id={batch_id}")

    run_to_end(flagged.where("is_violation").select("camera", "partition", "offset").writeStream.foreachBatch(sample),
               f"{out}/checkpoint/sample")
    return _batches(spark, f"{out}/evidence", SAMPLE_SCHEMA)


def write_results(messages: DataFrame, flagged: DataFrame) -> DataFrame:
    """Result messages of scored frames that decode: key unchanged, marker on flagged payloads."""
    return (messages.where(ppm.frame_decodes(F.col("value"))).join(flagged.select(*POSITION, "is_violation"), POSITION)
            .select("partition", "offset", "key",
                    wire.tag(F.col("value"), F.col("is_violation")).alias("value"), "is_violation"))


def _write_topic(sink: Topic):
    def write(batch: DataFrame, batch_id: int) -> None:
        if sink.fmt == "kafka":
            topic_io.write_topic(batch, sink.fmt, sink.options)
        else:
            sinks.write_once(topic_io.as_messages(batch), f"{sink.options['path']}/batch_id={batch_id}", fmt=sink.fmt)
    return write


def write_result_topic(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None, source: Topic | None = None,
                       sink: Topic | None = None) -> DataFrame:
    """Stream every processed frame to the result topic (key and value only).

    ``sink`` names the result topic; without it the messages go to a folder.
    Returns the messages written, with their source position, computed by
    the same transformation over a bounded replay of the input.
    """
    out = out or sinks.stream_output(spark, "write_result_topic", str(source or root))
    landed = land_frame_topic(spark, source or table_path(root, "frame_messages"), out, max_files_per_trigger)
    flagged = flag_topic(spark, root, follow_landed(spark, landed), out)
    messages = spark.read.parquet(landed)
    write = _write_topic(sink or Topic("parquet", {"path": f"{out}/topic"}))

    def result_batch(batch: DataFrame, batch_id: int) -> None:
        write(write_results(in_offsets_of(batch, messages), batch), batch_id)

    run_to_end(spark.readStream.schema(FLAGGED_SCHEMA).parquet(flagged).writeStream.foreachBatch(result_batch),
               f"{out}/checkpoint/results")
    return write_results(messages, spark.read.schema(FLAGGED_SCHEMA).parquet(flagged))


def archive_frames(spark: SparkSession, root: str, out: str | None = None,
                   max_files_per_trigger: int | None = None, source: Topic | None = None) -> DataFrame:
    """Draft consumer: every decodable result frame stored by camera, exactly once."""
    out = out or sinks.stream_output(spark, "archive_frames", str(source or root))
    stream = _follow(spark, source or table_path(root, "result_messages"), max_files_per_trigger)
    docs = evidence.archive_frames(stream).withColumn("camera_folder", sinks.camera_folder())
    run_to_end(docs.writeStream.format("parquet").partitionBy("camera_folder"),
               f"{out}/checkpoint", f"{out}/documents")
    return spark.read.parquet(f"{out}/documents").select(
        "camera", "partition", "offset", "frame_id", "is_violation", "frame")


def _consume(out: str, every: int):
    """foreachBatch body of the evidence consumer; running counts live in a state table."""
    def consume(batch: DataFrame, batch_id: int) -> None:
        flagged = evidence.flagged_messages(batch).persist()
        numbered = count_on(flagged, "key", f"{out}/counts", batch_id)
        store_documents(evidence.documents(batch, numbered, every), f"{out}/documents", batch_id)
        flagged.unpersist()
    return consume


def evidence_consumer_stream(spark: SparkSession, root: str, every: int = evidence.EVERY, out: str | None = None,
                             max_files_per_trigger: int | None = None, source: Topic | None = None) -> DataFrame:
    """Consumer job: follow the result topic, keep every n-th flagged frame per key."""
    out = out or sinks.stream_output(spark, "evidence_consumer", str(source or root))
    stream = _follow(spark, source or table_path(root, "result_messages"), max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(_consume(out, every)), f"{out}/checkpoint")
    docs = read_documents(spark, f"{out}/documents")
    if docs is None:
        return spark.createDataFrame([], "key string, partition int, offset bigint, ordinal bigint, "
                                         "frame_id string, frame string")
    return docs.select("key", "partition", "offset", "ordinal", "frame_id", "frame")


def detect_flag_annotate(frames: DataFrame, model_factory, rule: rules.ViolationRule = rules.LITERAL,
                         names: dict[int, str] | None = None) -> DataFrame:
    """The detection job on a stream of messages: decode, detect, flag, draw, tag.

    ``names`` is the class list of the detector, drawn on the boxes.

    Undecodable frames are dropped; every other frame is written, flagged or not.
    """
    from roadwatch.operators import pixels
    d = pixels.detect_objects(frames, "value", model_factory=model_factory)
    d = d.select("*", "det.class_id", "det.xyxy").where(F.col("class_id").isNotNull())
    flagged = d.withColumn("is_violation", rules.is_violation(F.col("class_id"), rule))
    return _drawn(flagged, names)


def _drawn(flagged: DataFrame, names: dict[int, str] | None) -> DataFrame:
    from roadwatch.operators import pixels
    drawn = pixels.annotate_frames(flagged, "value", names=names)
    return drawn.select("partition", "offset", "key",
                        wire.tag(F.col("annotated"), F.col("is_violation")).alias("value"), "is_violation")


def draw_scored(messages: DataFrame, flagged: DataFrame, detections: DataFrame,
                names: dict[int, str] | None = None) -> DataFrame:
    """Result messages of flagged-table rows whose frames decode, with their detections drawn on."""
    boxes = distinct_detections(detections).select(*POSITION, "class_id", "xyxy")
    return _drawn(messages.where(ppm.frame_decodes(F.col("value")))
                  .join(flagged.select(*POSITION, "is_violation"), POSITION).join(boxes, POSITION), names)


def detect_flag_annotate_stream(spark: SparkSession, root: str, out: str | None = None,
                                max_files_per_trigger: int | None = None, model_factory=None,
                                source: Topic | None = None, sink: Topic | None = None) -> DataFrame:
    """Follow the frame topic, detect, flag, draw and tag; write the result topic.

    ``model_factory`` makes the detector on each worker (see ``operators.detector``).
    Without it the detections are those of the table ``frame_detections``, and a
    frame is written once they have arrived.

    ``sink`` names the result topic; without it the messages go to a folder.
    Returns key and value of the messages: as written to the folder, or for a
    ``sink`` computed again from the landed frames.
    """
    out = out or sinks.stream_output(spark, "detect_flag_annotate_stream", str(source or root))
    landed = land_frame_topic(spark, source or table_path(root, "frame_messages"), out, max_files_per_trigger)
    names = class_list(read_table(spark, root, "class_names"))
    if not model_factory:
        return _draw_scored_stream(spark, root, out, landed, sink, names)
    results = detect_flag_annotate(follow_landed(spark, landed), model_factory, names=names)
    run_to_end(results.writeStream.foreachBatch(_write_topic(sink or Topic("parquet", {"path": f"{out}/topic"}))),
               f"{out}/checkpoint/results")
    if sink:
        return topic_io.as_messages(detect_flag_annotate(spark.read.parquet(landed), model_factory, names=names))
    return _batches(spark, f"{out}/topic", MESSAGE_SCHEMA)


def _draw_scored_stream(spark: SparkSession, root: str, out: str, landed: str, sink: Topic | None,
                        names: dict[int, str]) -> DataFrame:
    flagged = flag_topic(spark, root, follow_landed(spark, landed), out)
    write = _write_topic(sink or Topic("parquet", {"path": f"{out}/scored-topic"}))

    def draw_batch(batch: DataFrame, batch_id: int) -> None:
        write(draw_scored(in_offsets_of(batch, spark.read.parquet(landed)), batch,
                          in_offsets_of(batch, read_detections(spark, root)), names), batch_id)

    run_to_end(spark.readStream.schema(FLAGGED_SCHEMA).parquet(flagged).writeStream.foreachBatch(draw_batch),
               f"{out}/checkpoint/scored-results")
    if sink:
        return topic_io.as_messages(draw_scored(spark.read.parquet(landed), spark.read.schema(FLAGGED_SCHEMA)
                                                .parquet(flagged), read_detections(spark, root), names))
    return _batches(spark, f"{out}/scored-topic", MESSAGE_SCHEMA)
