"""Sampling flagged frames and keeping them as evidence documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import frames as ppm
from roadwatch.functions import wire
from roadwatch.operators import rules, sequence
from roadwatch.operators.detections import distinct_detections
from roadwatch.operators.messages import without_copies
from roadwatch.operators.scored import scored_frames, with_stream_flags
from roadwatch.schemas import POSITION
from roadwatch.sources import sinks

EVERY = 10


def sample_every(flagged: DataFrame, by: list[str], every: int = EVERY) -> DataFrame:
    """Number flagged rows from 0 per group in (partition, offset) order; keep every n-th."""
    numbered = sequence.number_in_order(flagged, by)
    return numbered.where(F.col("ordinal") % every == 0)


def evidence_from_frames(messages: DataFrame, detections: DataFrame, every: int = EVERY,
                         rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """Per camera, every n-th flagged frame under the rule, as the detection job flags them."""
    s = with_stream_flags(scored_frames(messages, detections), rule)
    flagged = s.where("is_violation").select("camera", "partition", "offset")
    return sample_every(flagged, ["camera"], every).select("camera", "partition", "offset", "ordinal")


def sample_violations(detections: DataFrame, every: int = EVERY,
                      rule: rules.ViolationRule = rules.LITERAL) -> DataFrame:
    """One global sequence of flagged frames, every n-th kept."""
    d = distinct_detections(detections)
    flagged = d.where(rules.is_violation(F.col("class_id"), rule)).select("partition", "offset")
    return sample_every(flagged, [], every).select("partition", "offset", "ordinal")


def evidence_consumer(result_messages: DataFrame, every: int = EVERY) -> DataFrame:
    """Replay of the result topic: every n-th flagged message per key that decodes.

    The count advances before the decode check, so an undecodable flagged
    frame uses up its slot and no later frame takes its place.
    """
    numbered = sequence.number_in_order(flagged_messages(result_messages), ["key"])
    return documents(result_messages, numbered, every)


def flagged_messages(result_messages: DataFrame) -> DataFrame:
    """Position and key of the flagged messages, without their payloads."""
    return (result_messages.where(wire.ends_with_marker(F.col("value")))
            .select(*POSITION, wire.key_text(F.col("key")).alias("key")))


def documents(result_messages: DataFrame, numbered: DataFrame, every: int = EVERY) -> DataFrame:
    """Evidence documents of every n-th numbered message that decodes; only their payloads are fetched."""
    kept = numbered.where(F.col("ordinal") % every == 0).select(*POSITION, "key", "ordinal")
    image = wire.strip_marker(F.col("value"))
    return (result_messages.select(*POSITION, "value").join(sinks.measured(kept, "kept_evidence"), POSITION)
            .where(ppm.frame_decodes(image))
            .select("key", "partition", "offset", "ordinal",
                    wire.position_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("frame_id"),
                    wire.base64_text(image).alias("frame")))


def with_pictures(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows that name a frame, with its payload as base64 text in ``frame``.

    The rows are written first, so that Spark knows their size; while they are
    few, no payload but theirs leaves its task.
    """
    rows = sinks.measured(rows, "wanted_pictures")
    return (without_copies(messages).select(*POSITION, "value").join(rows, POSITION)
            .withColumn("frame", wire.base64_text(F.col("value"))).drop("value"))


BUDGET = 10


def sample_within_budget(flagged: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Up to ``budget`` flagged frames per camera and UTC day, and how many there were.

    Those with the smallest digest of their position stay: a fair sample that
    does not depend on the order of arrival.  A null camera is a group of its own.
    """
    frames = flagged.select(*POSITION, "camera", "day")
    return _smallest(frames, frames.groupBy("camera", "day").agg(F.count(F.lit(1)).alias("flagged")), budget)


def merge_samples(first: DataFrame, second: DataFrame, budget: int = BUDGET) -> DataFrame:
    """The sample of two disjoint parts of the flagged frames, from the samples of both.

    A late frame with a smaller digest takes the place of the largest one.
    """
    counts = [s.select("camera", "day", "flagged").distinct() for s in (first, second)]
    totals = counts[0].unionByName(counts[1]).groupBy("camera", "day").agg(F.sum("flagged").alias("flagged"))
    return _smallest(first.unionByName(second).drop("flagged"), totals, budget)


def _smallest(frames: DataFrame, counts: DataFrame, budget: int) -> DataFrame:
    # Spark cuts such a ranking to the budget before the shuffle, so a busy camera is no hot key.
    order = Window.partitionBy("camera", "day").orderBy(F.sha2(wire.position_id(*map(F.col, POSITION)), 256))
    kept = frames.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= budget)
    same = F.col("k.camera").eqNullSafe(F.col("c.camera")) & (F.col("k.day") == F.col("c.day"))
    return kept.alias("k").join(counts.alias("c"), same).select(
        *[f"k.{c}" for c in POSITION], "k.camera", "k.day", "c.flagged")


def archive_frames(result_messages: DataFrame) -> DataFrame:
    """Every decodable result frame as a base64 document, flag from the trailing marker."""
    v = F.col("value")
    image = wire.strip_marker(v)
    return (result_messages.where(ppm.frame_decodes(image))
            .select(wire.key_text(F.col("key")).alias("camera"), "partition", "offset",
                    wire.position_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("frame_id"),
                    wire.ends_with_marker(v).alias("is_violation"),
                    wire.base64_text(image).alias("frame")))


def _unbroken(frame) -> F.Column:
    return F.regexp_replace(frame, "[\r\n]", "")


def evidence_store_duplicates(docs: DataFrame) -> DataFrame:
    """Frame ids stored more than once; whether the copies hold the same frame."""
    f = _unbroken(F.col("frame"))
    return (docs.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("docs"), F.min("saved_at").alias("first_saved"),
        F.max("saved_at").alias("last_saved"), (F.min(f) == F.max(f)).alias("same_frame"))
        .where("docs >= 2"))


# Standard base64 alphabet with '=' padding at the end only.
BASE64_PATTERN = "^[A-Za-z0-9+/]*={0,2}$"


def with_picture(docs: DataFrame) -> DataFrame:
    """Adds ``picture``, the frame payload of a document; null where the text is not base64 of a complete frame."""
    def once(value: Column, step) -> Column:
        # A lambda's variable is computed once, however often the step or the optimizer repeats it.
        return F.get(F.transform(F.array(value), step), F.lit(0))

    data = once(_unbroken(F.col("frame")), lambda text: F.when(
        text.rlike(BASE64_PATTERN) & (F.length(text) % 4 == 0), F.unbase64(text)))
    return docs.withColumn("picture", once(data, lambda data: F.when(ppm.frame_decodes(data), data)))


def evidence_decode_check(docs: DataFrame) -> DataFrame:
    data = F.col("picture")
    return with_picture(docs).select("doc_id", F.col("frame").rlike("[\r\n]").alias("has_breaks"),
                                     data.isNotNull().alias("decodes"),
                                     ppm.frame_width(data).alias("width"), ppm.frame_height(data).alias("height"))


def broken_documents(docs: DataFrame) -> DataFrame:
    """Documents without a readable picture, unchanged."""
    return with_picture(docs).where("picture is null").drop("picture")


def merge_copies(docs: DataFrame) -> DataFrame:
    """One document per frame id and picture, the one saved first; ``copies`` counts them.

    Different pictures under one frame id all stay.  Copies are found by the
    picture's SHA-256 and length and listed without pictures, so while they are
    few, no picture leaves its task.
    """
    group = ["frame_id", "digest", "size"]
    pictures = with_picture(docs).where("picture is not null")
    prints = sinks.measured(pictures.select("doc_id", "frame_id", "saved_at", F.sha2("picture", 256).alias("digest"),
                                            F.length("picture").alias("size")), "picture_prints")
    repeated = (prints.groupBy(*group).agg(F.min(F.struct("saved_at", "doc_id")).alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}")) for c in group]
    members = sinks.measured(prints.alias("p").join(repeated.alias("r"), same).select(
        "doc_id", (F.col("doc_id") == F.col("first.doc_id")).alias("_first"), "n"), "picture_copies")
    return (pictures.join(members, "doc_id", "left").where("_first is null or _first")
            .select("doc_id", "frame_id", "saved_at", F.coalesce("n", F.lit(1)).cast("long").alias("copies"),
                    wire.base64_text(F.col("picture")).alias("frame")))


def upsert_evidence(store: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Merge new (frame_id, frame) documents into a store; one document per frame id.

    New documents win.  Otherwise the latest stored copy is kept, ties by the
    smallest doc_id.  The choice is an aggregation, so the legacy id shared by
    many documents is combined map-side rather than sorted in one task.
    """
    best_old = (store.groupBy("frame_id")
                .agg(F.min(F.struct((-F.unix_micros("saved_at")).alias("k"), F.col("doc_id"),
                                    F.col("frame"))).alias("b"))
                .select("frame_id", F.col("b.doc_id").alias("doc_id"), F.col("b.frame").alias("frame"),
                        F.lit("old").alias("source")))
    fresh = new_docs.select("frame_id", F.lit(None).cast("string").alias("doc_id"), "frame",
                            F.lit("new").alias("source"))
    kept_old = best_old.join(fresh.select("frame_id"), "frame_id", "left_anti")
    return fresh.unionByName(kept_old)


def evidence_coverage(result_messages: DataFrame, docs: DataFrame, every: int = EVERY) -> DataFrame:
    """Per key: flagged result messages, frames sampled as evidence, and how many the store holds.

    ``missing`` counts sampled frames with no stored document, the gaps a
    consumer outage or a failed write leaves behind.
    """
    v = F.col("value")
    flagged = (result_messages.where(wire.ends_with_marker(v))
               .groupBy(wire.key_text(F.col("key")).alias("key")).agg(F.count(F.lit(1)).alias("flagged")))
    stored_ids = docs.select("frame_id").distinct().withColumn("stored", F.lit(True))
    sampled = (evidence_consumer(result_messages, every).select("key", "frame_id")
               .join(stored_ids, "frame_id", "left")
               .groupBy("key").agg(F.count(F.lit(1)).alias("sampled"),
                                   F.count(F.when(F.col("stored"), F.lit(1))).alias("stored")))
    f, s = flagged.alias("f"), sampled.alias("s")
    zero = F.lit(0).cast("bigint")
    return (f.join(s, F.col("f.key").eqNullSafe(F.col("s.key")), "left")
            .select(F.col("f.key").alias("key"), "flagged",
                    F.coalesce(F.col("sampled"), zero).alias("sampled"),
                    F.coalesce(F.col("stored"), zero).alias("stored"))
            .withColumn("missing", F.col("sampled") - F.col("stored")))
