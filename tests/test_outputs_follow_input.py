"""Jobs notice new and rewritten input, and streams lose no late message."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadwatch.functions import wire
from roadwatch.operators import annotations
from roadwatch.plans import frames, pixels
from roadwatch.streaming import jobs


def write(path: str, rows, when: int) -> None:
    pq.write_table(rows, path)
    os.utime(path, (when, when))


def test_rewritten_table_gives_new_results(spark, data_dir, scratch):
    source = pq.read_table(f"{data_dir}/sf0.001/frame_messages.parquet")
    path = f"{scratch}/frame_messages.parquet"
    write(path, source.slice(0, 20), 1_700_000_000)
    first = frames.validate_frames(spark, scratch).count()
    write(path, source, 1_700_000_100)
    assert frames.validate_frames(spark, scratch).count() > first


def test_stream_keeps_messages_of_lagging_partitions_and_continues(spark, data_dir, scratch):
    source = pq.read_table(f"{data_dir}/sf0.01/frame_messages.parquet").sort_by(
        [("partition", "ascending"), ("offset", "ascending")])
    folder = f"{scratch}/frame_messages.parquet"
    os.makedirs(folder)
    quarter = source.num_rows // 4 + 1
    for k in range(4):  # whole partitions one after the other, so times jump back by days
        write(f"{folder}/part-{k}.parquet", source.slice(k * quarter, quarter), 1_700_000_000 + k)
        if k == 1:
            partly = jobs.dedupe_frame_stream(spark, scratch, max_files_per_trigger=1).count()
    positions = {tuple(r.values()) for r in source.select(["topic", "partition", "offset"]).to_pylist()}
    found = jobs.dedupe_frame_stream(spark, scratch, max_files_per_trigger=1)
    assert 0 < partly < len(positions)
    assert found.count() == len(positions)
    assert {tuple(r) for r in found.select("topic", "partition", "offset").collect()} == positions


def test_long_polygons_and_double_line_ends(spark):
    # Made-up label lines: a polygon of 20,000 points, and one carriage return too many.
    polygon = "8 " + " ".join(["0.5 0.25"] * 20_000)
    files = spark.createDataFrame(
        [("train/labels/a.txt", polygon), ("train/labels/b.txt", "1 0.5 0.5 0.1 0.1\r\r\n"),
         ("train/labels/c.txt", "1 0.5 0.5 0.1 0.1\r\n")], "path string, content string")
    kept = annotations.load_annotations(files)
    assert {(r.image, r.n) for r in kept.select("image", F.size("coords").alias("n")).collect()} == {
        ("a", 40_000), ("c", 4)}
    assert [r.image for r in annotations.annotation_quarantine(files).collect()] == ["b"]


def test_detection_job_runs_with_the_callers_detector(spark, data_dir, scratch):
    class OneBus:
        """Made-up detector that sees one violating object in every frame."""

        def detect(self, images):
            return [([0], [0.9], [[1.0, 1.0, 9.0, 9.0]]) for _ in images]

    root = f"{data_dir}/sf0.001"
    decodable = frames.validate_frames(spark, root).where("is_valid").count()
    found = jobs.detect_flag_annotate_stream(spark, root, out=scratch, model_factory=OneBus)
    flags = [r.flagged for r in found.select(
        wire.ends_with_marker(F.col("value")).alias("flagged")).collect()]
    assert len(flags) == decodable > 0 and all(flags)


def test_detections_of_the_table_are_used_without_a_detector(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    flagged = frames.flag_frames(spark, root).where("is_violation").count()
    drawn = jobs.detect_flag_annotate_stream(spark, root, out=scratch)
    assert drawn.where(wire.ends_with_marker(F.col("value"))).count() == flagged > 0
    found = pixels.detect_objects(spark, root)
    assert found.count() == frames.validate_frames(spark, root).where("is_valid").count()
    assert found.where(F.size("class_id") > 0).count() > 0
