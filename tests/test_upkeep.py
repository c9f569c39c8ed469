"""Repair and hand-over jobs against plain Python over the same rows."""

from __future__ import annotations

import base64
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from roadwatch.functions.imaging import PpmCodec, black_out, label
from roadwatch.operators import evidence, incidents, pixels, privacy, rescoring
from roadwatch.plans import upkeep
from roadwatch.schemas import DETECTIONS_SCHEMA, TOPIC_SCHEMA
from roadwatch.sources.tables import read_detections, read_table, read_topic_table

START = datetime(2024, 5, 1, 23, 30)
BOX = [0.0, 0.0, 320.0, 320.0]


def frame(shade: int = 200, width: int = 4, height: int = 4) -> bytes:
    return PpmCodec().encode(np.full((height, width, 3), shade, np.uint8))


def messages(spark, rows):
    """Messages (key, value) one every 20 minutes, each read twice."""
    made = [(k, v, "frames", 0, n, START + timedelta(minutes=20 * n), 0) for n, (k, v) in enumerate(rows)]
    return spark.createDataFrame(made * 2, TOPIC_SCHEMA)


def detections(spark, classes, scores=None):
    """Detection rows by offset; a null list stands for a frame the detector could not read."""
    return spark.createDataFrame(
        [("frames", 0, n, c, c and (scores or {}).get(n, [0.5] * len(c)), None if c is None else [BOX] * len(c))
         for n, c in classes.items()] * 2, DETECTIONS_SCHEMA)


def violating(classes):
    gate = 3 in classes or 7 not in classes or 8 not in classes
    return [k for k in range(len(classes)) if classes[k] == 6 or gate and classes[k] == 0]


def test_incidents_break_only_at_unflagged_frames(spark):
    keys = [b"a"] * 8 + [b"frame", b"frame", None]
    classes = {n: [0] for n in range(11)} | {1: [2, 0, 6], 3: [2], 5: None}
    made = messages(spark, [(k, b"junk" if n == 6 else frame(n)) for n, k in enumerate(keys)])
    got = {r.offset: r for r in incidents.violation_incidents(
        made, detections(spark, classes, {1: [0.99, 0.7, 0.8], 2: [0.8]})).collect()}
    # 0, 1, 2 | 3 is clear | 4, 7 (5 and 6 are invalid) | each unnamed frame alone
    assert {k: r.frames for k, r in got.items()} == {1: 3, 4: 2, 8: 1, 9: 1, 10: 1}
    assert got[1].classes == [0, 6] and got[1].confidence == 0.8
    assert base64.b64decode(got[1].frame) == frame(1)
    assert got[4].end_ts - got[4].start_ts == timedelta(hours=1)


def test_incidents_of_a_whole_topic(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {(r.partition, r.offset): r for r in read_detections(spark, root).collect()}
    rows = {}
    for r in read_topic_table(spark, root, "frame_messages").collect():
        d = found.get((r.partition, r.offset))
        if d and d.class_id is not None and PpmCodec().decode(r.value) is not None:
            rows[r.partition, r.offset] = (r.key and r.key.decode(), r.timestamp, violating(d.class_id), d)
    cameras, expected = defaultdict(list), []
    for at, (camera, ts, which, d) in rows.items():
        if camera not in (None, "frame"):
            cameras[camera].append((ts, at, which, d))
        elif which:
            expected.append((camera, 1, max(d.confidence[k] for k in which), at))
    for camera, frames in cameras.items():
        for flagged, run in groupby(sorted(frames, key=lambda f: f[:2]), key=lambda f: bool(f[2])):
            if flagged:
                run = [(max(d.confidence[k] for k in which), at) for _, at, which, d in run]
                best = max(run, key=lambda f: f[0])
                expected.append((camera, len(run), *best))
    got = [(r.camera, r.frames, r.confidence, (r.partition, r.offset))
           for r in upkeep.violation_incidents(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_latest_rescoring_decides(spark):
    made = messages(spark, [(b"a", frame())] * 5 + [(b"a", b"junk")])
    old = detections(spark, {0: [0], 1: [0], 2: [2], 5: [2]})
    rows = [(0, 1, "w1", [2]), (0, 2, "w1", [0]), (1, 1, "w1", [2]), (2, 1, "w1", [2]), (2, 1, "w2", [6]),
            (3, 1, "w1", [6]), (5, 1, "w1", [6])]
    new = spark.createDataFrame([("frames", 0, n, START + timedelta(days=day), w, c, [0.5], [BOX])
                                 for n, day, w, c in rows],
                                "topic string, partition int, offset long, scored_at timestamp, weights string, "
                                "class_id array<int>, confidence array<double>, xyxy array<array<double>>")
    flags = rescoring.current_flags(made, old, new)
    assert flags.count() == 6
    assert {(r.offset, r.weights, r.is_violation) for r in rescoring.changed_flags(flags).collect()} == {
        (1, "w1", False), (2, "w2", True), (3, "w1", True)}


def test_people_are_blacked_out_or_the_frame_is_held_back(spark):
    made = messages(spark, [(b"a", frame() + b"extra")] * 4 + [(None, b"junk")])
    found = detections(spark, {0: [5, 0], 1: [2], 2: None, 4: [5]})
    got = {r.offset: r for r in privacy.redact_people(made, found).collect()}
    assert {k: r.people for k, r in got.items()} == {0: 1, 1: 0}
    picture = PpmCodec().decode(got[0].image)
    assert (picture[:2, :2] == 0).all() and (picture[2:] == 200).all() and (picture[:, 2:] == 200).all()
    assert got[1].image == frame()
    assert {(r.offset, r.reason) for r in privacy.withheld_frames(made, found).collect()} == {
        (2, "people unknown"), (3, "unscored"), (4, "undecodable")}


def test_pixels_touched_by_a_box_are_black():
    rng = np.random.default_rng(1)
    for _ in range(50):
        x1, x2 = sorted(rng.integers(-20, 100, 2) / 4)
        y1, y2 = sorted(rng.integers(-20, 100, 2) / 4)
        out = black_out(np.full((9, 14, 3), 7, np.uint8), [(x1, y1, x2, y2)], (14, 9))
        for j in range(9):
            for i in range(14):
                touched = min(i + 1, x2) > max(i, x1) and min(j + 1, y2) > max(j, y1)
                assert (out[j, i] == (0 if touched else 7)).all()


def test_evidence_copies_merge_and_pictures_stay(spark):
    text = lambda data: base64.b64encode(data).decode()
    broken = text(frame(1))[:9] + "\r\n" + text(frame(1))[9:]
    rows = [("d1", "frame", text(frame(1)), START), ("d2", "frame", broken, START - timedelta(days=1)),
            ("d3", "frame", text(frame(2)), START), ("d4", "Frame", text(frame(1)), START),
            ("d5", "frame", text(b"junk"), START), ("d6", "frame", "%%%", START)]
    docs = spark.createDataFrame(rows, "doc_id string, frame_id string, frame string, saved_at timestamp")
    clean = evidence.merge_copies(docs)
    assert {(r.doc_id, r.copies) for r in clean.collect()} == {("d2", 2), ("d3", 1), ("d4", 1)}
    assert clean.where("doc_id = 'd2'").first().frame == text(frame(1))
    assert {r.doc_id for r in evidence.broken_documents(docs).collect()} == {"d5", "d6"}
    again = evidence.merge_copies(clean)
    assert sorted(again.drop("copies").collect()) == sorted(clean.drop("copies").collect())


def test_missing_video_frames_are_found_once(spark):
    a, b, c = frame(1), frame(2), frame(3)
    videos = spark.createDataFrame(
        [("v1", "cam", START, a + b + b + b"junk" + c), ("v2", "cam", START - timedelta(days=1), b + c),
         ("v3", "Cam", START, a)], "path string, camera string, started_at timestamp, content binary")
    topic = messages(spark, [(b"cam", a), (None, c)])
    missing = pixels.missing_frames(videos, topic)
    assert {(r.path, r.frame_no, bytes(r.key), bytes(r.value)) for r in missing.collect()} == {
        ("v2", 0, b"cam", b), ("v2", 1, b"cam", c), ("v3", 0, b"Cam", a)}
    published = topic.select("key", "value").union(missing.select("key", "value"))
    assert pixels.missing_frames(videos, published).count() == 0


def test_stored_tables_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clean = upkeep.migrate_evidence_store(spark, root)
    docs = read_table(spark, root, "evidence_docs")
    assert (clean.agg(F.sum("copies")).first()[0] or 0) + evidence.broken_documents(docs).count() == docs.count()
    first = upkeep.restate_violations(spark, root).collect()
    assert sorted(first) == sorted(upkeep.restate_violations(spark, root).collect())


def test_labels_show_text():
    assert label("7").shape == (7, 5) and label("10").shape == (7, 9)
    assert label("1").sum() == 8 and not np.array_equal(label("6"), label("9"))
    assert np.array_equal(label("Stop line"), label("stop_line"))
