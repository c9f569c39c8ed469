"""Objects followed through frames, against plain Python that goes frame by frame."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import detections, evidence, incidents, riders, tracking
from roadwatch.operators.scored import scored_frames, with_stream_flags
from roadwatch.plans import upkeep
from roadwatch.schemas import DETECTIONS_SCHEMA, TOPIC_SCHEMA
from roadwatch.sources.tables import read_detections, read_topic_table
from tests import brute
from tests.test_upkeep import frame

START = datetime(2024, 5, 1, 22, 10)


@pytest.fixture(scope="module")
def drive(spark):
    """Boxes that drift for hours, meet, vanish and return, in frames of three cameras."""
    rng = random.Random(11)
    messages, found = [], []
    for n in range(240):
        key = [b"a", b"a", b"b", None, b"frame"][n % 5]
        ts = START + timedelta(minutes=3 * (n if n % 17 else n - 5))
        value = b"junk" if n % 41 == 0 else frame()
        boxes = []
        for k in range(rng.choice([2, 3, 4, 5]) if n % 37 else 0):
            x, y = [0.0, 200.0, 20.0, 10.0, 300.0][k] + n % 7 * 3 + rng.randint(0, 9), 40.0 + n % 11
            boxes.append(([7, 0, rng.choice([3, 4]), 4, 8][k], rng.choice([0.3, 0.5, 0.9]), [x, y, x + 100.0, y + 80.0]))
        messages.append((key, value, "frames", n % 2, n, ts, 0))
        if n % 29:
            lists = [list(c) for c in zip(*boxes)] or [[], [], []]
            found.append(("frames", n % 2, n, *([None] * 3 if n % 43 == 0 else lists)))
    return (spark.createDataFrame(messages + messages[:9], TOPIC_SCHEMA).repartition(3),
            spark.createDataFrame(found + found[:9], DETECTIONS_SCHEMA).repartition(3))


def plain(messages, detections):
    found = {(r.topic, r.partition, r.offset): (r.class_id, r.confidence, r.xyxy) for r in detections.collect()}
    return brute.camera_frames(((r.topic, r.partition, r.offset, r.key and bytes(r.key), r.value and bytes(r.value),
                                 r.timestamp) for r in messages.collect()), found)


def expected_objects(cameras):
    owner, seen = brute.tracked(cameras), defaultdict(list)
    for camera, frames in cameras.items():
        for ts, part, off, _, dets in frames:
            for k, det in enumerate(dets, 1):
                seen[owner[part, off, k]].append((ts, camera, det[0]))
    return {(*first, s[0][1], s[0][2], len(s), min(s)[0], max(s)[0]) for first, s in
            ((first, sorted(s, key=lambda r: r[0])) for first, s in seen.items())}


def test_objects_equal_a_walk_through_the_frames(drive):
    found = [tuple(r) for r in tracking.track_objects(*drive).collect()]
    wanted = expected_objects(plain(*drive))
    assert len(found) == len(set(found)) and set(found) == wanted
    assert max(r[7] - r[6] for r in wanted) > timedelta(hours=3)  # some cross several blocks


def test_objects_of_a_whole_topic(spark, data_dir):
    for name in ("sf0.01", "odd"):
        tables = read_topic_table(spark, f"{data_dir}/{name}", "frame_messages"), read_detections(spark, f"{data_dir}/{name}")
        assert {tuple(r) for r in tracking.track_objects(*tables).collect()} == expected_objects(plain(*tables))


def test_no_frames(drive):
    assert tracking.track_objects(drive[0].limit(0), drive[1]).count() == 0


def test_red_light_runs(drive):
    wanted = set()
    for camera, frames in plain(*drive).items():
        red, run = False, []
        for ts, part, off, _, dets in [*frames, (None, None, None, None, [(3, 0, [])])] if camera not in (None, "frame") else []:
            classes = {d[0] for d in dets}
            red = False if 3 in classes else True if {7, 8} <= classes else red
            if red and 0 in classes:
                run.append((max(d[1] for d in dets if d[0] == 0), ts, part, off))
            elif run:
                best = min(run, key=lambda r: (-r[0], *r[1:]))
                wanted.add((camera, run[0][1], run[-1][1], len(run), best[0], *best[2:]))
                run = []
    found = [tuple(r) for r in incidents.red_light_runs(*drive).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 3


def inside(point, box):
    return box[0] <= point[0] <= box[2] and box[1] <= point[1] <= box[3]


def expected_riders(cameras):
    owner, seen, bare = brute.tracked(cameras), defaultdict(list), defaultdict(list)
    for camera, frames in cameras.items():
        for ts, part, off, _, dets in frames:
            heads = defaultdict(list)
            for cls, score, (x1, y1, x2, y2) in dets:
                around = [((r[2][2] - r[2][0]) * (r[2][3] - r[2][1]), k) for k, r in enumerate(dets, 1)
                          if r[0] == 7 and inside(((x1 + x2) / 2, (y1 + y2) / 2), r[2])]
                if cls == 4 and around:
                    heads[min(around)[1]].append(score)
            for k, det in enumerate(dets, 1):
                rider = owner[part, off, k]
                seen[rider].append((ts, camera))
                if heads[k]:
                    bare[rider].append((-max(heads[k]), ts, part, off, k))
    return {(*min(b)[2:], seen[r][0][1], min(seen[r])[0], max(seen[r])[0], len(seen[r]), len(b), -min(b)[0])
            for r, b in bare.items()}


def riders_found(tables):
    rows = riders.bare_head_riders(*tables).collect()
    pictures = {(r.partition, r.offset): brute.b64(r.value) for r in tables[0].collect() if r.value}
    assert all(r.frame == pictures[r.partition, r.offset] for r in rows)
    columns = ["partition", "offset", "det_idx", "camera", "first_ts", "last_ts", "boxes", "bare_boxes", "confidence"]
    return Counter(tuple(r[c] for c in columns) for r in rows)


def test_bare_head_riders(spark, drive, data_dir):
    wanted = expected_riders(plain(*drive))
    assert riders_found(drive) == Counter(wanted) and any(r[6] > r[7] > 1 for r in wanted)
    root = f"{data_dir}/sf0.01"
    tables = read_topic_table(spark, root, "frame_messages"), read_detections(spark, root)
    assert riders_found(tables) == Counter(expected_riders(plain(*tables)))


def test_suppression_keeps_the_best_box(spark, data_dir, drive):
    removed = 0
    for table in (drive[1], read_detections(spark, f"{data_dir}/sf0.01"), read_detections(spark, f"{data_dir}/odd")):
        wanted = {}
        for r in table.collect():
            if None in (r.class_id, r.confidence, r.xyxy):
                wanted[r.partition, r.offset] = (r.class_id, r.confidence, r.xyxy, None)
                continue
            dets, kept = list(zip(r.class_id, r.confidence, r.xyxy)), []
            for k in sorted(range(len(dets)), key=lambda k: (-dets[k][1], k)):
                if not any(dets[j][0] == dets[k][0] and brute.iou(dets[j][2], dets[k][2]) >= 0.7 for j in kept):
                    kept.append(k)
            columns = [[d[c] for d in (dets[k] for k in sorted(kept))] for c in range(3)]
            wanted[r.partition, r.offset] = (*columns, len(dets) - len(kept))
        found = detections.non_max_suppression(table)
        assert {(r.partition, r.offset): tuple(r)[2:] for r in found.collect()} == wanted
        removed += sum(w[3] or 0 for w in wanted.values())
        again = found.withColumn("topic", F.lit("frames"))
        assert detections.overlapping_same_class_boxes(again).isEmpty()
        assert detections.non_max_suppression(again).where("removed > 0").isEmpty()
    assert removed > 10


def test_sample_within_budget(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tables = read_topic_table(spark, root, "frame_messages"), read_detections(spark, root)
    flagged = with_stream_flags(scored_frames(*tables)).where("is_violation")
    groups = defaultdict(list)
    for r in flagged.collect():
        key = hashlib.sha256(f"{r.topic}:{r.partition}:{r.offset}".encode()).hexdigest()
        groups[r.camera, r.day].append((key, r.partition, r.offset))
    wanted = {(p, o, *group, len(rows)) for group, rows in groups.items() for _, p, o in sorted(rows)[:3]}
    rows = lambda df: {tuple(r) for r in df.select("partition", "offset", "camera", "day", "flagged").collect()}
    assert rows(evidence.sample_within_budget(flagged, 3)) == wanted
    parts = [evidence.sample_within_budget(flagged.where(f"offset % 3 {op} 0"), 3) for op in ("=", "<>")]
    assert rows(evidence.merge_samples(*parts, 3)) == wanted
    kept = upkeep.evidence_within_budget(spark, root)
    assert rows(kept) == {(p, o, *group, len(rows)) for group, rows in groups.items() for _, p, o in sorted(rows)[:10]}
