"""Pixel operators on synthetic frames whose rectangles encode their class by colour."""

from __future__ import annotations

import types
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.functions import imaging
from roadwatch.functions.imaging import PPM_HEADER, PngCodec, PpmCodec, class_colour, draw_boxes, label, stretch
from roadwatch.operators import pixels
from roadwatch.operators.detector import OnnxDetector
from roadwatch.plans import videos
from roadwatch.sources.tables import read_table
from tests.colour_detector import ColourKeyDetector


def painted(w=32, h=24, boxes=()):
    """A grey frame with filled rectangles (class, x1, y1, x2, y2) in frame pixels."""
    img = np.full((h, w, 3), 128, np.uint8)
    for k, x1, y1, x2, y2 in boxes:
        img[y1:y2, x1:x2] = class_colour(k)
    return img


def test_codecs_round_trip():
    img = painted(boxes=[(3, 2, 2, 10, 8)])
    assert np.array_equal(PpmCodec().decode(PpmCodec().encode(img)), img)
    assert np.array_equal(PngCodec().decode(PngCodec().encode(img, 90)), img)
    assert PpmCodec().decode(PpmCodec().encode(img)[:-1]) is None


@pytest.mark.parametrize("shape", [(1, 1), (12, 16), (16, 24), (47, 30), (48, 64), (90, 70)])
def test_stretching_does_not_compress_repeated_rows(shape, monkeypatch):
    img = np.random.default_rng(3).integers(0, 256, (*shape, 3), np.uint8)
    img[shape[0] // 2:shape[0] // 2 + 2] = img[shape[0] // 2]
    png = PngCodec().encode_stretched(img, 64, 48)
    assert png == PngCodec().encode(stretch(img, 64, 48))
    assert np.array_equal(PngCodec().decode(png), stretch(img, 64, 48))
    fed = []

    class Counting:
        def __init__(self, *args):
            self.inner = zlib.compressobj(*args)

        def compress(self, data):
            fed.append(len(data))
            return self.inner.compress(data)

        def flush(self, *args):
            return self.inner.flush(*args)

    real = types.SimpleNamespace(**{**vars(zlib), "compressobj": Counting})
    PngCodec().encode_stretched(img, 64, 48)  # keeps the ready-made pieces
    monkeypatch.setattr(imaging, "zlib", real)
    assert PngCodec().encode_stretched(img, 64, 48) == png
    assert sum(fed) <= min(shape[0], 48) * (64 * 3 + 1)


def test_stretch_ignores_aspect_ratio():
    img = painted(4, 2)
    out = stretch(img, 10, 10)
    assert out.shape == (10, 10, 3) and (out[0, 0] == img[0, 0]).all() and (out[-1, -1] == img[-1, -1]).all()


def test_colours_are_distinct_per_class():
    assert len({class_colour(k) for k in range(64)}) == 64


def test_detector_finds_painted_rectangles(spark):
    img = painted(32, 32, [(6, 4, 4, 12, 20), (0, 20, 0, 32, 8)])
    junk = b"\x00\x01not a frame"
    df = spark.createDataFrame([(0, PpmCodec().encode(img)), (1, junk), (2, None)], "id int, image binary")
    got = {r.id: r.det for r in pixels.detect_objects(df, model_factory=ColourKeyDetector).collect()}
    assert got[1].class_id is None and got[2].class_id is None
    d = got[0]
    assert sorted(d.class_id) == [0, 6]
    box = dict(zip(d.class_id, d.xyxy))
    assert box[6] == pytest.approx([80.0, 80.0, 240.0, 400.0])
    assert box[0] == pytest.approx([400.0, 0.0, 640.0, 160.0])
    assert d.confidence == pytest.approx([1.0, 1.0])


def test_annotation_draws_every_box_and_tag(spark):
    img = painted(64, 64)
    df = spark.createDataFrame([(PpmCodec().encode(img), [2, 9], [[0.0, 0.0, 320.0, 320.0], [320.0, 320.0, 640.0, 640.0]])],
                               "image binary, class_id array<int>, xyxy array<array<double>>")
    (r,) = pixels.annotate_frames(df, names={2: "car"}).collect()
    out = PpmCodec().decode(r.annotated)
    assert tuple(out[0, 10]) == class_colour(2) and tuple(out[63, 40]) == class_colour(9)
    assert tuple(out[10, 10]) == (128, 128, 128)
    assert np.array_equal(out, draw_boxes(img, [(2, 0, 0, 320, 320), (9, 320, 320, 640, 640)], 0.1, 0.1, names={2: "car"}))
    assert np.array_equal((out[:7, :13] == 0).all(axis=2), label("car")) and label("car").shape == (7, 13)


def test_normalize_stretches_and_encodes(spark):
    img = painted(16, 12, [(1, 0, 0, 8, 6)])
    df = spark.createDataFrame([(PpmCodec().encode(img),), (b"P6\n2 2\n255\nxx",)], "image binary")
    rows = pixels.normalize_frames(df, size=(64, 48)).collect()
    out = PngCodec().decode(rows[0].normalized)
    assert out.shape == (48, 64, 3) and np.array_equal(out, stretch(img, 64, 48))
    assert rows[1].normalized is None


def test_extract_frames_in_order_until_first_failed_read(spark):
    frames = [PpmCodec().encode(painted(8, 8, [(k, 0, 0, 2, 2)])) for k in range(5)]
    # Made-up clips: garbage after the third frame; a clip cut inside its last frame.
    video = b"".join(frames[:3]) + b"garbage" + frames[4]
    cut = b"".join(frames[:2]) + frames[2][:-5]
    df = spark.createDataFrame([("cam-a/0.ppm", video), ("cam-b/0.ppm", b"".join(frames)), ("cam-c/0.ppm", cut)],
                               "path string, content binary")
    got = {(r.path, r.frame_no): r.image for r in pixels.extract_frames(df).collect()}
    assert sorted(k for p, k in got if p == "cam-a/0.ppm") == [0, 1, 2]
    assert sorted(k for p, k in got if p == "cam-c/0.ppm") == [0, 1]
    assert got[("cam-a/0.ppm", 2)] == frames[2]
    every2 = pixels.extract_frames(df, stride=2).where(F.col("path") == "cam-b/0.ppm").collect()
    assert sorted(r.frame_no for r in every2) == [0, 2, 4]


def test_detector_output_feeds_the_rule(spark):
    from roadwatch.operators import rules
    img = painted(32, 32, [(0, 0, 0, 4, 4)])
    df = pixels.detect_objects(spark.createDataFrame([(PpmCodec().encode(img),)], "image binary"),
                               model_factory=ColourKeyDetector)
    (r,) = df.select(rules.is_violation(F.col("det.class_id")).alias("v")).collect()
    assert r.v is True
    assert ColourKeyDetector().detect([painted()]) == [([], [], [])]


class FixedSession:
    """Stands for an exported model: one sure box, one below the floor, whatever the image."""

    def get_inputs(self):
        return [type("Input", (), {"name": "images"})]

    def run(self, _, inputs):
        assert inputs["images"].shape == (1, 3, 32, 32) and inputs["images"].max() <= 1
        return [np.array([[[1, 2, 3, 4, 0.2, 5], [5, 6, 7, 8, 0.9, 7]]], np.float32)]


def test_exported_model_adapter():
    found = OnnxDetector(size=32, min_conf=0.5, session=FixedSession()).detect([painted()])
    assert found[0][0] == [7] and found[0][1] == pytest.approx([0.9]) and found[0][2] == [[5, 6, 7, 8]]


def test_a_long_video_is_read_in_ranges(spark, scratch):
    frames = [PpmCodec().encode(painted(8, 6 + k % 5, [(k % 9, 0, 0, 2, 2)])) for k in range(50)]
    for name, data in {"long": b"".join(frames), "cut": b"".join(frames[:9]) + frames[9][:-1], "empty": b"",
                       "junk": b"P6\n0 4\n255\n"}.items():  # made-up damage
        with open(f"{scratch}/{name}.ppm", "wb") as f:
            f.write(data)
    files = spark.read.format("binaryFile").load(f"{scratch}/*.ppm")
    assert pixels.video_ranges(files, 1000).where("path like '%long%'").count() > 5
    found = {}
    for r in pixels.read_videos(spark, scratch, "*.ppm", range_bytes=1000).collect():
        found.setdefault(r.path.rsplit("/", 1)[-1], {})[r.frame_no] = bytes(r.image)
    assert found == {"long.ppm": dict(enumerate(frames)), "cut.ppm": dict(enumerate(frames[:9]))}


def test_videos_are_published_in_order_per_camera(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    stored = {r.path: r for r in read_table(spark, root, "video_files").collect()}
    sent = {}
    for r in videos.publish_video_frames(spark, root, size=(8, 8)).collect():  # in the order of the files
        assert bytes(r.key).decode() == stored[r.path].camera
        sent.setdefault(r.key, []).append((stored[r.path].started_at, r.path, r.frame_no))
    assert all(places == sorted(places) for places in sent.values())
    assert sum(map(len, sent.values())) == videos.extract_frames(spark, root).count()
    assert max(len({p for _, p, _ in places}) for places in sent.values()) > 1


class NotingEncoder:
    """Notes each call in a file, as encoders run in other processes."""

    def __init__(self, log):
        self.log = log

    def encode(self, img, quality):
        with open(self.log, "ab") as log:
            log.write(b".")
        return PpmCodec().encode(img)


def test_each_video_frame_is_encoded_once(spark, scratch):
    frame = PpmCodec().encode(painted())
    spark.createDataFrame([(f"v{k}", f"c{k % 2}", frame * 5) for k in range(6)],
                          "path string, camera string, content binary").withColumn(
        "started_at", F.timestamp_seconds(F.lit(0))).write.parquet(f"{scratch}/video_files.parquet")
    assert videos.publish_video_frames(spark, scratch, encoder=NotingEncoder(f"{scratch}/log")).count() == 30
    with open(f"{scratch}/log", "rb") as log:
        assert len(log.read()) == 30


def complete(data, start):
    m = PPM_HEADER.match(data, start)
    size = int(m.group(1)) * int(m.group(2)) * 3 if m else 0
    return m.end() + size if size and m.end() + size <= len(data) else None


def test_frames_behind_damage(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    wanted, topic = {}, {(bytes(r.key), bytes(r.value)) for r in read_table(spark, root, "frame_messages").collect()
                         if r.key is not None and r.value is not None}
    for r in read_table(spark, root, "video_files").collect():
        pos, data, damaged = 0, bytes(r.content), False
        while pos < len(data):  # byte by byte
            end = complete(data, pos)
            if end and damaged:
                wanted[r.path, pos] = (r.camera, data[pos:end], (r.camera.encode(), data[pos:end]) in topic)
            damaged, pos = damaged or not end, end or pos + 1
    found = videos.recover_damaged_videos(spark, root).collect()
    assert {(r.path, r.start): (r.camera, bytes(r.value), r.in_topic) for r in found} == wanted and wanted
