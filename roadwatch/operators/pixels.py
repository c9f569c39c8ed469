"""Frame pixels on Spark: decode, stretch, detect, draw and video extraction.

Pixels are the only work that leaves the JVM.  Each operator is an
iterator pandas UDF or ``mapInPandas`` over Arrow batches; frames are
decoded a few at a time (``chunk``) so a batch of encoded frames never
becomes a batch of full-size pixel arrays.  Everything before and after
(validity, rules, sampling, tags) stays in native expressions.
"""

from __future__ import annotations

from itertools import islice
from typing import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.imaging import PPM_HEADER, PngCodec, PpmCodec, black_out, draw_boxes, stretch
from roadwatch.operators.detector import cached

DETECTION_FIELDS = T.StructType([
    T.StructField("class_id", T.ArrayType(T.IntegerType())),
    T.StructField("confidence", T.ArrayType(T.DoubleType())),
    T.StructField("xyxy", T.ArrayType(T.ArrayType(T.DoubleType()))),
])
CHUNK = 64
# Pixel UDFs are marked non-deterministic only so that the optimizer never
# copies one into both a filter and a projection: each frame is processed once.


def normalize_frames(frames: DataFrame, image: str = "image", size=(640, 640), quality: int = 90,
                     decoder=None, encoder=None) -> DataFrame:
    """Stretch decodable frames to ``size`` (aspect ratio ignored) and re-encode them.

    Adds ``normalized`` (null where the frame does not decode).  An encoder that
    has ``encode_stretched`` gets the frame as it is and stretches it itself.
    """
    dec, enc = decoder or PpmCodec(), encoder or PngCodec()
    width, height = size

    def encoded(img: np.ndarray) -> bytes:
        if hasattr(enc, "encode_stretched"):
            return enc.encode_stretched(img, width, height, quality)
        return enc.encode(stretch(img, width, height), quality)

    @F.pandas_udf(T.BinaryType())
    def norm(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            out = []
            for data in s:
                img = dec.decode(data)
                out.append(None if img is None else encoded(img))
            yield pd.Series(out, dtype=object)

    return frames.withColumn("normalized", norm.asNondeterministic()(F.col(image)))


def detect_objects(frames: DataFrame, image: str = "image", *, model_factory,
                   decoder=None, chunk: int = CHUNK) -> DataFrame:
    """Run the detector over every frame; adds ``det`` with parallel arrays, null if undecodable."""
    dec = decoder or PpmCodec()

    @F.pandas_udf(DETECTION_FIELDS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = cached(model_factory)
        for s in batches:
            cls, conf, boxes = [], [], []
            values = list(s)
            for start in range(0, len(values), chunk):
                part = values[start:start + chunk]
                imgs = [dec.decode(v) for v in part]
                ok = [i for i, im in enumerate(imgs) if im is not None]
                found = dict(zip(ok, model.detect([imgs[i] for i in ok]))) if ok else {}
                for i in range(len(part)):
                    c, p, b = found.get(i, (None, None, None))
                    cls.append(c)
                    conf.append(p)
                    boxes.append(b)
            yield pd.DataFrame({"class_id": cls, "confidence": conf, "xyxy": boxes})

    return frames.withColumn("det", run.asNondeterministic()(F.col(image)))


def annotate_frames(frames: DataFrame, image: str = "image", classes: str = "class_id", boxes: str = "xyxy",
                    frame_size=(640, 640), codec=None, names: dict[int, str] | None = None) -> DataFrame:
    """Draw every detection's box and class name onto its frame and re-encode; adds ``annotated``.

    Boxes are in pixels of a ``frame_size`` frame and are scaled onto the image.
    ``names`` is the detector's class list; other classes show their id.
    """
    c = codec or PpmCodec()

    @F.pandas_udf(T.BinaryType())
    def draw(imgs: pd.Series, cls: pd.Series, bxs: pd.Series) -> pd.Series:
        out = []
        for data, cl, bx in zip(imgs, cls, bxs):
            img = c.decode(data)
            if img is None:
                out.append(None)
                continue
            h, w = img.shape[:2]
            items = [(k, *b) for k, b in zip(cl if cl is not None else [], bx if bx is not None else [])
                     if b is not None and len(b) == 4]
            out.append(c.encode(draw_boxes(img, items, w / frame_size[0], h / frame_size[1], names=names)))
        return pd.Series(out, dtype=object)

    return frames.withColumn("annotated", draw.asNondeterministic()(F.col(image), F.col(classes), F.col(boxes)))


def redact_boxes(frames: DataFrame, image: str = "image", boxes: str = "boxes",
                 frame_size=(640, 640)) -> DataFrame:
    """Replaces each decodable frame by one in which all its boxes are black.

    Boxes are in pixels of a ``frame_size`` frame and are scaled onto the image.
    """
    codec = PpmCodec()

    @F.pandas_udf(T.BinaryType())
    def redact(imgs: pd.Series, bxs: pd.Series) -> pd.Series:
        out = []
        for data, found in zip(imgs, bxs):
            img = codec.decode(data)
            out.append(None if img is None else codec.encode(black_out(img, found, frame_size)))
        return pd.Series(out, dtype=object)

    return frames.withColumn(image, redact.asNondeterministic()(F.col(image), F.col(boxes)))


def frame_end(header, size: int) -> int | None:
    """Where the frame with this header ends; None if it is empty or goes beyond ``size`` bytes."""
    sides = [g.lstrip(b"0") for g in header.groups()] if header else [b""]
    if not all(0 < len(side) < 10 for side in sides):
        return None
    end = header.end() + 3 * int(sides[0]) * int(sides[1])
    return end if end <= size else None


class PpmStreamDecoder:
    """A video as a stream of concatenated binary PPM frames (as image pipes write them)."""

    def frames(self, data: bytes) -> Iterator[bytes]:
        """Each frame's bytes as stored, up to the first that cannot be read."""
        pos = 0
        while end := frame_end(PPM_HEADER.match(data, pos), len(data)):
            yield data[pos:end]
            pos = end

    def behind_damage(self, data: bytes) -> Iterator[tuple[int, bytes]]:
        """Place and bytes of each further frame, after the first that cannot be read."""
        pos, damaged = 0, False
        while pos < len(data):
            end = frame_end(PPM_HEADER.match(data, pos), len(data))
            if not end:
                damaged = True
                pos = next((m.start() for m in PPM_HEADER.finditer(data, pos + 1) if frame_end(m, len(data))), len(data))
                continue
            if damaged:
                yield pos, data[pos:end]
            pos = end


VIDEO_FRAMES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("frame_no", T.LongType()),
    T.StructField("image", T.BinaryType())])


def extract_frames(videos: DataFrame, decoder=None, stride: int = 1) -> DataFrame:
    """Every frame of every video in order, stopping at a video's first failed read.

    ``videos`` has ``path`` and ``content`` (as from the ``binaryFile``
    source); videos are decoded in parallel, and a task hands its frames on in
    groups of CHUNK.  With ``stride`` n only frame numbers divisible by n are kept.
    """
    dec = decoder or PpmStreamDecoder()

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows = ((path, k, f) for k, f in enumerate(dec.frames(content or b"")) if k % stride == 0)
                while part := list(islice(rows, CHUNK)):
                    yield pd.DataFrame(part, columns=["path", "frame_no", "image"])

    return videos.select("path", "content").mapInPandas(explode, VIDEO_FRAMES)


def recovered_frames(videos: DataFrame, messages: DataFrame) -> DataFrame:
    """Good frames behind damaged stretches of stored videos, which normal reading loses.

    ``start`` is the frame's place in the file; ``in_topic`` tells whether a
    message holds exactly its bytes under the camera's name.
    """
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, camera, content in zip(b["path"], b["camera"], b["content"]):
                rows = ((path, start, camera, f) for start, f in PpmStreamDecoder().recovered(content or b""))
                while part := list(islice(rows, CHUNK)):
                    yield pd.DataFrame(part, columns=["path", "start", "camera", "value"])

    found = videos.select("path", "camera", "content").mapInPandas(
        explode, "path string, start long, camera string, value binary")
    content = [F.col("camera").cast("binary").alias("key"), F.sha2("value", 256).alias("digest"), F.length("value").alias("size")]
    arrived = messages.where("key is not null and value is not null").select("key", *content[1:]).distinct()
    return (found.select("*", *content).join(arrived.withColumn("_arrived", F.lit(True)), ["key", "digest", "size"], "left")
            .select("path", "start", "camera", "value", F.col("_arrived").isNotNull().alias("in_topic")))


def recovered_frames(videos: DataFrame, messages: DataFrame) -> DataFrame:
    """Good frames behind damaged stretches of stored videos, which normal reading loses.

    ``start`` is the frame's place in the file; ``in_topic`` tells whether a
    message holds exactly its bytes under the camera's name.
    """
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = PpmStreamDecoder()
        for b in batches:
            for path, camera, content in zip(b["path"], b["camera"], b["content"]):
                rows = ((path, start, camera, f) for start, f in decoder.behind_damage(content or b""))
                while part := list(islice(rows, CHUNK)):
                    yield pd.DataFrame(part, columns=["path", "start", "camera", "value"])

    found = videos.select("path", "camera", "content").mapInPandas(
        explode, "path string, start long, camera string, value binary")
    content = [F.sha2("value", 256).alias("digest"), F.length("value").alias("size")]
    arrived = messages.select("key", *content).distinct().withColumn("_arrived", F.lit(True))
    return (found.select("*", F.col("camera").cast("binary").alias("key"), *content)
            .join(arrived, ["key", "digest", "size"], "left")
            .select("path", "start", "camera", "value", F.col("_arrived").isNotNull().alias("in_topic")))


def missing_frames(videos: DataFrame, messages: DataFrame) -> DataFrame:
    """Frames of stored videos (path, camera, started_at, content) that never reached the topic.

    A frame has arrived if a message has the camera's name as key and exactly
    its bytes as value.  Frames that are missing several times for one camera
    are listed once, at their first place.  Payloads are compared by SHA-256 and
    length; pictures are read again for missing frames only.
    """
    frames = extract_frames(videos)
    content = ["key", "digest", "size"]
    prints = lambda c: [F.sha2(c, 256).alias("digest"), F.length(c).alias("size")]
    arrived = messages.select("key", *prints("value")).distinct()
    stored = (frames.select("path", "frame_no", *prints("image"))
              .join(videos.select("path", "started_at", F.col("camera").cast("binary").alias("key")), "path"))
    first = (stored.join(arrived, content, "left_anti").groupBy(*content)
             .agg(F.min(F.struct("started_at", "path", "frame_no")).alias("first")).select("key", "first.*"))
    return (frames.join(first, ["path", "frame_no"])
            .select("path", "frame_no", "started_at", "key", F.col("image").alias("value")))


RANGE_BYTES = 64 << 20
HEADER_BYTES = 64      # longer than any header of a frame that fits into memory


def video_ranges(videos: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Cuts video files (path, length) into ranges of whole frames.

    Only the frame headers are read, by jumping from one to the next, so a file
    of any size costs little memory.  ``frame_no`` is the range's first frame.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, length in zip(b["path"], b["length"]):
                yield pd.DataFrame(_ranges(path, int(length), range_bytes),
                                   columns=["path", "frame_no", "start", "length"])

    return videos.select("path", "length").mapInPandas(scan, "path string, frame_no long, start long, length long")


def _ranges(path: str, size: int, range_bytes: int) -> Iterator[tuple]:
    files, name = file_system(path)
    with files.open_input_file(name) as source:
        first, start, pos, count = 0, 0, 0, 0
        while pos < size:
            end = frame_end(PPM_HEADER.match(source.read_at(HEADER_BYTES, pos)), size - pos)
            if not end:
                break
            if pos > start and pos + end - start > range_bytes:
                yield path, first, start, pos - start
                first, start = count, pos
            pos += end
            count += 1
        if pos > start:
            yield path, first, start, pos - start


def read_videos(spark, path: str, glob: str = "*", stride: int = 1, partitions: int | None = None,
                range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Frames of the video files under ``path``, as ``extract_frames`` gives them.

    A long video is read by several tasks, each of which holds one range.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "length"))
    count = partitions or spark.sparkContext.defaultParallelism
    ranges = video_ranges(files.repartition(count, "path"), range_bytes).repartition(count, "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = PpmStreamDecoder()
        for b in batches:
            for name, first, start, length in b.itertuples(index=False):
                filesystem, inner = file_system(name)
                with filesystem.open_input_file(inner) as source:
                    data = source.read_at(int(length), int(start))
                rows = ((name, k, f) for k, f in enumerate(decoder.frames(data), int(first)) if k % stride == 0)
                while part := list(islice(rows, CHUNK)):
                    yield pd.DataFrame(part, columns=["path", "frame_no", "image"])

    return ranges.mapInPandas(read, VIDEO_FRAMES)


def file_system(path: str) -> tuple[FileSystem, str]:
    """File system and inner path of a file that Spark has listed."""
    return FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
