"""Per-frame pixel helpers used inside Arrow-batched UDFs.

Codecs turn payload bytes into ``(h, w, 3)`` uint8 RGB arrays and back.
Only small, dependency-free codecs live here: binary PPM (the frame
topic's payload) and PNG output.  A JPEG codec can be plugged in by any
object with the same ``decode``/``encode`` methods.
"""

from __future__ import annotations

import colorsys
import re
import struct
import zlib
from functools import lru_cache

import numpy as np

PPM_HEADER = re.compile(rb"P6\n([0-9]+) ([0-9]+)\n255\n")


class PpmCodec:
    """Binary PPM (P6, maxval 255)."""

    name = "ppm"

    def decode(self, data: bytes | None) -> np.ndarray | None:
        if not data:
            return None
        m = PPM_HEADER.match(data)
        if not m:
            return None
        w, h = int(m.group(1)), int(m.group(2))
        n = w * h * 3
        if w <= 0 or h <= 0 or len(data) - m.end() < n:
            return None
        return np.frombuffer(data, dtype=np.uint8, count=n, offset=m.end()).reshape(h, w, 3)

    def encode(self, img: np.ndarray, quality: int | None = None) -> bytes:
        h, w = img.shape[:2]
        return f"P6\n{w} {h}\n255\n".encode() + np.ascontiguousarray(img, dtype=np.uint8).tobytes()


class PngCodec:
    """8-bit RGB PNG; ``quality`` 0..100 sets the deflate effort (the image is lossless)."""

    name = "png"

    def encode(self, img: np.ndarray, quality: int | None = 90) -> bytes:
        return self._encode(img, np.ones(len(img), np.int64), quality)

    def encode_stretched(self, img: np.ndarray, width: int, height: int, quality: int | None = 90) -> bytes:
        """The same bytes as ``encode(stretch(img, width, height), quality)``.

        Rows that stretching repeats are neither built nor compressed again, so
        the effort follows the size of the image that is given.
        """
        h = len(img)
        if h >= height:
            return self.encode(stretch(img, width, height), quality)
        return self._encode(stretch(img, width, h), np.bincount(np.arange(height) * h // height), quality)

    def _encode(self, img: np.ndarray, times: np.ndarray, quality: int | None) -> bytes:
        """An image whose rows are repeated so many times."""
        h, w = img.shape[:2]
        pixels = np.ascontiguousarray(img, np.uint8).reshape(h, w * 3)
        first = np.flatnonzero(np.concatenate([[True], (pixels[1:] != pixels[:-1]).any(axis=1)]))
        times = np.add.reduceat(times, first).tolist()
        rows = np.zeros((len(first), w * 3 + 1), np.uint8)
        rows[:, 1:] = pixels[first]
        # Lossless, so quality sets the deflate effort: 90 -> 6; beyond that
        # the output no longer shrinks for stretched frames.
        level = max(1, min(9, round((quality if quality is not None else 90) / 15)))
        deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
        body, check = [b"\x78\x9c"], 1
        for row, n in zip(rows, times):
            body.append(deflate.compress(row))
            check = zlib.adler32(row, check)
            if n > 1:
                # After a full flush nothing refers back, so a ready-made piece fits in between.
                body += [deflate.flush(zlib.Z_FULL_FLUSH), repeats(len(row), n - 1)]
                check = adler_of_repeats(check, len(row), n - 1)
        body += [deflate.flush(), struct.pack(">I", check)]

        def chunk(kind: bytes, body: bytes) -> bytes:
            return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

        return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, sum(times), 8, 2, 0, 0, 0))
                + chunk(b"IDAT", b"".join(body)) + chunk(b"IEND", b""))

    def decode(self, data: bytes | None) -> np.ndarray | None:
        """Decode PNGs written by ``encode`` (8-bit RGB, filter types None and Up)."""
        if not data or not data.startswith(b"\x89PNG\r\n\x1a\n"):
            return None
        pos, idat, w, h = 8, b"", 0, 0
        while pos + 8 <= len(data):
            (n,), kind = struct.unpack(">I", data[pos:pos + 4]), data[pos + 4:pos + 8]
            body = data[pos + 8:pos + 8 + n]
            if kind == b"IHDR":
                w, h, depth, colour = struct.unpack(">IIBB", body[:10])
                if depth != 8 or colour != 2:
                    return None
            elif kind == b"IDAT":
                idat += body
            pos += 12 + n
        raw = np.frombuffer(zlib.decompress(idat), np.uint8).reshape(h, w * 3 + 1)
        out = np.empty((h, w * 3), np.uint8)
        for y in range(h):
            kind, line = raw[y, 0], raw[y, 1:]
            if kind == 0:
                out[y] = line
            elif kind == 2 and y > 0:
                out[y] = line + out[y - 1]
            else:
                return None
        return out.reshape(h, w, 3)


@lru_cache(maxsize=1024)
def repeats(size: int, count: int) -> bytes:
    """Deflated PNG rows of ``size`` bytes that equal the row above: filter "Up" and zeros."""
    deflate = zlib.compressobj(9, zlib.DEFLATED, -15)
    return deflate.compress((b"\2" + bytes(size - 1)) * count) + deflate.flush(zlib.Z_FULL_FLUSH)


def adler_of_repeats(check: int, size: int, count: int) -> int:
    """Adler-32 after such rows: each adds 2 to the low sum, and that sum ``size`` times to the high one."""
    low, high = check & 0xFFFF, check >> 16
    high += size * (count * low + count * (count + 1))
    return high % 65521 << 16 | (low + 2 * count) % 65521


def stretch(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """Nearest-neighbour resize to exactly ``width x height``, ignoring the aspect ratio."""
    h, w = img.shape[:2]
    ys = (np.arange(height) * h) // height
    xs = (np.arange(width) * w) // width
    return np.take(np.take(img, ys, axis=0), xs, axis=1)


def class_colour(class_id: int) -> tuple[int, int, int]:
    """A fixed, distinct colour per class id, drawn from a golden-ratio hue walk."""
    hue = (class_id * 0.618033988749895) % 1.0
    return tuple(int(round(v * 255)) for v in colorsys.hsv_to_rgb(hue, 0.9, 0.95))


# Characters three pixels wide and five high, side by side.  A space is drawn as the last one.
GLYPHS = "0123456789abcdefghijklmnopqrstuvwxyz_"
FONT = (
    "###  #  ### ### # # ### ### ### ### ###  #  ##   ## ##  ### ###  ## # # ###   # # # #   # # ##   #  ##   #  ##   ## ### # # # # # # # # # # ###    ",
    "# # ##    #   # # # #   #     # # # # # # # # # #   # # #   #   #   # #  #    # # # #   ### # # # # # # # # # # #    #  # # # # # # # # # #   #    ",
    "# #  #  ### ### ### ### ###   # ### ### ### ##  #   # # ##  ##  # # ###  #    # ##  #   ### # # # # ##  # # ##   #   #  # # # # ###  #   #   #     ",
    "# #  #  #     #   #   # # #   # # #   # # # # # #   # # #   #   # # # #  #  # # # # #   # # # # # # #    #  # #   #  #  # # # # ### # #  #  #      ",
    "### ### ### ###   # ### ###   # ### ### # # ##   ## ##  ### #    ## # # ###  #  # # ### # # # #  #  #     # # # ##   #  ###  #  # # # #  #  ### ###",
)


@lru_cache(maxsize=1024)
def label(text: str) -> np.ndarray:
    """Text in small letters, with a border of one pixel; true where there is ink.

    Characters without a glyph, and spaces, are drawn as an underscore.
    """
    font = np.array([[c == "#" for c in row + " "] for row in FONT])
    places = [GLYPHS.find(c) % len(GLYPHS) for c in text.lower()]
    letters = [np.pad(font[:, 4 * k:4 * k + 3], ((1, 1), (1, 0))) for k in places]
    return np.pad(np.hstack(letters), ((0, 0), (0, 1))) if letters else np.zeros((7, 1), bool)


def black_out(img: np.ndarray, boxes, frame_size: tuple[int, int]) -> np.ndarray:
    """A copy in which every pixel that a box touches is black.

    ``boxes`` holds ``(x1, y1, x2, y2)`` in pixels of a ``frame_size`` frame.
    """
    out = np.array(img, dtype=np.uint8, copy=True)
    h, w = out.shape[:2]
    for x1, y1, x2, y2 in boxes:
        (left, right), (top, bottom) = (sorted((a * side / full, b * side / full)) for a, b, side, full in (
            (x1, x2, w, frame_size[0]), (y1, y2, h, frame_size[1])))
        if left < right and top < bottom:
            rows, columns = (slice(int(np.clip(np.floor(a), 0, side)), int(np.clip(np.ceil(b), 0, side)))
                             for a, b, side in ((top, bottom, h), (left, right, w)))
            out[rows, columns] = 0
    return out


def draw_boxes(img: np.ndarray, boxes, scale_x: float = 1.0, scale_y: float = 1.0,
               thickness: int = 1, names: dict[int, str] | None = None) -> np.ndarray:
    """Draw every box outline, then its class name in black on a filled tag at the top-left corner.

    ``boxes`` holds ``(class_id, x1, y1, x2, y2)`` in detector pixels; the
    scales map them onto this image.  A class without a name shows its id.
    """
    out = np.array(img, dtype=np.uint8, copy=True)
    h, w = out.shape[:2]
    placed = []
    for cls, x1, y1, x2, y2 in boxes:
        if None in (cls, x1, y1, x2, y2):
            continue
        a = int(np.clip(np.floor(x1 * scale_x), 0, w - 1)), int(np.clip(np.floor(y1 * scale_y), 0, h - 1))
        b = int(np.clip(np.ceil(x2 * scale_x) - 1, 0, w - 1)), int(np.clip(np.ceil(y2 * scale_y) - 1, 0, h - 1))
        colour = class_colour(int(cls))
        for t in range(thickness):
            out[a[1] + t if a[1] + t < h else h - 1, a[0]:b[0] + 1] = colour
            out[max(b[1] - t, 0), a[0]:b[0] + 1] = colour
            out[a[1]:b[1] + 1, a[0] + t if a[0] + t < w else w - 1] = colour
            out[a[1]:b[1] + 1, max(b[0] - t, 0)] = colour
        placed.append((a, colour, label((names or {}).get(int(cls), str(int(cls))))))
    for (x, y), colour, ink in placed:
        tag = out[y:y + ink.shape[0], x:x + ink.shape[1]]
        tag[:] = colour
        tag[ink[:tag.shape[0], :tag.shape[1]]] = 0
    return out
