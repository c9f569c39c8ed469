"""Frame payload checks as native Column expressions.

A frame payload is a binary PPM image: the ASCII header ``P6\\n<w> <h>\\n255\\n``
followed by ``w*h*3`` RGB bytes.  It decodes when the header is exactly
that, ``w`` and ``h`` are positive and at least ``w*h*3`` bytes follow
(extra bytes are ignored).  Everything here stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header grammar of a binary PPM frame: magic, width, height, maxval 255.
HEADER_PATTERN = "^P6\n([0-9]+) ([0-9]+)\n255\n"
# Header bytes read at first; only a header that is unfinished there (its numbers
# may be padded with zeros) is read from the whole payload.
HEADER_WINDOW = 64
UNFINISHED = r"^P6\n[0-9]*( [0-9]*(\n[0-9]*)?)?\z"


def _head(payload: Column) -> Column:
    # ISO-8859-1 maps every byte to one character, so character positions
    # equal byte positions and arbitrary bytes never fail to decode.
    head = F.decode(F.substring(payload, 1, HEADER_WINDOW), "ISO-8859-1")
    return F.when(head.rlike(UNFINISHED), F.decode(payload, "ISO-8859-1")).otherwise(head)


def _parts(payload: Column) -> dict[str, Column]:
    # One regular-expression match per row; the fields come from splitting it.
    header = F.regexp_extract(_head(payload), HEADER_PATTERN, 0)
    fields = F.split(header, "[ \n]")
    sides = [F.try_element_at(fields, F.lit(k)) for k in (2, 3)]
    width, height = (side.try_cast("bigint") for side in sides)
    header_len = F.length(header)
    body = F.length(payload) - header_len
    # Positive, even where the number is too large for a bigint: then nothing fits.
    has_header = (header_len > 0) & sides[0].rlike("[1-9]") & sides[1].rlike("[1-9]")
    # Compare one factor at a time so that absurd header values never overflow.
    fits = (width <= body) & (height <= body) & (width * height * 3 <= body)
    return {"width": width, "height": height, "has_header": has_header, "fits": fits}


def frame_decodes(payload: Column) -> Column:
    """True when the payload is a complete frame; false for null or bad bytes."""
    p = _parts(payload)
    return F.coalesce(p["has_header"] & p["fits"], F.lit(False))


def frame_width(payload: Column) -> Column:
    """Width from the header of a decodable frame, else null."""
    p = _parts(payload)
    return F.when(frame_decodes(payload), p["width"].cast("int"))


def frame_height(payload: Column) -> Column:
    """Height from the header of a decodable frame, else null."""
    p = _parts(payload)
    return F.when(frame_decodes(payload), p["height"].cast("int"))


def frame_problem(payload: Column) -> Column:
    """Why a payload does not decode: null, empty, header or short; null if it decodes."""
    p = _parts(payload)
    return (F.when(payload.isNull(), F.lit("null"))
            .when(F.length(payload) == 0, F.lit("empty"))
            .when(~F.coalesce(p["has_header"], F.lit(False)), F.lit("header"))
            .when(~F.coalesce(p["fits"], F.lit(False)), F.lit("short")))
