"""How flags, keys and images travel between jobs: bytes and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes appended to the payload of a flagged result message.
MARKER = b"|violation"
# Key written by the original single-camera producer instead of a camera name.
LEGACY_KEY = b"frame"


def key_text(key: Column) -> Column:
    """Message key decoded as UTF-8; null stays null."""
    return key.cast("string")


def ends_with_marker(value: Column) -> Column:
    """True when the payload ends with the marker; false for null payloads."""
    n = len(MARKER)
    return F.coalesce((F.length(value) >= n) & (F.substring(value, -n, n) == F.lit(MARKER)),
                      F.lit(False))


def strip_marker(value: Column) -> Column:
    """Payload without a trailing marker; other payloads unchanged."""
    n = len(MARKER)
    return F.when(ends_with_marker(value), F.substring(value, F.lit(1), F.length(value) - n)
                  ).otherwise(value)


def tag(value: Column, flagged: Column) -> Column:
    """Append the marker to flagged payloads; null payloads stay null."""
    return F.when(F.coalesce(flagged, F.lit(False)), F.concat(value, F.lit(MARKER))).otherwise(value)


def marker_inside(value: Column) -> Column:
    """True when the marker starts anywhere other than the last ``len(MARKER)`` bytes."""
    n = len(MARKER)
    text = F.decode(value, "ISO-8859-1")
    first = F.locate(MARKER.decode("ascii"), text)
    return F.coalesce((first > 0) & (first != F.length(value) - (n - 1)), F.lit(False))


def base64_text(data: Column) -> Column:
    """Standard base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(data), "[\r\n]", "")


def position_id(topic: Column, partition: Column, offset: Column) -> Column:
    """``topic:partition:offset``, the identity of a message."""
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))
