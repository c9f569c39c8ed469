"""Axis-aligned box geometry as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def area(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return (x2 - x1) * (y2 - y1)


def intersection(a: tuple, b: tuple) -> Column:
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    w = F.greatest(F.lit(0.0), F.least(ax2, bx2) - F.greatest(ax1, bx1))
    h = F.greatest(F.lit(0.0), F.least(ay2, by2) - F.greatest(ay1, by1))
    return w * h


def iou(a: tuple, b: tuple) -> Column:
    """Intersection over union; null when the union is zero."""
    inter = intersection(a, b)
    union = area(*a) + area(*b) - inter
    return F.when(union != 0, inter / union)
