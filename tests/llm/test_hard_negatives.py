"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from roadwatch.llm import hard_negatives
from roadwatch.llm.hard_negatives import Rule
from roadwatch.llm.tables import written

SCHEMA = "id long, vec array<float>, label int, anchor string, position int"


def expected(rows, rule):
    sound = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, *_ in rows
             if i is not None and v is not None and y is not None
             and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, v, y in sound:
        if i % 5:
            continue
        others = sorted((-score(v, w), j, z) for j, w, z in sound if j != i)
        for best, positive, _ in [o for o in others if o[2] == y][:rule.positives]:
            fits = [(j, -s) for s, j, z in others
                    if z != y and -rule.low * best <= -100 * s <= -rule.high * best]
            found += [(i, positive, k + 1, j, -best, s) for k, (j, s) in enumerate(fits[:rule.negatives])]
    return sorted(found)


def test_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in {"BLOCK_ROWS": 16, "ZONES": 3, "ANCHORS": 8, "MIN_ANCHORS": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(3)
    near = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.1) for x in near[k % 4]], rng.randrange(3), "x", k) for k in range(200)]
    rows += [(200 + k, near[0], k % 2, "x", 0) for k in range(40)]          # equal vectors: ties
    rows += [(300, None, 1, "x", 0), (305, near[1], None, "x", 0), (310, [0.1, None], 1, "x", 0),
             (315, [0.1, float("nan")], 1, "x", 0), (320, [float("inf")], 1, "x", 0),
             (325, [0.5, 0.5], 1, "x", 0), (330, [], 1, "x", 0), (None, near[2], 1, "x", 0),
             (335, [900.0] * 6, 9, "x", 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for rule in (Rule(), Rule(positives=2, negatives=4, low=0, high=100)):
        found = hard_negatives.mine(df, "id", "vec", "label", F.expr("id % 5 = 0"), rule).collect()
        assert sorted(map(tuple, found)) == expected(rows, rule)
    assert hard_negatives.mine(df.limit(0), "id", "vec", "label", F.lit(True)).count() == 0


def test_curve_goes_from_cell_to_neighbouring_cell():
    side = 1 << hard_negatives.CURVE_BITS
    for dimensions in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(side)] * dimensions), -1).reshape(-1, dimensions)
        position = hard_negatives.curve(cells * 2 - side + 1, side)
        order = cells[sorted(range(len(cells)), key=position.__getitem__)]
        assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_only_promising_blocks_are_read(spark, monkeypatch):
    """Anchors of one cluster read few of the blocks that other clusters fill."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.choice([-0.5, 0.5], (16, 12)), 64, axis=0)
    rows = [(k, [float(x) for x in v], k % 2) for k, v in
            enumerate(centres + rng.normal(0, 0.02, centres.shape))]
    placed = hard_negatives.place(spark.createDataFrame(rows, "id long, vector array<double>, label long")
                                  .selectExpr("id", "label", "true as anchor", "vector"), 12, 300)
    zones = written(hard_negatives.store_blocks(placed, 12, 2), "zones")
    search = hard_negatives.Search(zones.inputFiles()[0].rpartition("/")[0], 12, 300)
    read, reading = [], search.read
    search.read = lambda *a: read.append(a[:2]) or reading(*a)
    points = np.floor(256 * np.array([rows[k][1] for k in range(10)])).astype(np.int32)
    found = search.mine(np.arange(10), np.arange(10) % 2, points, Rule(low=90, high=100))
    assert len(found[0]) and len(read) < zones.count()  # two searches, so twice as many at most
