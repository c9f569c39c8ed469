"""Topic-health operators on made-up messages, with orders cut into many small blocks."""

from __future__ import annotations

import datetime as dt

import pytest

from roadwatch.operators import sequence, topics

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
          "timestampType int")
T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def msgs(spark, rows):
    # Made-up frame-topic messages for the test: (key, partition, offset, seconds after T0).
    data = [(k, b"v", "camera_frames", p, o, T0 + dt.timedelta(seconds=s), 0) for k, p, o, s in rows]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_SIZE", 4)
    for name in ("number_in_order", "prior_max", "previous_in_order"):
        fn = getattr(sequence, name)
        defaults = list(fn.__defaults__)
        defaults[-1] = 4
        monkeypatch.setattr(fn, "__defaults__", tuple(defaults))


def test_offset_gaps_across_blocks(spark, small_blocks):
    offsets = [0, 1, 2, 7, 8, 20, 21, 22, 23, 24, 40]
    df = msgs(spark, [(b"cam-a", 0, o, o) for o in offsets] + [(b"cam-b", 1, o, o) for o in range(6)])
    got = sorted(tuple(r) for r in topics.offset_gaps(df).collect())
    assert got == [(0, 3, 6, 4), (0, 9, 19, 11), (0, 25, 39, 15)]


def test_late_frames_see_earlier_blocks(spark, small_blocks):
    # Offset 9 is captured 17 minutes before offset 8 (late); offset 10 only 30 s before it (not late).
    secs = {o: 60 * o for o in range(12)}
    secs[9] = 60 * 1 - 600
    secs[10] = 60 * 8 - 30
    df = msgs(spark, [(b"cam-a", 0, o, s) for o, s in secs.items()])
    late = {r.offset: r.lateness_s for r in topics.late_frames(df).collect()}
    assert late == {9: pytest.approx(60 * 8 - (60 - 600))}


def test_sessions_cross_hour_buckets(spark):
    # Sessions split at silences over 300 s; one session spans an hour boundary.
    secs = [0, 100, 250, 3500, 3700, 3900, 5000, 5000, 9000]
    df = msgs(spark, [(b"cam-a", 0, i, s) for i, s in enumerate(secs)] + [(b"frame", 0, 99, 0), (None, 0, 98, 0)])
    got = sorted((r.start, r.end, r.messages) for r in topics.camera_uptime_sessions(df).collect())
    at = lambda s: T0 + dt.timedelta(seconds=s)
    assert got == [(at(0), at(250), 3), (at(3500), at(3900), 3), (at(5000), at(5000), 2), (at(9000), at(9000), 1)]
