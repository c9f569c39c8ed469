"""Stream state: every message counts once in any order, and the state stays small."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from roadwatch.schemas import DETECTIONS_SCHEMA, TOPIC_SCHEMA
from roadwatch.streaming import state

START = datetime(2024, 5, 1)


def test_places_count_once_and_full_blocks_shrink():
    seen, fresh = state.new_offsets(None, np.array([3, 3, 5]), 8)
    assert fresh.tolist() == [True, False, True] and len(seen) == 1
    seen, fresh = state.new_offsets(seen, np.array([5, 0, 1, 2, 4, 6, 7]), 8)
    assert fresh.tolist() == [False] + [True] * 6 and seen == state.FULL
    assert not state.new_offsets(seen, np.arange(8), 8)[1].any()


@pytest.fixture()
def run(spark, scratch):
    """Runs a stream over folders to the end; returns its rows and the state size after each batch."""
    def go(name, stream):
        query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/{name}-checkpoint")
                 .trigger(availableNow=True).start(f"{scratch}/{name}"))
        query.awaitTermination()
        sizes = [(p["stateOperators"][0]["numRowsTotal"], p["stateOperators"][0]["memoryUsedBytes"])
                 for p in query.recentProgress if p["stateOperators"]]
        return spark.read.schema(stream.schema).parquet(f"{scratch}/{name}").collect(), sizes
    return go


def write_batches(spark, rows, schema, folder, batches):
    """Rows in any order over as many files, with every tenth row written twice."""
    rng = random.Random(4)
    rows = rows + rows[::10]
    rng.shuffle(rows)
    for k in range(batches):
        spark.createDataFrame(rows[k::batches], schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_copies_are_dropped_with_level_state(spark, scratch, run):
    rows = [(b"cam", b"%d" % n, "frames", n % 2, n // 2, START + timedelta(seconds=n), 0) for n in range(4000)]
    stream = write_batches(spark, rows, TOPIC_SCHEMA, f"{scratch}/topic", 5)
    found, sizes = run("once", state.first_copies(stream.drop("timestampType")))
    assert Counter((r.partition, r.offset, bytes(r.value)) for r in found) == Counter((r[3], r[4], r[1]) for r in rows)
    blocks = 2 * -(-2000 // state.PAYLOAD_BLOCK)
    assert len(sizes) >= 5 and {n for n, _ in sizes} == {blocks}


def test_late_detections_match_and_leave_no_rows(spark, scratch, run):
    frames = [(b"cam", b"x", "frames", 0, n, START + timedelta(seconds=n), 0) for n in range(3000)]
    scores = [("frames", 0, n, None if n % 50 == 1 else [n % 9, 0], None, None) for n in range(0, 3200) if n % 30]
    messages = write_batches(spark, frames, TOPIC_SCHEMA, f"{scratch}/frames", 3)
    detections = write_batches(spark, scores, DETECTIONS_SCHEMA, f"{scratch}/scores", 6)
    halves = messages.selectExpr("topic", "partition", "offset", "string(key) as camera", "timestamp as ts", "true as decodes")
    found, sizes = run("matched", state.match_detections(halves, detections))
    wanted = {n: c for _, _, n, c, _, _ in scores if n < 3000}
    assert {r.offset: r.class_id for r in found} == wanted and len(found) == len(wanted)
    assert all(r.ts == START + timedelta(seconds=r.offset) and r.camera == "cam" and r.decodes for r in found)
    assert {n for n, _ in sizes} == {2}
