"""Frame decoding, the trailing marker and base64 documents on made-up payloads."""

from __future__ import annotations

import base64

import pytest
from pyspark.sql import functions as F

from roadwatch.functions import frames as ppm
from roadwatch.functions import wire
from roadwatch.operators import evidence, messages, topics


def ppm_frame(w=2, h=2, extra=b""):
    return f"P6\n{w} {h}\n255\n".encode() + bytes(range(w * h * 3)) + extra


# Made-up payloads for the test: null, empty, random bytes, cut and malformed headers.
CASES = [
    (None, False, "null"), (b"", False, "empty"), (b"\x00\xffgarbage", False, "header"),
    (b"P6\n2 2\n25", False, "header"), (b"P6\n0 2\n255\n", False, "header"),
    (b"P6\n2 2\n255\n" + b"x" * 11, False, "short"), (ppm_frame(), True, None),
    (ppm_frame(extra=b"tail"), True, None), (b"P6\n99999999999999999999 2\n255\nab", False, "short"),
    (b"P6\n" + b"0" * 70 + b"2 2\n255\n" + b"x" * 12, True, None),
]


def test_frame_checks(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CASES], "value binary")
    got = df.select(ppm.frame_decodes(F.col("value")).alias("ok"), ppm.frame_problem(F.col("value")).alias("why"),
                    ppm.frame_width(F.col("value")).alias("w")).collect()
    assert [(r.ok, r.why) for r in got] == [(ok, why) for _, ok, why in CASES]
    assert [r.w for r in got][6] == 2


def test_tag_untag_round_trip_and_marker_kinds(spark):
    f = ppm_frame()
    # Made-up result messages: flagged, clear, marker only inside, inside and at the end,
    # cut frame with a marker, null payload.
    rows = [(b"cam-a", f + wire.MARKER, 0), (b"cam-a", f, 1), (b"frame", f[:5] + wire.MARKER + f[5:], 2),
            (None, f[:5] + wire.MARKER + f[5:] + wire.MARKER, 3), (b"cam-b", f[:10] + wire.MARKER, 4),
            (b"cam-b", None, 5)]
    df = spark.createDataFrame([(k, v, "flagged_results", 0, o) for k, v, o in rows],
                               "key binary, value binary, topic string, partition int, offset long")
    u = {r.offset: r for r in topics.untag_results(df).collect()}
    assert u[0].is_violation and u[0].image == f and u[0].is_valid
    assert not u[1].is_violation and u[1].image == f
    assert not u[2].is_violation and not u[2].is_valid
    assert u[3].is_violation and u[3].image == f[:5] + wire.MARKER + f[5:]
    assert u[5].image is None and u[5].is_violation is False and u[3].key is None
    kinds = {r.offset: r.kind for r in topics.result_marker_anomalies(df).collect()}
    assert kinds == {2: "inner_only", 3: "inner_and_end", 4: "cut_flagged"}
    retag = df.select("offset", wire.tag(wire.strip_marker(F.col("value")), wire.ends_with_marker(F.col("value"))).alias("v"))
    assert {r.offset: r.v for r in retag.collect()} == {o: v for _, v, o in rows}


def test_base64_documents_have_no_breaks(spark):
    f = ppm_frame(8, 8)
    df = spark.createDataFrame([(b"cam", f, "camera_frames", 1, 7, None, 0)] * 2,
                               "key binary, value binary, topic string, partition int, offset long, "
                               "timestamp timestamp, timestampType int")
    (r,) = messages.evidence_records(df).collect()
    assert "\n" not in r.frame and base64.b64decode(r.frame) == f
    assert r.doc == '{"frame_id":"camera_frames:1:7","frame":"%s"}' % r.frame


def test_evidence_decode_check(spark):
    good = base64.b64encode(ppm_frame(20, 2)).decode()
    broken = "\r\n".join(good[i:i + 76] for i in range(0, len(good), 76))
    rows = [("a", good), ("b", broken), ("c", good[:-8]), ("d", "not base64!"), ("e", "")]
    df = spark.createDataFrame(rows, "doc_id string, frame string")
    got = {r.doc_id: (r.has_breaks, r.decodes, r.width) for r in evidence.evidence_decode_check(df).collect()}
    assert got == {"a": (False, True, 20), "b": (True, True, 20), "c": (False, False, None),
                   "d": (False, False, None), "e": (False, False, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validity_agrees_with_plain_python(spark, data_dir, scale):
    import pyarrow.parquet as pq
    from tests import brute
    rows = pq.read_table(f"{data_dir}/{scale}/frame_messages.parquet").to_pylist()
    want = {(r["partition"], r["offset"]): brute.decodes(r["value"]) for r in rows}
    got = messages.validate_frames(spark.read.parquet(f"{data_dir}/{scale}/frame_messages.parquet")).collect()
    assert {(r.partition, r.offset): r.is_valid for r in got} == want
