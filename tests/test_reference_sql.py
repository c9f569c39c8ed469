"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from roadwatch.plans import frames, labels, reference_sql, stills, training
from roadwatch.streaming import jobs
from tests.compare import duck_bag, duck_views, spark_bag

TABLES = ["frame_messages", "frame_detections", "result_messages", "evidence_docs",
          "annotation_files", "still_predictions", "run_files", "class_names"]
SQL = reference_sql()


# Jobs whose function is named for how it runs rather than for what it returns.
RENAMED = {"evidence_consumer": "evidence_consumer_stream"}


def job(name):
    name = RENAMED.get(name, name)
    for mod in (frames, labels, stills, training, jobs):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = job(name)(spark, root)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, root, TABLES)
    got = spark_bag(df)
    want = duck_bag(con, SQL[name], df.columns)
    assert sum(got.values()) == sum(want.values())
    assert got == want
