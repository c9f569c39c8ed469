"""Topic folders: write key and value only, replay bounded or as a stream, same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadwatch.operators import messages
from roadwatch.sources import topics
from roadwatch.streaming import jobs


def test_publish_then_replay_and_follow(spark, data_dir, scratch):
    fm = spark.read.parquet(f"{data_dir}/sf0.01/frame_messages.parquet")
    out = messages.publish_frames(fm)
    target = f"{scratch}/topic"
    topics.write_topic(out, "parquet", {"path": target})
    written = spark.read.parquet(target)
    assert written.columns == ["key", "value"]
    want = Counter((r.key, r.value) for r in out.collect())
    assert Counter((r.key, r.value) for r in written.collect()) == want
    # A folder in the topic layout replays the same way bounded and live.
    layout = (written.withColumn("topic", F.lit("camera_frames")).withColumn("partition", F.lit(0))
              .withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
              .withColumn("timestampType", F.lit(0)))
    layout.write.parquet(f"{scratch}/layout")
    bounded = topics.read_topic(spark, "parquet", {"path": f"{scratch}/layout"})
    live = topics.read_topic(spark, "parquet", {"path": f"{scratch}/layout"}, stream=True)
    jobs.run_to_end(live.writeStream.format("parquet"), f"{scratch}/ck", f"{scratch}/followed")
    followed = spark.read.parquet(f"{scratch}/followed")
    assert Counter(tuple(r) for r in bounded.select("key", "value", "offset").collect()) == \
        Counter(tuple(r) for r in followed.select("key", "value", "offset").collect())
    assert sum(want.values()) == bounded.count()


def test_replay_twice_gives_same_rows(spark, data_dir):
    path = f"{data_dir}/sf0.01/result_messages.parquet"
    a = topics.read_topic(spark, "parquet", {"path": path})
    b = topics.read_topic(spark, "parquet", {"path": path})
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
