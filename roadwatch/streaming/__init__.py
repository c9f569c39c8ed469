"""Structured Streaming jobs.

Each job follows a topic (Kafka, or a folder of messages in the topic
layout), keeps its progress and state in a checkpoint, and writes to
sinks that are exactly-once: Spark's file sink, or ``foreachBatch``
writers keyed by batch id that skip batches already committed.
"""
