"""Declared schemas of the inputs and of the nested detection record."""

from pyspark.sql import types as T

# Layout of a message read from a topic (the Kafka source's fixed columns).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Detector output per frame: parallel arrays in the detector's order.
DETECTIONS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("class_id", T.ArrayType(T.IntegerType())),
    T.StructField("confidence", T.ArrayType(T.DoubleType())),
    T.StructField("xyxy", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

DET_STRUCT = T.StructType([
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()),
    T.StructField("y2", T.DoubleType()),
])

DETS_TYPE = T.ArrayType(DET_STRUCT)

POSITION = ["topic", "partition", "offset"]
