"""Declared schemas of every relation the lake reads or writes.

Schemas are fixed, never inferred: a declared schema lets an empty zone
folder read back as an empty DataFrame and keeps partition columns typed.
"""

from pyspark.sql import types as T

# Topic records as the stream connector delivers them.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON reading carried in a record's value; timestamp is epoch milliseconds.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("anomaly", T.BooleanType()),
])
PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

RAW_SCHEMA = T.StructType([
    T.StructField("raw_json", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])
RAW_PARTITIONS = ["year", "month", "day", "hour"]

CURATED_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("source", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]
CURATED_PARTITIONS = ["sensor_type", "year", "month", "day"]

CONSUMPTION_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("observation_count", T.LongType()),
    T.StructField("anomaly_count", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])
CONSUMPTION_COLUMNS = [f.name for f in CONSUMPTION_SCHEMA.fields]
CONSUMPTION_PARTITIONS = ["sensor_type", "year", "month"]

RULES_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("valid_min", T.DoubleType()),
    T.StructField("valid_max", T.DoubleType()),
    T.StructField("anomaly_below", T.DoubleType()),
    T.StructField("anomaly_above", T.DoubleType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A wire reading with its request id, as produced from accepted submissions.
WIRE_COLUMNS = ["sensor", "value", "unit", "timestamp", "source", "anomaly"]

WITHDRAWAL_SCHEMA = T.StructType([
    T.StructField("withdrawn_source", T.StringType()),
    T.StructField("since", T.TimestampType()),
    T.StructField("until", T.TimestampType()),
])
