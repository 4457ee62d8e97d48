"""Writers: how many tasks write a folder, CSV fields, and the topic's connection options."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lakewatch.operators.reports import sensor_profile
from lakewatch.schemas import CURATED_SCHEMA, RAW_PARTITIONS
from lakewatch.sources.lake import read_raw
from lakewatch.sources.records import KafkaTopic
from lakewatch.sources.sinks import export_csv, write_curated, write_partitioned, write_raw


def files_below(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_large_folder_without_event_time_gets_several_stream_writers(spark):
    root = tempfile.mkdtemp(prefix="writers-")
    rows = spark.range(60_000).select(
        F.lit("temperature").alias("sensor_type"), F.rand(1).alias("value"), F.lit("C").alias("unit"),
        F.lit(None).cast("timestamp").alias("event_time"), F.lit(False).alias("is_anomaly"),
        F.sha2(F.col("id").cast("string"), 256).alias("source"),
        *(F.lit(None).cast("int").alias(c) for c in ("year", "month", "day")))
    rows.select(*CURATED_SCHEMA.fieldNames()).write.parquet(f"{root}/in")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        stream = spark.readStream.schema(CURATED_SCHEMA).parquet(f"{root}/in")
        write_curated(stream, f"{root}/zone", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(files_below(f"{root}/zone/sensor_type=temperature")) > 2
    assert spark.read.parquet(f"{root}/zone").count() == 60_000


def test_raw_zone_files_are_compressed(spark, tmp_path):
    readings = spark.range(50).selectExpr("'{}' AS raw_json", "TIMESTAMP '2026-01-01' AS ingestion_ts", "2026 AS year", "1 AS month", "1 AS day", "0 AS hour")
    readings.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(readings.schema).parquet(f"{tmp_path}/in")
    write_raw(stream, f"{tmp_path}/streamed", f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
    write_partitioned(readings, f"{tmp_path}/written", RAW_PARTITIONS, fmt="json")
    for zone in (f"{tmp_path}/streamed", f"{tmp_path}/written"):
        assert files_below(zone) and all(f.endswith(".json.gz") for f in files_below(zone))
        assert read_raw(spark, zone).count() == 50


def test_export_replaces_the_folder_and_leaves_null_fields_empty(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/profile"
    one = [("temperature", 20.5, "C", dt.datetime(2026, 1, 1), False, "s", 2026, 1, 1)]
    readings = spark.createDataFrame(one, "sensor_type string, value double, unit string, event_time timestamp, "
                                          "is_anomaly boolean, source string, year int, month int, day int")
    export_csv(spark.range(5).toDF("old"), out)
    export_csv(sensor_profile(readings), out)  # one reading has no sample deviation
    lines = [line for f in files_below(out) if f.endswith(".csv") for line in open(f).read().splitlines()]
    assert lines[0].startswith("sensor_type,")
    assert lines[1:] == ["temperature,20.5,20.5,20.5,,0.0"]


def test_topic_options():
    topic = KafkaTopic("a:9092,b:9092")
    assert topic.read_options(max_offsets_per_trigger=500, min_partitions=12) == {
        "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "sensor-events", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "maxOffsetsPerTrigger": "500", "minPartitions": "12"}
    assert topic.write_options() == {"kafka.bootstrap.servers": "a:9092,b:9092", "topic": "sensor-events", "kafka.acks": "all"}
    own = KafkaTopic("a:9092", "other", {"startingOffsets": "latest"})
    assert own.read_options()["startingOffsets"] == "latest" and own.read_options()["subscribe"] == "other"
