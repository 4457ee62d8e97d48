"""Zone writers (stream and batch), the CSV export and the keyed topic publisher.

Stream writers use Spark's file sink: each query commits its files through
its own log in the zone folder and its own checkpoint, so a restarted query
resumes after its last committed batch and never writes a batch twice.
Raw and curated writers, batch and stream, use a ``rebalance`` hint on the
partition columns: Spark groups the rows of a partition folder into few
files, and adaptive execution splits an oversized folder over as many tasks
as its size asks for (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
"""

from __future__ import annotations

from typing import Optional, Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewatch.schemas import CONSUMPTION_PARTITIONS, CURATED_PARTITIONS, RAW_PARTITIONS
from lakewatch.sources.records import KafkaTopic

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, partitions: list[str],
           trigger: Optional[dict], query_name: Optional[str] = None, **options) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy(*partitions)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    for k, v in options.items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)


def write_raw(raw_rows: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None,
              query_name: Optional[str] = None) -> StreamingQuery:
    """Append raw-zone rows as gzipped JSON lines partitioned by ingestion year, month, day, hour."""
    return _start(raw_rows.hint("rebalance", *RAW_PARTITIONS), "json", path, checkpoint, RAW_PARTITIONS, trigger, query_name,
                  compression="gzip")


def write_curated(curated_rows: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None,
                  query_name: Optional[str] = None) -> StreamingQuery:
    """Append curated rows as Snappy Parquet partitioned by sensor_type, year, month, day."""
    return _start(curated_rows.hint("rebalance", *CURATED_PARTITIONS), "parquet", path, checkpoint, CURATED_PARTITIONS,
                  trigger, query_name, compression="snappy")


def write_consumption(windows: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None,
                      query_name: Optional[str] = None) -> StreamingQuery:
    """Append closed windows as Parquet partitioned by sensor_type, year, month (day stays a column)."""
    return _start(windows, "parquet", path, checkpoint, CONSUMPTION_PARTITIONS, trigger, query_name,
                  compression="snappy")


def write_partitioned(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet",
                      mode: str = "append") -> None:
    """Batch write partitioned by ``partitions``, few files per folder, hot folders split by AQE; JSON lines are gzipped."""
    (df.hint("rebalance", *partitions).write.mode(mode).format(fmt).option("compression", "gzip" if fmt == "json" else "snappy")
     .partitionBy(*partitions).save(path))


def write_curated_batch(curated_rows: DataFrame, path: str, mode: str = "append") -> None:
    """Batch append (or overwrite) curated rows.  Use a folder no stream writes to."""
    write_partitioned(curated_rows, path, CURATED_PARTITIONS, mode=mode)


def write_consumption_batch(windows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Batch write of window aggregates in the consumption layout, e.g. a backfill."""
    write_partitioned(windows, path, CONSUMPTION_PARTITIONS, mode=mode)


def export_csv(report: DataFrame, path: str) -> None:
    """Write ``report`` as CSV with a header, replacing earlier output; NULL is an empty field.

    Adaptive execution puts a small report into one file and splits a large one.
    """
    (report.hint("rebalance").write.mode("overwrite")
     .option("header", "true").option("nullValue", "").option("emptyValue", "")
     .csv(path))


def encode_records(readings: DataFrame) -> DataFrame:
    """Readings as topic records: ``key`` = sensor bytes, ``value`` = the six wire fields as JSON bytes."""
    payload = F.to_json(F.struct("sensor", "value", "unit", "timestamp", "source", "anomaly"))
    return readings.select(F.col("sensor").cast("binary").alias("key"),
                           payload.cast("binary").alias("value"))


def publish_readings(readings: DataFrame, sink: Union[KafkaTopic, str]) -> None:
    """Send readings to the topic keyed by sensor, every in-sync replica acknowledging.

    A folder path stands in for the topic (Parquet with the same ``key``, ``value`` columns).
    """
    records = encode_records(readings)
    if isinstance(sink, KafkaTopic):
        records.write.format("kafka").options(**sink.write_options()).save()
    else:
        records.write.mode("append").parquet(sink)


def publish_stream(readings: DataFrame, sink: Union[KafkaTopic, str], checkpoint: str,
                   trigger: Optional[dict] = None) -> StreamingQuery:
    """Streaming form of publish_readings."""
    records = encode_records(readings)
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if isinstance(sink, KafkaTopic):
        return writer.format("kafka").options(**sink.write_options()).start()
    return writer.format("parquet").start(sink)
