"""Batch jobs over the topic records: decoding, validation, zone rows, quality views and lookups.

Each job takes a session and a tables folder and returns a lazy DataFrame.
The decode-validate-flag chain is one pipelined stage (scan, parse,
filter, project); only the aggregating jobs add one shuffle of partial
aggregates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.config import new_run_dir
from lakewatch.operators import corrupt, ingest, lookups, quality, reports, windows, zones
from lakewatch.plans import tables
from lakewatch.rules import RuleSet
from lakewatch.sources.sinks import write_curated_batch

RECORD_COLS = ("partition", "offset")


def _decoded(spark: SparkSession, tables_dir: str, keep=RECORD_COLS) -> DataFrame:
    return ingest.decode_records(tables.records(spark, tables_dir), keep)


def _flagged(spark: SparkSession, tables_dir: str, keep=RECORD_COLS) -> DataFrame:
    return ingest.enrich(tables.records(spark, tables_dir), tables.rules(spark, tables_dir), keep)


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its payload decoded into the six typed wire fields and its record time."""
    return ingest.public(_decoded(spark, tables_dir)).select(
        "partition", "offset", "sensor", "value", "unit", "timestamp", "source", "anomaly", "kafka_ts")


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's decoded epoch-ms timestamp and the guarded event-time instant."""
    return ingest.with_event_time(_decoded(spark, tables_dir)).select(
        "partition", "offset", "timestamp", "event_time")


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings of a known sensor with a value in its valid range."""
    decoded = ingest.with_event_time(_decoded(spark, tables_dir))
    return ingest.public(ingest.keep_valid(decoded, tables.rules(spark, tables_dir))).select(
        "partition", "offset", "sensor", "value", "unit", "timestamp", "source", "anomaly",
        "kafka_ts", "event_time")


def flagged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings with the rule-based anomaly flag next to the sender's own."""
    return _flagged(spark, tables_dir).select(
        "partition", "offset", "sensor", "value", "event_time", "anomaly", "is_anomaly_detected")


def raw_zone_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, flagged readings shaped as raw-zone rows."""
    return zones.to_raw(_flagged(spark, tables_dir))


def curated_zone_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, flagged readings shaped as curated-zone rows."""
    return zones.to_curated(_flagged(spark, tables_dir))


def corrupt_record_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record marked corrupt or not, with the first failing reason."""
    marked = corrupt.mark_corrupt(_decoded(spark, tables_dir), tables.rules(spark, tables_dir))
    return marked.select("partition", "offset", "sensor", "value", "is_corrupt", "reason")


def hourly_ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and valid readings per UTC ingestion hour."""
    return quality.hourly_ingest_volume(_decoded(spark, tables_dir, ()), tables.rules(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per UTC ingestion day and reason."""
    marked = corrupt.mark_corrupt(_decoded(spark, tables_dir, ()), tables.rules(spark, tables_dir))
    return quality.reject_reason_counts(marked)


def sender_flag_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how the sender's anomaly flag compares with the rule flag."""
    return quality.sender_flag_disagreement(_flagged(spark, tables_dir, ()))


def unknown_sensor_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor names seen without a rule, with counts."""
    return quality.unknown_sensor_kinds(_decoded(spark, tables_dir, ()), tables.rules(spark, tables_dir))


def unit_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings whose unit is not the rule's canonical unit, per sensor and unit."""
    rules = tables.rules(spark, tables_dir)
    valid = ingest.keep_valid(_decoded(spark, tables_dir, ()), rules)
    return quality.unit_mismatches(valid, rules)


def ingest_sensor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor profile straight from the records: decode, validate, flag, aggregate."""
    curated = zones.to_curated(_flagged(spark, tables_dir, ()))
    return reports.sensor_profile(curated)


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute window aggregates of all valid readings with an event time (batch, all windows)."""
    return windows.window_stats(zones.to_curated(_flagged(spark, tables_dir, ())))


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and ingestion hour: readings and mean and max delay to ingestion."""
    return quality.ingestion_lag(_flagged(spark, tables_dir, ()))


def ingestion_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and ingestion day: approximate delay percentiles."""
    return quality.ingestion_lag_quantiles(_flagged(spark, tables_dir, ()))


def late_ingest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings ingested on a later day than measured."""
    return quality.late_ingest_days(_flagged(spark, tables_dir, ()))


def latest_readings(spark: SparkSession, tables_dir: str, sensor: str = "temperature", n: int = 1) -> DataFrame:
    """The newest temperature reading as sent, before validation."""
    return lookups.latest_readings(_decoded(spark, tables_dir, ()), tables.rules(spark, tables_dir), sensor, n)


def latest_readings_all_sensors(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three newest readings as sent of every rule kind."""
    return lookups.latest_readings_all_sensors(_decoded(spark, tables_dir, ()),
                                               tables.rules(spark, tables_dir), n)


def corrupt_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route corrupt records, bytes unchanged, to a quarantine folder by reason; valid ones to the
    curated zone.  Returns the quarantine read back."""
    run = new_run_dir(spark, "corrupt_quarantine")
    return route_records(tables.records(spark, tables_dir), tables.rules(spark, tables_dir), f"{run}/quarantine",
                         f"{run}/curated/domain=iot")


def route_records(records: DataFrame, rules: RuleSet, quarantine_dir: str, curated_dir: str) -> DataFrame:
    """Write each record to one of two folders, decoding it once; returns the quarantine read back."""
    marked = corrupt.mark_records(records, rules).persist(StorageLevel.DISK_ONLY)
    corrupt.quarantined(marked).write.mode("overwrite").partitionBy("reason").parquet(quarantine_dir)
    valid = ingest.flag_anomalies(ingest.with_event_time(marked.filter(~F.col("is_corrupt"))), rules)
    write_curated_batch(zones.to_curated(valid), curated_dir)
    marked.unpersist()
    return records.sparkSession.read.schema(corrupt.QUARANTINE_SCHEMA).parquet(quarantine_dir).select(
        *corrupt.QUARANTINE_SCHEMA.fieldNames())


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: lost offsets, repeated deliveries and payloads sent again."""
    return quality.topic_delivery_audit(tables.records(spark, tables_dir))
