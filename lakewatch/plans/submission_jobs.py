"""Batch jobs over the HTTP request log: checks, normalisation, publishing and outcome reports."""

from __future__ import annotations

from typing import Optional, Union

from pyspark.sql import DataFrame, SparkSession

from lakewatch.config import new_run_dir
from lakewatch.operators import submissions as ops
from lakewatch.plans import tables
from lakewatch.sources.records import KafkaTopic
from lakewatch.sources.sinks import encode_records, publish_readings as publish


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_submissions(tables.submissions(spark, tables_dir), tables.rules(spark, tables_dir))


def submission_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its HTTP-style status and reason."""
    return _checked(spark, tables_dir).select("request_id", "status", "reason")


def normalized_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests as wire readings stamped with their receipt time."""
    return ops.normalize_submissions(_checked(spark, tables_dir))


def accepted_then_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests whose value ingest validation will drop as out of range."""
    return ops.accepted_then_dropped(normalized_submissions(spark, tables_dir), tables.rules(spark, tables_dir))


def submission_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per receipt day, status and reason."""
    return ops.outcomes_daily(_checked(spark, tables_dir))


def publish_readings(spark: SparkSession, tables_dir: str,
                     sink: Optional[Union[KafkaTopic, str]] = None) -> DataFrame:
    """Publish accepted readings as keyed records and return what the topic (or its stand-in folder) holds."""
    target = sink or new_run_dir(spark, "publish_readings") + "/sensor-events"
    publish(normalized_submissions(spark, tables_dir), target)
    if isinstance(target, KafkaTopic):
        return encode_records(normalized_submissions(spark, tables_dir))
    return spark.read.schema("key binary, value binary").parquet(target)


def submission_intake(spark: SparkSession, tables_dir: str,
                      sink: Optional[Union[KafkaTopic, str]] = None) -> DataFrame:
    """Check every request, publish the accepted ones, and return every request's outcome.

    The outcomes (with the normalised reading of accepted requests) are
    written once; publishing and the returned outcome table both read that
    written copy, so each body is parsed once.
    """
    run = new_run_dir(spark, "submission_intake")
    checked = _checked(spark, tables_dir).select(
        "request_id", "received_at", "status", "reason", "_keys", "_sensor", "_value_text", "_unit")
    checked.write.mode("overwrite").parquet(f"{run}/outcomes")
    stored = spark.read.parquet(f"{run}/outcomes")
    publish(ops.normalize_submissions(stored), sink or f"{run}/sensor-events")
    return stored.select("request_id", "status", "reason")
