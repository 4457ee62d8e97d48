"""Bring a new sensor kind's earlier readings into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.rules import Rule, RuleSet
from lakewatch.sources.lake import LakePaths, folders
from lakewatch.streaming.pipeline import await_all, run_pipeline


def may_name(records: DataFrame, sensor: str) -> DataFrame:
    """The records whose payload can hold ``sensor`` as a JSON string: as it is, or written with escapes."""
    text = F.col("value").cast("string")
    return records.filter(text.contains(sensor) | text.contains("\\"))


def onboard_sensor(records: DataFrame, lake: LakePaths, rule: Rule) -> None:
    """Replay the retained records for a sensor kind that has just got its rule.

    ``records`` is the record stream from its start.  Run this while the main
    ingest is stopped, then restart that with the extended rules.  The kind's
    readings go to zones of their own beside the main ones, which stay as they
    are; ``read_whole_zone`` reads both.  Each of those zones has a checkpoint,
    so a run that was cut short goes on where it stopped, and a finished one
    leaves a mark and is never repeated.  Records that can't be of the kind
    are passed over before they are decoded.
    """
    own, spark = lake.backfill(rule.sensor), records.sparkSession
    done = f"{own.root}/_finished"
    if folders(spark, done):
        return
    await_all(run_pipeline(may_name(records, rule.sensor), own, RuleSet([rule]), {"availableNow": True}))
    spark.range(1).write.mode("overwrite").parquet(done)
