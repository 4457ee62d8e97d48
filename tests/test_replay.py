"""Replays in several micro-batches: restarts, late readings, and small tables kept by a stream."""

from __future__ import annotations

import datetime as dt
import tempfile

from lakewatch.operators.corrupt import QUARANTINE_SCHEMA
from lakewatch.plans import record_jobs, tables
from lakewatch.sources.lake import  read_curated
from lakewatch.streaming import snapshots


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_record_is_quarantined_or_curated(spark, tiny):
    root = tempfile.mkdtemp(prefix="quarantine-")
    records = tables.records(spark, tiny)
    bad = record_jobs.route_records(records, tables.rules(spark, tiny), f"{root}/bad", f"{root}/good")
    assert bad.columns == QUARANTINE_SCHEMA.fieldNames()
    assert bad.count() + read_curated(spark, f"{root}/good").count() == records.count()


def test_old_versions_go_and_a_replayed_batch_replaces_its_own(spark):
    table = tempfile.mkdtemp(prefix="versions-")
    writer = snapshots.VersionWriter(table, keep=2)
    for batch in (0, 1, 2, 3, 3):
        writer.write(spark.createDataFrame([(batch, dt.datetime(2026, 1, 1))], "n int, at timestamp"), batch)
    schema = spark.read.parquet(snapshots.latest_version(spark, table)).schema
    assert snapshots.read_latest(spark, table, schema).first().n == 3
    assert snapshots.read_latest(spark, table, schema, before=3).first().n == 2
    assert snapshots.latest_version(spark, table, before=2) is None
