"""Zone writes, reads, compaction and re-flagging on a copy of the curated table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakewatch.operators import maintenance
from lakewatch.plans import lake_jobs, tables
from lakewatch.rules import Rule, RuleSet
from lakewatch.schemas import CURATED_COLUMNS, CURATED_PARTITIONS
from lakewatch.sources.lake import read_curated
from lakewatch.sources.sinks import write_curated_batch


def data_files(spark, zone):
    """Files that a reader of the zone opens."""
    return len(read_curated(spark, zone).inputFiles())


def multiset(df):
    return sorted(map(tuple, df.select(*CURATED_COLUMNS).collect()), key=str)


def test_zone_read_back_restores_order_types_and_nulls(spark, tiny):
    zone = tempfile.mkdtemp(prefix="zone-") + "/curated"
    lake = tables.lake(spark, tiny)
    write_curated_batch(lake, zone)
    back = read_curated(spark, zone)
    assert back.columns == CURATED_COLUMNS
    assert dict(back.dtypes)["year"] == "int"
    assert back.filter(F.col("year").isNull()).count() == lake.filter(F.col("year").isNull()).count()
    assert multiset(back) == multiset(lake)


def test_empty_zone_reads_as_no_rows(spark):
    zone = tempfile.mkdtemp(prefix="empty-")
    assert read_curated(spark, zone).count() == 0


def test_compaction_keeps_rows_and_shrinks_files(spark, tiny):
    zone = tempfile.mkdtemp(prefix="compact-") + "/curated"
    lake = tables.lake(spark, tiny)
    lake.repartition(16).write.partitionBy(*CURATED_PARTITIONS).parquet(zone)
    before = data_files(spark, zone)
    maintenance.compact_zone(spark, zone)
    assert data_files(spark, zone) < before
    assert multiset(read_curated(spark, zone)) == multiset(lake)


def test_reflag_rewrites_only_changed_partitions(spark, tiny):
    zone = tempfile.mkdtemp(prefix="reflag-") + "/curated"
    write_curated_batch(tables.lake(spark, tiny), zone)
    humidity_before = multiset(read_curated(spark, zone).filter("sensor_type = 'humidity'"))
    stricter = RuleSet([Rule("temperature", "C", 15, 45, None, 30.0), Rule("humidity", "%", 30, 95, None, 90.0),
                        Rule("pressure", "hPa", 980, 1040, 990, 1030)])
    changed = maintenance.reflag_zone(spark, zone, stricter)
    assert changed > 0
    after = read_curated(spark, zone)
    temps = after.filter("sensor_type = 'temperature'")
    assert temps.filter(F.col("is_anomaly") != (F.col("value") > 30)).count() == 0
    assert multiset(after.filter("sensor_type = 'humidity'")) == humidity_before
    assert after.count() == tables.lake(spark, tiny).count()


def test_zone_is_built_once_whatever_an_earlier_job_left(spark, tiny):
    zone = tables.curated_zone(spark, tiny)
    assert tables.curated_zone(spark, tiny) == zone
    assert len(os.listdir(os.path.dirname(zone.removeprefix("file:")))) >= 1
    assert not [f for f in os.listdir(os.path.dirname(zone.removeprefix("file:"))) if "draft" in f]


def test_sql_over_an_existing_zone(spark, tiny):
    zone = tempfile.mkdtemp(prefix="sql-") + "/curated"
    write_curated_batch(tables.lake(spark, tiny).filter("sensor_type = 'humidity'"), zone)
    got = lake_jobs.lake_sql(spark, tiny, "SELECT sensor_type, count(*) AS n FROM curated WHERE value > :low GROUP BY 1", {"low": 0}, zone)
    assert [tuple(r) for r in got.collect()] == [("humidity", tables.lake(spark, tiny).filter("sensor_type = 'humidity'").count())]
    assert {r.sensor_type for r in lake_jobs.lake_sql(spark, tiny).collect()} == {"temperature"}
