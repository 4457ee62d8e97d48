"""Lake layout and zone readers.

Under one lake root the zones live at ``raw/source=kafka/topic=sensor-events``,
``curated/domain=iot`` and ``consumption/use_case=sensor_averages``.  Readers
start below those segments, so they never become columns, and declare the
zone schema so that types are fixed and an empty zone reads as zero rows.
Partition columns come back from folder names and are put back in zone order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.time import epoch_ms_to_timestamp
from lakewatch.schemas import (
    CONSUMPTION_COLUMNS,
    CONSUMPTION_SCHEMA,
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    RAW_SCHEMA,
    WITHDRAWAL_SCHEMA,
)
from lakewatch.sources.versions import read_zone


@dataclass(frozen=True)
class LakePaths:
    """Zone and checkpoint folders under one lake root."""
    root: str
    checkpoint_root: Optional[str] = None

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/source=kafka/topic=sensor-events"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated/domain=iot"

    @property
    def consumption(self) -> str:
        return f"{self.root}/consumption/use_case=sensor_averages"

    @property
    def corrections(self) -> str:
        """Windows that replace those of the consumption zone."""
        return f"{self.root}/consumption/corrections"

    @property
    def withdrawals(self) -> str:
        """Sources and periods whose readings no longer count."""
        return f"{self.root}/withdrawals"

    @property
    def backfills(self) -> str:
        return f"{self.root}/backfills"

    def backfill(self, sensor: str) -> LakePaths:
        """Zones of the earlier readings of a sensor kind that got its rule later."""
        return LakePaths(f"{self.backfills}/{quote(sensor, safe='')}")

    def checkpoint(self, zone: str) -> str:
        base = self.checkpoint_root or f"{self.root}/_checkpoints"
        return f"{base}/{zone}"


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated zone at ``path`` with its declared schema, in curated column order."""
    return read_zone(spark, path, CURATED_SCHEMA).select(*CURATED_COLUMNS)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone (JSON lines partitioned by ingestion year, month, day, hour)."""
    return spark.read.schema(RAW_SCHEMA).json(path).select(*RAW_SCHEMA.fieldNames())


def read_consumption(spark: SparkSession, path: str) -> DataFrame:
    """The consumption zone (window aggregates partitioned by sensor_type, year, month)."""
    return spark.read.schema(CONSUMPTION_SCHEMA).parquet(path).select(*CONSUMPTION_COLUMNS)


def folders(spark: SparkSession, path: str) -> list[str]:
    """What lies directly below ``path``; nothing if it doesn't exist."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(found)) if fs.exists(found) else []


def read_whole_zone(spark: SparkSession, lake: LakePaths, zone: str) -> DataFrame:
    """A zone (raw, curated or consumption) with its backfills and corrections, without withdrawn readings."""
    rows = read_stored_zone(spark, lake, zone)
    return corrected(spark, lake, rows) if zone == "consumption" else without_withdrawn(spark, lake, rows, zone)


def read_stored_zone(spark: SparkSession, lake: LakePaths, zone: str) -> DataFrame:
    """What the files of a zone and its backfills hold."""
    read = {"raw": read_raw, "curated": read_curated, "consumption": read_consumption}[zone]
    rows = read(spark, getattr(lake, zone))
    for root in folders(spark, lake.backfills):
        rows = rows.unionByName(read(spark, getattr(LakePaths(root), zone)))
    return rows


def without_withdrawn(spark: SparkSession, lake: LakePaths, rows: DataFrame, zone: str) -> DataFrame:
    """The raw or curated rows that no withdrawal covers."""
    if not folders(spark, lake.withdrawals):
        return rows
    source, at = F.col("source"), F.col("event_time")
    if zone == "raw":
        reading = F.from_json("raw_json", "source string, timestamp long")
        source, at = reading["source"], epoch_ms_to_timestamp(reading["timestamp"])
    gone = spark.read.schema(WITHDRAWAL_SCHEMA).parquet(lake.withdrawals)
    return rows.join(gone, (source == gone.withdrawn_source) & (at >= gone.since) & (at < gone.until), "left_anti")


def corrected(spark: SparkSession, lake: LakePaths, windows: DataFrame) -> DataFrame:
    """The windows, each replaced by its newest correction; corrections of missing windows are added.

    A correction to no readings takes the window away.
    """
    if not folders(spark, lake.corrections):
        return windows
    key = ["window_start", "sensor_type"]
    rest = [c for c in CONSUMPTION_COLUMNS if c not in key]
    newest = (spark.read.parquet(lake.corrections).groupBy(*key).agg(F.max(F.struct("corrected_at", *rest)).alias("row"))
              .select(*key, "row.*").select(*CONSUMPTION_COLUMNS))
    return windows.join(newest.select(*key), key, "left_anti").select(*CONSUMPTION_COLUMNS).unionByName(newest.filter("observation_count > 0"))


def query_lake(spark: SparkSession, curated: DataFrame, sql: str, args: Optional[dict] = None,
               view: str = "curated") -> DataFrame:
    """Run SQL text against ``curated`` registered as the temporary view ``view``.

    ``args`` binds named parameters (``:name``) without string formatting.
    """
    curated.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or None)
