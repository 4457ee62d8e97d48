"""Batch jobs over the curated lake: reports, lookups, exports and zone maintenance.

Reports read the curated table directly; jobs whose point is the zone
layout (pruned counts, zone reads, compaction, re-flagging) work on a
curated-zone folder made from it.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.config import new_run_dir, use_utc
from lakewatch.operators import lookups, maintenance, quality, reports, series, summaries, windows
from lakewatch.plans import tables
from lakewatch.schemas import CURATED_COLUMNS
from lakewatch.sources.lake import query_lake, read_consumption, read_curated
from lakewatch.sources.sinks import export_csv, write_consumption_batch


def sensor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor kind: mean, min, max, sample deviation and anomaly rate over the whole lake."""
    return reports.sensor_profile(tables.lake(spark, tables_dir))


def monthly_sensor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and calendar month: readings and the profile columns."""
    return reports.monthly_sensor_profile(tables.lake(spark, tables_dir))


def sensor_profile_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor profile after removing redelivered copies."""
    return reports.sensor_profile(quality.drop_redeliveries(tables.lake(spark, tables_dir)))


def drop_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake with each redelivered reading kept once."""
    return quality.drop_redeliveries(tables.lake(spark, tables_dir))


def temperature_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average temperature and anomaly count, oldest first."""
    return reports.daily_trend(tables.lake(spark, tables_dir), "temperature")


def daily_trend_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average value and anomaly count of every sensor kind."""
    return reports.daily_trend(tables.lake(spark, tables_dir), None, value_name="avg_value")


def daily_sensor_stats(spark: SparkSession, tables_dir: str, sensor: str = "temperature") -> DataFrame:
    """Per day of one sensor: count, average, min and max, oldest first."""
    tables.rules(spark, tables_dir).require(sensor)
    return reports.daily_stats(tables.lake(spark, tables_dir), sensor).orderBy(*reports.DAY)


def daily_stats_all_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day: count, average, min and max."""
    return reports.daily_stats(tables.lake(spark, tables_dir)).orderBy("sensor_type", *reports.DAY)


def daily_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day: approximate median and 95th percentile of value."""
    return reports.daily_value_quantiles(tables.lake(spark, tables_dir))


def top_anomaly_days(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five days with most anomalies over all sensors."""
    return reports.top_anomaly_days(tables.lake(spark, tables_dir), n)


def top_anomaly_days_by_sensor(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per sensor kind, its five days with most anomalies."""
    return reports.top_anomaly_days_by_sensor(tables.lake(spark, tables_dir), n)


def reading_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored readings."""
    return reports.count_readings(tables.lake(spark, tables_dir))


def sensor_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor kinds present in the lake."""
    return reports.sensor_types(tables.lake(spark, tables_dir))


def slice_readings(spark: SparkSession, tables_dir: str, sensor: Optional[str] = "humidity",
                   year: Optional[int] = 2026, month: Optional[int] = 2,
                   anomalies_only: bool = True) -> DataFrame:
    """Humidity readings of February 2026 that are anomalous."""
    return reports.slice_readings(tables.lake(spark, tables_dir), sensor, year, month, anomalies_only)


def recent_daily_stats(spark: SparkSession, tables_dir: str, sensor: str = "temperature",
                       days: int = 7) -> DataFrame:
    """Temperature statistics of the last seven days with data."""
    return lookups.recent_daily_stats(tables.lake(spark, tables_dir), tables.rules(spark, tables_dir),
                                      sensor, days)


def recent_daily_stats_all_sensors(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Every sensor's statistics of its last seven days with data."""
    return lookups.recent_daily_stats_all_sensors(tables.lake(spark, tables_dir), days)


def recent_anomalies(spark: SparkSession, tables_dir: str, sensor: str = "temperature",
                     limit: int = 10) -> DataFrame:
    """The ten newest temperature anomalies."""
    return lookups.recent_anomalies(tables.lake(spark, tables_dir), tables.rules(spark, tables_dir),
                                    sensor, limit)


def recent_anomalies_all_sensors(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Every sensor's ten newest anomalies."""
    return lookups.recent_anomalies_all_sensors(tables.lake(spark, tables_dir), limit)


def consumption_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild window aggregates from the whole lake into a consumption-zone folder and read it back."""
    out = new_run_dir(spark, "consumption_backfill") + "/consumption/use_case=sensor_averages"
    write_consumption_batch(windows.window_stats(tables.lake(spark, tables_dir)), out)
    return read_consumption(spark, out)


def read_curated_zone(spark: SparkSession, tables_dir: str, zone: Optional[str] = None) -> DataFrame:
    """The curated zone read back with its declared schema and partition columns from folder names.

    ``zone`` names an existing zone folder; without it, here and in the jobs
    below, the readings table is laid out as one the first time.
    """
    return read_curated(spark, zone or tables.curated_zone(spark, tables_dir))


def sensor_month_count(spark: SparkSession, tables_dir: str, sensor: str = "temperature",
                       year: int = 2026, month: int = 1, zone: Optional[str] = None) -> DataFrame:
    """Readings of one sensor-month, scanning only that sensor-month's partition folders."""
    readings = tables.zone_frame(spark, zone or tables.curated_zone(spark, tables_dir))
    return reports.count_readings(readings, sensor, year, month)


def lake_sql(spark: SparkSession, tables_dir: str, sql: Optional[str] = None,
             args: Optional[dict] = None, zone: Optional[str] = None) -> DataFrame:
    """Run SQL text against the curated zone as view ``curated`` (default: readings per sensor and month)."""
    readings = tables.zone_frame(spark, zone or tables.curated_zone(spark, tables_dir))
    if sql is None:
        sql = ("SELECT sensor_type, year, month, count(*) AS readings FROM curated "
               "WHERE sensor_type = :sensor GROUP BY sensor_type, year, month")
        args = {"sensor": "temperature"}
    return query_lake(spark, readings, sql, args)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sensor profile as CSV and read it back as text."""
    use_utc(spark)
    out = new_run_dir(spark, "report_csv_export") + "/sensor_profile"
    profile = reports.sensor_profile(tables.lake(spark, tables_dir))
    export_csv(profile, out)
    return spark.read.option("header", "true").schema(
        "sensor_type string, mean_value string, min_value string, max_value string, "
        "stddev_value string, anomaly_rate_pct string").csv(out)


def lake_analytics_reports(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None,
                           pruned=("temperature", 2026, 1), zone: Optional[str] = None) -> DataFrame:
    """The lake report run: three CSV reports, the full and the pruned count; returns the profile."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "lake_analytics_reports")
    readings = tables.zone_frame(spark, zone or tables.curated_zone(spark, tables_dir))
    profile = reports.sensor_profile(readings)
    export_csv(reports.top_anomaly_days(readings, 5), f"{out}/top_anomaly_days")
    export_csv(profile, f"{out}/sensor_profile")
    export_csv(reports.daily_trend(readings, "temperature"), f"{out}/temperature_daily_trend")
    counts = (reports.count_readings(readings).withColumn("scope", F.lit("all"))
              .unionByName(reports.count_readings(readings, *pruned).withColumn("scope", F.lit("pruned"))))
    export_csv(counts, f"{out}/reading_counts")
    return spark.read.option("header", "true").schema(
        "sensor_type string, mean_value double, min_value double, max_value double, "
        "stddev_value double, anomaly_rate_pct double").csv(f"{out}/sensor_profile")


def curated_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a curated zone in place and read it back."""
    use_utc(spark)
    zone = tables.copy_curated_zone(spark, tables_dir, new_run_dir(spark, "curated_compaction") + "/curated")
    maintenance.compact_zone(spark, zone)
    return read_curated(spark, zone)


def reflag_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the anomaly flag of a curated zone under the current rules and read back ruled sensors."""
    use_utc(spark)
    rules = tables.rules(spark, tables_dir)
    zone = tables.copy_curated_zone(spark, tables_dir, new_run_dir(spark, "reflag_curated") + "/curated")
    maintenance.reflag_zone(spark, zone, rules)
    return maintenance.ruled(read_curated(spark, zone), rules).select(*CURATED_COLUMNS)


def source_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending site: readings, sensor kinds, anomaly rate and the span of its event times."""
    return quality.source_activity(tables.lake(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's successive anomalous readings joined into episodes."""
    return series.anomaly_episodes(tables.lake(spark, tables_dir))


def anomaly_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beside each anomalous reading, what the site's other sensors last measured."""
    return series.anomaly_context(tables.lake(spark, tables_dir), tables.rules(spark, tables_dir))


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each site's sensor shifted its level most, and how clearly."""
    return series.sensor_drift(tables.lake(spark, tables_dir))


def time_weighted_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean of each site's sensor, weighted by how long each value held."""
    return series.time_weighted_daily_means(tables.lake(spark, tables_dir))


def rolling_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of each sensor's last 30 days, for every day, from stored daily summaries."""
    store = f"{new_run_dir(spark, 'rolling_quantiles')}/daily"
    summaries.daily_summaries(tables.lake(spark, tables_dir)).write.parquet(store)
    return summaries.rolling_quantiles(spark.read.parquet(store))
