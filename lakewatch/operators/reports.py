"""Reports and counts over curated readings.

All are one-pass hash aggregates: Spark computes partial aggregates next to
the scan and shuffles only one row per group and task, so a hot sensor or
site never sends its raw rows through one task.  Filters on partition
columns (sensor_type, year, month, day) prune folders at planning time.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = ["year", "month", "day"]


def anomaly_count(flag: str = "is_anomaly") -> Column:
    """Rows whose flag is true."""
    return F.count_if(F.col(flag))


def profile_columns(value: str = "value", flag: str = "is_anomaly") -> list[Column]:
    v = F.col(value)
    return [
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"),
        (anomaly_count(flag) / F.count(F.lit(1)) * 100).alias("anomaly_rate_pct"),
    ]


def slice_readings(curated: DataFrame, sensor: Optional[str] = None, year: Optional[int] = None,
                   month: Optional[int] = None, anomalies_only: bool = False) -> DataFrame:
    """Restrict to one sensor, year and month, optionally anomalous rows only; a None argument does not filter."""
    cond = F.lit(True)
    if sensor is not None:
        cond = cond & (F.col("sensor_type") == sensor)
    if year is not None:
        cond = cond & (F.col("year") == year)
    if month is not None:
        cond = cond & (F.col("month") == month)
    if anomalies_only:
        cond = cond & F.col("is_anomaly")
    return curated.filter(cond)


def sensor_profile(curated: DataFrame) -> DataFrame:
    """Per sensor kind: mean, min, max, sample deviation (NULL for one row) and anomaly rate in percent."""
    return curated.groupBy("sensor_type").agg(*profile_columns())


def monthly_sensor_profile(curated: DataFrame) -> DataFrame:
    """Per sensor and calendar month: readings plus the sensor profile columns."""
    return (curated.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("sensor_type", "year", "month")
            .agg(F.count(F.lit(1)).alias("readings"), *profile_columns()))


def _dated(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def daily_trend(curated: DataFrame, sensor: Optional[str] = "temperature",
                value_name: str = "avg_temp") -> DataFrame:
    """Per day of one sensor (every sensor when None): average value and anomaly count, oldest first."""
    keys = DAY if sensor is not None else ["sensor_type"] + DAY
    return (_dated(slice_readings(curated, sensor=sensor))
            .groupBy(*keys)
            .agg(F.avg("value").alias(value_name), anomaly_count().alias("anomaly_count"))
            .orderBy(*keys))


def daily_stats(curated: DataFrame, sensor: Optional[str] = None) -> DataFrame:
    """Per day of one sensor (every sensor when None): non-NULL value count, average, min and max."""
    keys = DAY if sensor is not None else ["sensor_type"] + DAY
    return (_dated(slice_readings(curated, sensor=sensor))
            .groupBy(*keys)
            .agg(F.count("value").alias("record_count"),
                 F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def sensor_types(curated: DataFrame) -> DataFrame:
    """Distinct sensor kinds, combined in each task before the shuffle; only that column is read."""
    return curated.select("sensor_type").distinct()


def count_readings(curated: DataFrame, sensor: Optional[str] = None, year: Optional[int] = None,
                   month: Optional[int] = None) -> DataFrame:
    """One row, ``readings``: all rows, or those of one sensor and month (pruned to its folders)."""
    return slice_readings(curated, sensor, year, month).agg(F.count(F.lit(1)).alias("readings"))


def day_anomalies(curated: DataFrame, by_sensor: bool = False) -> DataFrame:
    keys = (["sensor_type"] if by_sensor else []) + DAY
    return _dated(curated).groupBy(*keys).agg(anomaly_count().alias("anomalies"))


def top_anomaly_days(curated: DataFrame, n: int = 5) -> DataFrame:
    """The n days with most anomalous readings over all sensors; ties go to the earlier day."""
    days = day_anomalies(curated)
    return days.orderBy(F.desc("anomalies"), *DAY).limit(n)


def top_anomaly_days_by_sensor(curated: DataFrame, n: int = 5) -> DataFrame:
    """Per sensor kind, its n days with most anomalies (ties to the earlier day)."""
    from pyspark.sql import Window
    w = Window.partitionBy("sensor_type").orderBy(F.desc("anomalies"), *DAY)
    return (day_anomalies(curated, by_sensor=True)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n).drop("_rank"))


def daily_value_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor and day: exact reading count and approximate median and 95th percentile of value.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks, so a hot day never gathers its values in one
    place; rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (_dated(curated).groupBy("sensor_type", *DAY)
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("sensor_type", *DAY, "readings",
                    F.col("_q")[0].alias("p50_value"), F.col("_q")[1].alias("p95_value")))
