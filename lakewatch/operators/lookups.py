"""Newest-first lookups: recent daily statistics, recent anomalies, latest readings as sent.

One-sensor lookups plan as a top-k (``TakeOrderedAndProject``): each task
keeps its own best ``n`` and only those reach the final merge.  The
all-sensor variants rank with ``row_number`` over the sensor kind; Spark
applies the limit inside each task before the shuffle (``WindowGroupLimit``),
so a sensor holding a third of the rows still ships at most ``n`` rows per
task.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions.time import date_text, iso_utc_micros
from lakewatch.operators.reports import DAY, daily_stats
from lakewatch.rules import RuleSet

MAX_DAYS = 90
MAX_ANOMALIES = 100


def _check_int(name: str, value, lo: int, hi: Optional[int] = None) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < lo or (hi is not None and value > hi):
        raise ValueError(f"{name} must be an integer from {lo}{'' if hi is None else f' to {hi}'}, not {value!r}")


def _stat_columns() -> list[str]:
    return ["record_count", "avg_value", "min_value", "max_value"]


def recent_daily_stats(curated: DataFrame, rules: RuleSet, sensor: str, days: int = 7) -> DataFrame:
    """Daily statistics of the last ``days`` dates that have data for ``sensor``, oldest first.

    ``days`` is 1 to 90 and ``sensor`` a rule kind; anything else raises ValueError.
    """
    rules.require(sensor)
    _check_int("days", days, 1, MAX_DAYS)
    latest = daily_stats(curated, sensor).orderBy(*[F.desc(c) for c in DAY]).limit(days)
    return latest.orderBy(*DAY).select(date_text(*[F.col(c) for c in DAY]).alias("date"), *_stat_columns())


def recent_daily_stats_all_sensors(curated: DataFrame, days: int = 7) -> DataFrame:
    """For every sensor kind in the lake, its last ``days`` dates with data."""
    _check_int("days", days, 1, MAX_DAYS)
    w = Window.partitionBy("sensor_type").orderBy(*[F.desc(c) for c in DAY])
    return (daily_stats(curated)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= days)
            .orderBy("sensor_type", *DAY)
            .select("sensor_type", date_text(*[F.col(c) for c in DAY]).alias("date"), *_stat_columns()))


def _anomalies(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("is_anomaly") & F.col("event_time").isNotNull())


def recent_anomalies(curated: DataFrame, rules: RuleSet, sensor: str, limit: int = 10) -> DataFrame:
    """The ``limit`` newest anomalous readings of ``sensor`` as ``value`` and ISO ``timestamp``.

    Ties on event time go to the larger value.  ``limit`` is 1 to 100.
    """
    rules.require(sensor)
    _check_int("limit", limit, 1, MAX_ANOMALIES)
    rows = (_anomalies(curated.filter(F.col("sensor_type") == sensor))
            .orderBy(F.desc("event_time"), F.desc("value")).limit(limit))
    return rows.select("value", iso_utc_micros(F.col("event_time")).alias("timestamp"))


def recent_anomalies_all_sensors(curated: DataFrame, limit: int = 10) -> DataFrame:
    """For every sensor kind, its ``limit`` newest anomalous readings."""
    _check_int("limit", limit, 1, MAX_ANOMALIES)
    w = Window.partitionBy("sensor_type").orderBy(F.desc("event_time"), F.desc("value"))
    return (_anomalies(curated)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= limit)
            .orderBy("sensor_type", "_rank")
            .select("sensor_type", "value", iso_utc_micros(F.col("event_time")).alias("timestamp")))


def newest_first() -> list[Column]:
    """Order of "latest" readings as sent: payload timestamp as a number (NULL as 0) newest first;
    then value descending with NaN highest and NULL last; then unit, source, anomaly ascending, NULL first."""
    return [F.coalesce(F.col("timestamp"), F.lit(0)).desc(),
            F.col("value").desc_nulls_last(),
            F.col("unit").asc_nulls_first(),
            F.col("source").asc_nulls_first(),
            F.col("anomaly").asc_nulls_first()]


WIRE = ["sensor", "value", "unit", "timestamp", "source", "anomaly"]


def latest_readings(decoded: DataFrame, rules: RuleSet, sensor: str, n: int = 1) -> DataFrame:
    """The ``n`` newest readings of ``sensor`` as sent (before validation), as wire fields."""
    rules.require(sensor)
    _check_int("n", n, 1)
    return decoded.filter(F.col("sensor") == sensor).orderBy(*newest_first()).limit(n).select(*WIRE)


def latest_readings_all_sensors(decoded: DataFrame, rules: RuleSet, n: int = 3) -> DataFrame:
    """For every rule kind, its ``n`` newest readings as sent."""
    _check_int("n", n, 1)
    known = rules.with_rule(decoded, "sensor").filter(RuleSet.known())
    w = Window.partitionBy("sensor").orderBy(*newest_first())
    return (known.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n)
            .orderBy("sensor", "_rank")
            .select(*WIRE))


def latest_key(prefix: str = "") -> Column:
    """A struct whose minimum is the newest reading in ``newest_first`` order, followed by the wire fields.

    ``bitwise_not`` reverses the order of the timestamp without overflow, so a
    plain ``min`` aggregate (usable in streaming state) finds the newest row.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(
        F.bitwise_not(F.coalesce(c("timestamp"), F.lit(0).cast("bigint"))).alias("k_time"),
        c("value").isNull().alias("k_value_null"),
        (~F.coalesce(F.isnan(c("value")), F.lit(False))).alias("k_not_nan"),
        (-c("value")).alias("k_value"),
        c("unit").alias("unit"),
        c("source").alias("source"),
        c("anomaly").alias("anomaly"),
        c("value").alias("value"),
        c("timestamp").alias("timestamp"),
    )
