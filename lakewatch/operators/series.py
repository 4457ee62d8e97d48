"""Running computations over the readings of each site, in time order.

A site can hold a large share of all rows, so no task sorts a whole one.  Each
day of a series is worked through on its own; one small row per day then
carries what later days need to know across midnight.

Readings without a site or event time take no part, repeated rows change
nothing, and calendar days are those of the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakewatch.rules import RuleSet

SERIES = ["sensor_type", "source"]
# Two sums count as equal if they differ by less than this share.
SAME = 1e-9
LONGEST_HOLD = "24 hours"


def _placed(curated: DataFrame) -> DataFrame:
    return curated.filter("source IS NOT NULL AND event_time IS NOT NULL").withColumn("day", F.to_date("event_time"))


def _finite(curated: DataFrame) -> DataFrame:
    return _placed(curated).filter("abs(value) < double('Infinity')")


def _in_day(series: list[str] = SERIES) -> WindowSpec:
    return Window.partitionBy(*series, "day").orderBy("event_time")


def _by_day(series: list[str] = SERIES) -> WindowSpec:
    return Window.partitionBy(*series).orderBy("day")


def _earlier_days(series: list[str] = SERIES) -> WindowSpec:
    return _by_day(series).rowsBetween(Window.unboundedPreceding, -1)


def anomaly_context(curated: DataFrame, rules: RuleSet) -> DataFrame:
    """For each anomalous reading, what every other sensor kind of the rules last measured at that site.

    The newest reading at or before the anomaly counts, however old it is; of
    several at one instant the highest.  Without one, its columns are NULL.
    """
    if not rules.inline:
        raise ValueError("too many sensor kinds to show beside each anomaly")
    kinds = [r.sensor for r in rules.rules]
    names = [f"kind_{i}" for i in range(len(kinds))]
    anomaly = F.when(F.col("is_anomaly"), F.struct("sensor_type", "value"))
    measured = [F.max(F.when(F.col("sensor_type") == kind, F.struct("event_time", "value"))).alias(name) for kind, name in zip(kinds, names)]
    instants = _placed(curated).groupBy("source", "day", "event_time").agg(F.collect_set(anomaly).alias("anomalies"), *measured)
    before = (instants.groupBy("source", "day").agg(*(F.max(name).alias(name) for name in names))
              .select("source", "day", *(F.last(name, True).over(_earlier_days(["source"])).alias(f"{name}_before") for name in names)))
    latest = (instants.select("source", "day", "event_time", "anomalies", *(F.last(name, True).over(_in_day(["source"])).alias(name) for name in names))
              .filter(F.size("anomalies") > 0).join(before, ["source", "day"]))
    context = F.array(*(F.struct(F.lit(kind).alias("kind"), F.coalesce(name, f"{name}_before").alias("last")) for kind, name in zip(kinds, names)))
    return (latest.select("source", "event_time", context.alias("context"), F.explode("anomalies").alias("anomaly"))
            .select("source", "event_time", "anomaly.*", F.explode("context").alias("context")).filter("context.kind <> sensor_type")
            .select("sensor_type", "source", "event_time", "value", F.col("context.kind").alias("context_sensor"),
                    F.col("context.last.event_time").alias("context_time"), F.col("context.last.value").alias("context_value")))


def anomaly_episodes(curated: DataFrame) -> DataFrame:
    """Runs of successive anomalous event times of each sensor kind and site, with their start, end and recovery.

    An event time is anomalous if any reading of it is.  ``recovered_at`` is
    NULL while an episode lasts.
    """
    flagged = F.when(F.col("is_anomaly"), F.col("value"))
    instants = (_placed(curated).groupBy(*SERIES, "day", "event_time")
                .agg(F.max("is_anomaly").alias("bad"), F.min(flagged).alias("low"), F.max(flagged).alias("high")))
    normal = F.when(F.col("bad"), 0).otherwise(1)
    days = instants.groupBy(*SERIES, "day").agg(F.sum(normal).alias("normal"), F.min("event_time").alias("first_at"))
    days = days.select(*SERIES, "day", F.coalesce(F.sum("normal").over(_earlier_days()), F.lit(0)).alias("earlier_days"),
                       F.lead("first_at").over(_by_day()).alias("next_day_at"))
    # All anomalous instants between two normal ones have seen the same number of normal ones.
    runs = (instants.withColumn("next_at", F.lead("event_time").over(_in_day())).withColumn("normal_before", F.sum(normal).over(_in_day())).filter("bad")
            .join(days, [*SERIES, "day"]).withColumn("normal_before", F.col("normal_before") + F.col("earlier_days"))
            .withColumn("next_at", F.coalesce("next_at", "next_day_at")))
    return (runs.groupBy(*SERIES, "normal_before")
            .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("last_anomaly_at"),
                 F.max_by("next_at", "event_time").alias("recovered_at"), F.count(F.lit(1)).alias("instants"),
                 F.min("low").alias("min_value"), F.max("high").alias("max_value")).drop("normal_before"))


def sensor_drift(curated: DataFrame) -> DataFrame:
    """When the level of each site's sensor shifted most, and how clearly.

    The readings' distances from their mean are summed up in time order; the
    sum is farthest from zero where the level changes.  ``strength`` is that
    distance in standard deviations over the root of the number of readings.
    A series needs two event times and two values.
    """
    readings = _finite(curated).select(*SERIES, "day", "event_time", "value").distinct()
    whole = (readings.groupBy(*SERIES)
             .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"),
                  F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"), F.min("value").alias("low"), F.max("value").alias("high"))
             .filter("first_at < last_at AND low < high").select(*SERIES, "readings", "mean", "spread", "last_at"))
    instants = (readings.join(whole.select(*SERIES, "mean"), SERIES).groupBy(*SERIES, "day", "event_time")
                .agg(F.sum(F.col("value") - F.col("mean")).alias("away"), F.count(F.lit(1)).alias("n")))
    days = instants.groupBy(*SERIES, "day").agg(F.sum("away").alias("away"), F.sum("n").alias("n"))
    days = days.select(*SERIES, "day", *(F.coalesce(F.sum(c).over(_earlier_days()), F.lit(0)).alias(f"{c}_before") for c in ("away", "n")))
    sums = (instants.select(*SERIES, "day", "event_time", *(F.sum(c).over(_in_day()).alias(c) for c in ("away", "n"))).join(days, [*SERIES, "day"])
            .select(*SERIES, "event_time", (F.col("away") + F.col("away_before")).alias("away"), (F.col("n") + F.col("n_before")).alias("n"))
            .join(whole, SERIES).filter("event_time < last_at"))
    peaks = sums.groupBy(*SERIES).agg(F.max(F.abs("away")).alias("peak"))
    shifts = (sums.join(peaks, SERIES).filter(F.abs("away") >= F.col("peak") * (1 - SAME)).groupBy(*SERIES, "readings", "mean", "spread")
              .agg(F.min(F.struct("event_time", "away", "n")).alias("at")))
    away, n = F.col("at.away"), F.col("at.n")
    return shifts.select(*SERIES, "readings", F.col("at.event_time").alias("shift_at"), (F.col("mean") + away / n).alias("mean_before"),
                         (F.col("mean") - away / (F.col("readings") - n)).alias("mean_after"),
                         (F.abs(away) / (F.col("spread") * F.sqrt("readings"))).alias("strength"))


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def time_weighted_daily_means(curated: DataFrame) -> DataFrame:
    """Daily mean of each site's sensor, each value weighted by how long it held.

    A value holds until the next event time of its series, for 24 hours at
    most and also across midnight; of several at one event time the highest.
    """
    instants = _finite(curated).groupBy(*SERIES, "day", "event_time").agg(F.max("value").alias("value"))
    days = instants.groupBy(*SERIES, "day").agg(F.min("event_time").alias("first_at"))
    days = days.select(*SERIES, "day", F.lead("first_at").over(_by_day()).alias("next_day_at"))
    longest = F.col("event_time") + F.expr(f"INTERVAL {LONGEST_HOLD}")
    held = (instants.withColumn("next_at", F.lead("event_time").over(_in_day())).join(days, [*SERIES, "day"])
            .withColumn("until", F.least(F.coalesce("next_at", "next_day_at"), longest))
            .withColumn("midnight", F.date_add("day", 1).cast("timestamp")))
    today = F.struct(F.col("day").alias("event_date"), _seconds(F.col("event_time"), F.least("until", "midnight")).alias("seconds"))
    tomorrow = F.struct(F.date_add("day", 1).alias("event_date"), _seconds(F.col("midnight"), F.col("until")).alias("seconds"))
    return (held.select(*SERIES, "value", F.explode(F.array(today, tomorrow)).alias("part")).select(*SERIES, "value", "part.*").filter("seconds > 0")
            .groupBy(*SERIES, "event_date")
            .agg(F.sum("seconds").alias("held_seconds"), (F.sum(F.col("value") * F.col("seconds")) / F.sum("seconds")).alias("mean_value")))
