"""Bring together what a site's sensors measured at about the same time, as readings arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two minutes: Spark emits a row when the watermark is past it, so a millisecond less, the finest step of event times, lets it count when reached.
LATENESS = "119999 milliseconds"

def _site_of(sensor: str) -> Column:
    # A plain filter on the sensor would be moved below the watermark, which other sensors' readings must advance as well.
    # It stays above because it depends on the event time.
    return F.when(F.col("event_time").isNotNull() & (F.col("sensor_type") == sensor), F.col("source"))


def _slot(shift: int, seconds: int) -> Column:
    """Number of the time slot, four times ``seconds`` long, that lies ``shift`` seconds from a reading."""
    return F.floor((F.unix_seconds("event_time") + shift) / (4 * seconds))


def nearest_readings(curated: DataFrame, sensor: str, other: str, seconds: int = 60, lateness: str = LATENESS) -> DataFrame:
    """Each reading of ``sensor`` with the reading of ``other`` nearest to it at the same source, at most ``seconds`` away.

    Returns ``source, <sensor>_time, <sensor>, <other>_time, <other>``, one row
    per distinct source, time and value of ``sensor``.  Of two equally near
    readings the earlier one counts, of several at one instant the highest.
    Readings without a source or event time, or without a partner, give no row.

    On a stream in append mode a row comes once, when no nearer reading can
    arrive any more: the watermark, ``lateness`` behind the newest reading of
    any sensor, is ``seconds`` past it.  Older readings leave the state then.

    Readings meet by source and time slot, so a reading is compared with those
    of its few minutes only, however many its source has sent.
    """
    timed = curated.filter("event_time IS NOT NULL").withWatermark("event_time", lateness)
    own = timed.select(_site_of(sensor).alias("source"), F.col("event_time").alias(f"{sensor}_time"), F.col("value").alias(sensor), _slot(0, seconds).alias("_slot"))
    reached = F.when(_site_of(other).isNotNull(), F.sequence(_slot(-seconds, seconds), _slot(seconds, seconds)))
    others = timed.select(_site_of(other).alias("_site"), F.col("event_time").alias("_at"), F.col("value").alias("_value"), F.explode(reached).alias("_reached"))
    near = F.expr(f"source = _site AND _slot = _reached AND _at BETWEEN {sensor}_time - INTERVAL {seconds} SECONDS AND {sensor}_time + INTERVAL {seconds} SECONDS")
    away = F.abs(F.unix_micros("_at") - F.unix_micros(f"{sensor}_time"))
    key = ["source", f"{sensor}_time", sensor]
    return (own.join(others, near).groupBy(*key).agg(F.min(F.struct(away, F.unix_micros("_at").alias("at"), (-F.col("_value")).alias("less"))).alias("_best"))
            .select(*key, F.timestamp_micros("_best.at").alias(f"{other}_time"), (-F.col("_best.less")).alias(other)))
