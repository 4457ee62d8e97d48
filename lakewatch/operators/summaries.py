"""Quantiles of any period from one stored summary per sensor and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A summary's size: ranks are off by about 0.4 % at most, also after merging, and it takes some 20 KB.
SKETCH_SIZE = 800
DAY = ["sensor_type", "event_date"]


def daily_summaries(curated: DataFrame) -> DataFrame:
    """``readings`` and a mergeable quantile ``sketch`` per sensor and day; readings without event time or number are left out."""
    return (curated.filter("event_time IS NOT NULL AND NOT isnan(value)").groupBy("sensor_type", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def rolling_quantiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Median and 95th percentile of the last ``days`` calendar days, for every sensor and day that has a summary."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    periods = (summaries.select("sensor_type", "event_date", "readings", "sketch", ahead.alias("ahead"))
               .withColumn("event_date", F.date_add("event_date", F.col("ahead"))).join(summaries.select(*DAY), DAY, "left_semi")
               .groupBy(*DAY).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch")))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return periods.select(*DAY, "readings", quantile(0.5).alias("p50_value"), quantile(0.95).alias("p95_value"))
