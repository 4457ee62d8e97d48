"""Row shapes of the raw and curated zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.schemas import CURATED_COLUMNS

# The enriched fields packed into a raw-zone row, in order.
ENRICHED_FIELDS = ["sensor", "value", "unit", "timestamp", "source", "anomaly",
                   "kafka_ts", "event_time", "is_anomaly_detected"]


def to_raw(enriched: DataFrame) -> DataFrame:
    """Pack each enriched reading as JSON (NULL fields omitted) with its ingestion time and UTC hour parts."""
    ts = F.col("kafka_ts")
    return enriched.select(
        F.to_json(F.struct(*ENRICHED_FIELDS)).alias("raw_json"),
        ts.alias("ingestion_ts"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    )


def to_curated(enriched: DataFrame) -> DataFrame:
    """Curated row: sensor as ``sensor_type``, the rule flag as ``is_anomaly``, event-day parts."""
    et = F.col("event_time")
    return enriched.select(
        F.col("sensor").alias("sensor_type"),
        "value",
        "unit",
        "event_time",
        F.col("is_anomaly_detected").alias("is_anomaly"),
        "source",
        F.year(et).alias("year"),
        F.month(et).alias("month"),
        F.dayofmonth(et).alias("day"),
    ).select(*CURATED_COLUMNS)
