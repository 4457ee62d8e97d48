"""Notice sites that have stopped sending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.operators.ingest import decode_records


def silent_sites(records: DataFrame, hours: int = 6) -> DataFrame:
    """Per ``source`` and silence: when it began, and when it had lasted ``hours``.

    Every record that names its source is a sign of life, valid or not.  On a
    stream in append mode an alarm comes as soon as any later record, of
    whatever site, shows that the time is up; it doesn't wait for the silent
    site.  Each silence gives one alarm, also across restarts.  State is one
    open session per site.  Records may arrive up to ``hours`` out of order.

    Records without a source move the clock like any other and have alarms
    of their own, whose ``source`` is NULL.  In a batch the last silence of each
    site is returned even if it hasn't lasted long enough yet.
    """
    # Spark leaves the end of a session out; with a microsecond more, a record exactly ``hours`` later still ends the silence.
    gap = f"{hours * 3_600_000_000 + 1} microseconds"
    signs = decode_records(records, ()).filter("kafka_ts IS NOT NULL").withWatermark("kafka_ts", "0 seconds")
    return (signs.groupBy(F.session_window("kafka_ts", gap), "source").agg(F.max("kafka_ts").alias("silent_since"))
            .select("source", "silent_since", (F.col("silent_since") + F.expr(f"INTERVAL {hours} HOURS")).alias("alarm_at")))
