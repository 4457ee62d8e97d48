"""Group each site's readings on the stream into sessions of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A session of Spark ends one gap after its last reading and leaves that instant out.  With a microsecond more, readings
# exactly half an hour apart share a session.  The watermark is a millisecond later in return, the finest step of event times.
GAP, LATENESS = "1800000001 microseconds", "119999 milliseconds"


def site_sessions(flagged: DataFrame) -> DataFrame:
    """Sessions of readings at most 30 minutes apart, per ``source``, with two minutes of allowed lateness.

    ``flagged`` are valid readings with ``is_anomaly``.  On a stream in append
    mode each session is emitted once, when no reading can join it any more; a
    late one that is still allowed merges the sessions that it connects.
    Readings without a source have sessions of their own, whose ``source`` is
    NULL: they move the watermark like any other.
    """
    return (flagged.filter("event_time IS NOT NULL").withWatermark("event_time", LATENESS)
            .groupBy(F.session_window("event_time", GAP), "source")
            .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("last_reading_at"),
                 F.count(F.lit(1)).alias("readings"), F.count_if("is_anomaly").alias("anomaly_count")).drop("session_window"))
