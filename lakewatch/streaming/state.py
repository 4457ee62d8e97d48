"""Stateful stream operators: latest reading per sensor, running reject totals, redelivery removal.

State stays bounded: the latest-reading and reject totals keep one row per
sensor kind or reason, and deduplication keeps a key only until the
event-time watermark passes it.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakewatch.operators.corrupt import mark_corrupt
from lakewatch.operators.ingest import decode_records, enrich
from lakewatch.operators.lookups import WIRE, latest_key
from lakewatch.operators.quality import REDELIVERY_KEY
from lakewatch.operators.zones import to_curated
from lakewatch.rules import RuleSet
from lakewatch.schemas import CURATED_PARTITIONS, PAYLOAD_SCHEMA
from lakewatch.sources.sinks import DEFAULT_TRIGGER
from lakewatch.streaming import snapshots

LATEST_SCHEMA = PAYLOAD_SCHEMA
REJECT_SCHEMA = T.StructType([T.StructField("reason", T.StringType()), T.StructField("records", T.LongType())])


def _newest_per_sensor(df: DataFrame) -> DataFrame:
    best = df.groupBy("sensor").agg(F.min(latest_key()).alias("_best"))
    return best.select("sensor", *[F.col("_best").getField(c).alias(c) for c in WIRE if c != "sensor"])


def latest_readings_table(records: DataFrame, rules: RuleSet, table: str, checkpoint: str,
                          trigger: Optional[dict] = None) -> StreamingQuery:
    """Keep ``table`` holding, per rule kind seen, its newest reading as sent (valid or not).

    The stream keeps one running minimum of the "newest" key per sensor; each
    micro-batch upserts the sensors it changed into a new table version.
    """
    known = rules.with_rule(decode_records(records, ()), "sensor").filter(RuleSet.known())
    running = known.groupBy("sensor").agg(F.min(latest_key()).alias("_best"))

    versions = snapshots.VersionWriter(table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("sensor", *[F.col("_best").getField(c).alias(c) for c in WIRE if c != "sensor"])
        previous = snapshots.read_latest(spark, table, LATEST_SCHEMA, before=batch_id)
        merged = _newest_per_sensor(previous.unionByName(changed)).select(*WIRE)
        versions.write(merged, batch_id)

    return (running.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(upsert).start())


def reject_totals_table(records: DataFrame, rules: RuleSet, table: str, checkpoint: str,
                        trigger: Optional[dict] = None) -> StreamingQuery:
    """Keep ``table`` holding running record counts per reject reason, replaced in full each batch."""
    marked = mark_corrupt(decode_records(records, ()), rules).filter(F.col("reason").isNotNull())
    totals = marked.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))

    versions = snapshots.VersionWriter(table)

    def replace(batch: DataFrame, batch_id: int) -> None:
        versions.write(batch, batch_id)

    return (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(replace).start())


def drop_redeliveries_stream(curated_rows: DataFrame, lateness: str = "2 minutes") -> DataFrame:
    """Streaming redelivery removal: one row per (sensor_type, source, event_time, value).

    Rows without an event time cannot be bounded by the watermark and are left out.
    """
    timed = curated_rows.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    return timed.dropDuplicatesWithinWatermark(REDELIVERY_KEY)


def deduplicated_curated(records: DataFrame, rules: RuleSet, path: str, checkpoint: str,
                         trigger: Optional[dict] = None, lateness: str = "2 minutes") -> StreamingQuery:
    """Append deduplicated curated rows to a Parquet folder partitioned like the curated zone.

    State is kept by key, so each state task holds rows of every folder; rows
    are brought together by folder and hour before they are written.
    """
    rows = drop_redeliveries_stream(to_curated(enrich(records, rules, keep=())), lateness)
    rows = rows.repartition(*CURATED_PARTITIONS, F.hour("event_time"))
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).partitionBy(*CURATED_PARTITIONS)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start(path))

