"""Data-quality views of the ingest: redeliveries, ingestion delay, rejects, units and unknown kinds.

All are partial + final hash aggregates or a hash deduplication on a
high-cardinality key, so no group's raw rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions.time import lag_ms
from lakewatch.operators.corrupt import with_object_flag
from lakewatch.rules import RULE_UNIT, RuleSet

# A stored reading has no id; these columns identify a redelivered copy.
REDELIVERY_KEY = ["sensor_type", "source", "event_time", "value"]


def drop_redeliveries(curated: DataFrame) -> DataFrame:
    """One row per distinct (sensor_type, source, event_time, value); NULL equals NULL.

    The remaining columns are those of any one row of the group.
    """
    return curated.dropDuplicates(REDELIVERY_KEY)


def _timed(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("event_time").isNotNull()).withColumn(
        "lag_ms", lag_ms(F.col("kafka_ts"), F.col("event_time")))


def ingestion_lag(enriched: DataFrame) -> DataFrame:
    """Per sensor and ingestion hour: readings and their mean and max delay from measurement to ingestion."""
    return (_timed(enriched)
            .groupBy(F.col("sensor").alias("sensor_type"),
                     F.date_trunc("hour", "kafka_ts").alias("ingest_hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("lag_ms").alias("mean_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms")))


def ingestion_lag_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor and ingestion day: readings and approximate p50, p95, p99 of the delay (bounded sketches)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (_timed(enriched)
            .groupBy(F.col("sensor").alias("sensor_type"), F.to_date("kafka_ts").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("sensor_type", "ingest_date", "readings",
                    F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"),
                    F.col("_q")[2].alias("p99_lag_ms")))


def late_ingest_days(enriched: DataFrame) -> DataFrame:
    """Readings ingested on a later UTC day than measured, per sensor, event day and ingestion day."""
    df = enriched.filter(F.col("event_time").isNotNull()).select(
        F.col("sensor").alias("sensor_type"),
        F.to_date("event_time").alias("event_date"),
        F.to_date("kafka_ts").alias("ingest_date"))
    return (df.filter(F.col("ingest_date") > F.col("event_date"))
            .groupBy("sensor_type", "event_date", "ingest_date")
            .agg(F.count(F.lit(1)).alias("readings")))


def unit_mismatches(valid: DataFrame, rules: RuleSet) -> DataFrame:
    """Valid readings whose unit is NULL or differs from the rule's canonical unit, per sensor and unit."""
    df = valid if RULE_UNIT in valid.columns else rules.with_rule(valid, "sensor")
    unit = F.col("unit")
    return (df.filter(unit.isNull() | (unit != F.col(RULE_UNIT)))
            .groupBy(F.col("sensor").alias("sensor_type"), "unit")
            .agg(F.count(F.lit(1)).alias("readings")))


def unknown_sensor_kinds(decoded: DataFrame, rules: RuleSet) -> DataFrame:
    """Sensor names without a rule in complete JSON payloads, with record counts and how many had a number."""
    df = with_object_flag(rules.with_rule(decoded, "sensor").filter(~RuleSet.known()))
    value = F.col("value")
    return (df.filter(F.col("is_object"))
            .groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(value.isNotNull() & ~F.isnan(value)).alias("with_value")))


def sender_flag_disagreement(flagged: DataFrame) -> DataFrame:
    """Per sensor: valid readings, rule anomalies, and where the sender's flag disagrees or is missing."""
    sender, rule = F.col("anomaly"), F.col("is_anomaly_detected")
    return (flagged.groupBy(F.col("sensor").alias("sensor_type"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(rule).alias("rule_anomalies"),
                 F.count_if((sender == F.lit(False)) & rule).alias("sender_false_rule_true"),
                 F.count_if((sender == F.lit(True)) & ~rule).alias("sender_true_rule_false"),
                 F.count_if(sender.isNull()).alias("sender_null")))


def hourly_ingest_volume(decoded: DataFrame, rules: RuleSet) -> DataFrame:
    """Per ingestion hour: records that arrived and how many were valid readings."""
    df = rules.with_rule(decoded, "sensor")
    return (df.groupBy(F.date_trunc("hour", "kafka_ts").alias("ingest_hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(RuleSet.valid(F.col("value"))).alias("valid_records")))


def reject_reason_counts(marked: DataFrame) -> DataFrame:
    """Rejected records per ingestion day and reason."""
    return (marked.filter(F.col("reason").isNotNull())
            .groupBy(F.to_date("kafka_ts").alias("ingest_date"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def source_activity(curated: DataFrame) -> DataFrame:
    """Per sending site (NULL is its own group): readings, sensor kinds, anomaly rate, first and last event.

    Shows hot and silent sites; one partial + final aggregate, so a site
    holding a large share of the rows is combined next to the scan.
    """
    return (curated.groupBy("source")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("sensor_type").alias("sensor_kinds"),
                 (F.count_if(F.col("is_anomaly")) / F.count(F.lit(1)) * 100).alias("anomaly_rate_pct"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time")))


def topic_delivery_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: lost offsets, records delivered more than once and payloads sent again.

    A payload counts as sent again if key and value equal those at a lower
    offset; NULL and empty values never do.  Copies of a record add only to
    ``records`` and ``redelivered``.
    """
    place = ["topic", "partition"]
    offsets = records.groupBy(*place, "offset").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.struct("key", "value")).alias("payload"))
    counts = offsets.groupBy(*place).agg(
        F.sum("n").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("distinct"))
    # Of each payload's offsets all but the lowest are repeats.
    again = (offsets.filter(F.octet_length("payload.value") > 0)
             .groupBy(*place, F.sha2(F.col("payload.value"), 256), F.sha2(F.col("payload.key"), 256))
             .agg((F.count(F.lit(1)) - 1).alias("again")).groupBy(*place).agg(F.sum("again").alias("resent_payloads")))
    return counts.join(again, place, "left").select(
        *place, "records", "first_offset", "last_offset", (F.col("records") - F.col("distinct")).alias("redelivered"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct")).alias("missing_offsets"),
        F.coalesce("resent_payloads", F.lit(0)).alias("resent_payloads"))
