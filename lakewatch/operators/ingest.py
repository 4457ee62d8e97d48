"""From topic records to validated, flagged readings.

decode_records -> with_event_time -> keep_valid -> flag_anomalies.  Every
step is a projection or a filter, so the chain runs in one pipelined stage
and works the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions.json import field_as_typed, only_object, parse_marked
from lakewatch.functions.time import epoch_ms_to_timestamp
from lakewatch.rules import RULE_COLUMNS, RuleSet
from lakewatch.schemas import PAYLOAD_SCHEMA

# Hidden column carried by decode_records for the corrupt-record checks.
PAYLOAD_NULL = "_payload_null"
DECODE_HIDDEN = [PAYLOAD_NULL]


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each record's UTF-8 JSON value into the six wire fields.

    Keeps the ``keep`` record columns, adds the payload fields (sensor, value,
    unit, timestamp, source, anomaly) and ``kafka_ts`` (the record time).  No
    row is dropped; a payload that is not one complete JSON object gives NULL
    fields, and so does a field of the wrong JSON type.  The payload is parsed
    once, and its types are checked once: ``explode(array(...))`` stops the
    optimizer from copying either into every later predicate.  The hidden ``_payload_null`` tells the
    corrupt-record checks that there was no object; ``public`` drops it.
    """
    text = F.col("value").cast("string")
    parsed = records.select(
        *[F.col(c) for c in keep],
        F.col("timestamp").alias("kafka_ts"),
        text.alias("_text"),
        F.explode(F.array(parse_marked(text, PAYLOAD_SCHEMA))).alias("_marked"),
    ).withColumn("_payload", only_object(F.col("_marked")))
    typed = [field_as_typed(F.col("_text"), f.name, F.col("_payload").getField(f.name), f.dataType).alias(f.name)
             for f in PAYLOAD_SCHEMA.fields]
    checked = F.explode(F.array(F.struct(*typed, F.col("_payload").isNull().alias(PAYLOAD_NULL)))).alias("_checked")
    return parsed.select(*keep, checked, "kafka_ts").select(
        *keep, *[F.col("_checked").getField(f.name).alias(f.name) for f in PAYLOAD_SCHEMA.fields], "kafka_ts",
        F.col("_checked").getField(PAYLOAD_NULL).alias(PAYLOAD_NULL))


def public(df: DataFrame) -> DataFrame:
    """Drop the hidden decode and rule columns."""
    return df.drop(*[c for c in DECODE_HIDDEN + RULE_COLUMNS if c in df.columns])


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` from the epoch-ms ``timestamp``; NULL when absent or outside years 1 to 9999."""
    return decoded.withColumn("event_time", epoch_ms_to_timestamp(F.col("timestamp")))


def keep_valid(decoded: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep readings of a known sensor whose value is not NULL or NaN and lies in the valid range.

    Leaves the ``_rule_*`` columns attached for flag_anomalies.
    """
    return rules.with_rule(decoded, "sensor").filter(RuleSet.valid(F.col("value")))


def flag_anomalies(valid: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``is_anomaly_detected`` from the rule thresholds; the sender's ``anomaly`` is left as sent."""
    if not set(RULE_COLUMNS) <= set(valid.columns):
        valid = rules.with_rule(valid, "sensor")
    return valid.withColumn("is_anomaly_detected", RuleSet.anomalous(F.col("value")))


def enrich(records: DataFrame, rules: RuleSet, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """decode -> event time -> validate -> flag, without the hidden columns."""
    decoded = with_event_time(decode_records(records, keep))
    return public(flag_anomalies(keep_valid(decoded, rules), rules))
