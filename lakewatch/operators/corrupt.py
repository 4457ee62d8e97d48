"""Mark records as corrupt with the first failing reason instead of dropping them silently.

Reasons, first match wins:

* ``unparseable`` - payload NULL, empty, or not one complete JSON object;
* ``unknown_sensor`` - sensor NULL or not exactly a rule kind (so ``{}`` lands here);
* ``missing_value`` - value NULL (absent, null or wrongly typed);
* ``out_of_range`` - value NaN or outside the sensor's valid range.

A record is corrupt exactly when ``keep_valid`` would drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.operators.ingest import PAYLOAD_NULL, decode_records
from lakewatch.rules import RuleSet

REASONS = ("unparseable", "unknown_sensor", "missing_value", "out_of_range")


def with_object_flag(decoded: DataFrame) -> DataFrame:
    """Add ``is_object``: the payload is one complete JSON object."""
    return decoded.withColumn("is_object", ~F.col(PAYLOAD_NULL))


def mark_corrupt(decoded: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``is_corrupt`` and ``reason`` (NULL for valid readings) to the output of decode_records."""
    df = rules.with_rule(decoded, "sensor")
    value = F.col("value")
    reason = (F.when(F.col(PAYLOAD_NULL), F.lit("unparseable"))
              .when(RuleSet.known(), F.when(value.isNull(), F.lit("missing_value"))
                    .when(~RuleSet.in_range(value), F.lit("out_of_range")))
              .otherwise(F.lit("unknown_sensor")))
    return df.withColumn("reason", reason).withColumn("is_corrupt", F.col("reason").isNotNull())


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def mark_records(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Records decoded and marked, with their key and value bytes beside the decoded fields."""
    raw = records.withColumn("_record_value", F.col("value"))
    return mark_corrupt(decode_records(raw, ("partition", "offset", "key", "_record_value")), rules)


def quarantined(marked: DataFrame) -> DataFrame:
    """The corrupt ones of ``mark_records``: coordinates, key and value bytes unchanged, record time and reason."""
    return marked.filter(F.col("is_corrupt")).select(
        "partition", "offset", "key", F.col("_record_value").alias("value"),
        F.col("kafka_ts").alias("timestamp"), "reason")
