"""HTTP-style intake of posted readings, as table operators over a request log.

Each body is checked in order, first failure winning:

* NULL, empty, not a JSON object, or an empty object -> 400 ``invalid_json``;
* key ``sensor`` or ``value`` absent -> 400 ``missing_field``;
* sensor not exactly a rule kind -> 422 ``unknown_sensor``;
* value not a JSON number and not a string holding a finite decimal number
  (booleans, null, ``"x"``, ``"nan"``, ``"inf"`` fail) -> 422 ``not_a_number``;
* otherwise 201.  There is no range check here; ingest validation applies it later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.functions.json import only_object, parse_marked
from lakewatch.rules import RULE_MAX, RULE_MIN, RuleSet

# Body fields read as text: a JSON number keeps its literal text, a JSON
# string its content, other JSON values their JSON text; null gives NULL.
_BODY_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("unit", T.StringType()),
])
# A decimal number as text, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return (F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
            & number.isNotNull() & ~F.isnan(number)
            & (F.abs(number) != F.lit(float("inf"))))


def parse_bodies(submissions: DataFrame) -> DataFrame:
    """Add the body's keys and its sensor, value and unit as text (each parse runs once per row)."""
    body = F.col("body")
    parsed = submissions.select(
        "*",
        F.explode(F.array(F.struct(
            F.json_object_keys(body).alias("keys"),
            parse_marked(body, _BODY_SCHEMA).alias("marked"),
        ))).alias("_parsed")).withColumn("_fields", only_object(F.col("_parsed.marked")))
    return parsed.select(
        *submissions.columns,
        F.when(F.col("_fields").isNotNull(), F.col("_parsed.keys")).alias("_keys"),
        F.col("_fields.sensor").alias("_sensor"),
        F.col("_fields.value").alias("_value_text"),
        F.col("_fields.unit").alias("_unit"),
    )


def check_submissions(submissions: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``status`` (201, 400 or 422) and ``reason`` (NULL when accepted) to each request."""
    df = rules.with_rule(parse_bodies(submissions), "_sensor")
    keys = F.col("_keys")

    def has(key: str) -> Column:
        return F.array_contains(keys, key)

    reason = (F.when(keys.isNull() | (F.size(keys) == 0), F.lit("invalid_json"))
              .when(~has("sensor") | ~has("value"), F.lit("missing_field"))
              .when(~RuleSet.known(), F.lit("unknown_sensor"))
              .when(~_finite_number(F.col("_value_text")), F.lit("not_a_number")))
    status = (F.when(reason.isNull(), F.lit(201))
              .when(reason.isin("invalid_json", "missing_field"), F.lit(400))
              .otherwise(F.lit(422)))
    return df.withColumn("reason", reason).withColumn("status", status.cast("int"))


def normalize_submissions(checked: DataFrame, received_at: Column = None) -> DataFrame:
    """Accepted requests as wire readings: unit defaults to "", timestamp is receipt time in epoch ms,
    source is ``api`` and the sender flag is false."""
    when = F.col("received_at") if received_at is None else received_at
    unit = F.when(F.array_contains(F.col("_keys"), "unit"), F.col("_unit")).otherwise(F.lit(""))
    return checked.filter(F.col("status") == 201).select(
        "request_id",
        F.col("_sensor").alias("sensor"),
        F.col("_value_text").try_cast("double").alias("value"),
        unit.alias("unit"),
        F.unix_millis(when).alias("timestamp"),
        F.lit("api").alias("source"),
        F.lit(False).alias("anomaly"),
    )


def accepted_then_dropped(normalized: DataFrame, rules: RuleSet) -> DataFrame:
    """Accepted readings whose value lies outside their sensor's valid range."""
    df = rules.with_rule(normalized, "sensor")
    return (df.filter(~F.col("value").between(F.col(RULE_MIN), F.col(RULE_MAX)))
            .select("request_id", "sensor", "value",
                    F.col(RULE_MIN).alias("valid_min"), F.col(RULE_MAX).alias("valid_max")))


def outcomes_daily(checked: DataFrame) -> DataFrame:
    """Requests per receipt day, status and reason (NULL reason is its own group)."""
    return (checked.groupBy(F.to_date("received_at").alias("received_date"), "status", "reason")
            .agg(F.count(F.lit(1)).alias("requests")))
