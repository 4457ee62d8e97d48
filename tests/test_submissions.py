"""Submission checks, normalisation and the keyed publish round trip on hand-built request bodies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakewatch.operators import ingest
from lakewatch.operators import submissions as ops
from lakewatch.rules import RuleSet
from lakewatch.schemas import SUBMISSION_SCHEMA
from lakewatch.sources.sinks import encode_records

# Made-up request bodies, one per check outcome.
CASES = [
    ('{"sensor":"temperature","value":29.5}', 201, None),
    ('{"sensor":"humidity","value":"55","unit":"%"}', 201, None),
    ('{"sensor":"temperature","value":500}', 201, None),
    ("not json", 400, "invalid_json"),
    ("{}", 400, "invalid_json"),
    ("", 400, "invalid_json"),
    (None, 400, "invalid_json"),
    ("[1]", 400, "invalid_json"),
    ('{"sensor":"pressure"}', 400, "missing_field"),
    ('{"sensor":"co2","value":"x"}', 422, "unknown_sensor"),
    ('{"sensor":"temperature ","value":20}', 422, "unknown_sensor"),
    ('{"sensor":"pressure","value":"x"}', 422, "not_a_number"),
    ('{"sensor":"pressure","value":null}', 422, "not_a_number"),
    ('{"sensor":"pressure","value":true}', 422, "not_a_number"),
    ('{"sensor":"pressure","value":"nan"}', 422, "not_a_number"),
    ('{"sensor":"pressure","value":"inf"}', 422, "not_a_number"),
    ('{"sensor":"pressure","value":1000,"unit":null}', 201, None),
]
RECEIVED = dt.datetime(2026, 3, 3, 4, 10, 52, 789000)


def submissions(spark):
    rows = [(i, RECEIVED, body) for i, (body, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, SUBMISSION_SCHEMA)


def test_status_and_reason(spark):
    got = ops.check_submissions(submissions(spark), RuleSet()).orderBy("request_id").collect()
    assert [(r.status, r.reason) for r in got] == [(s, r) for _, s, r in CASES]


def test_normalised_readings(spark):
    got = {r.request_id: r for r in ops.normalize_submissions(ops.check_submissions(submissions(spark),
                                                                                    RuleSet())).collect()}
    assert sorted(got) == [0, 1, 2, 16]
    assert (got[0].unit, got[0].value, got[0].source, got[0].anomaly) == ("", 29.5, "api", False)
    assert (got[1].unit, got[1].value) == ("%", 55.0)
    assert got[16].unit is None
    assert got[0].timestamp == 1772511052789


def test_accepted_then_dropped(spark):
    normalized = ops.normalize_submissions(ops.check_submissions(submissions(spark), RuleSet()))
    got = [(r.request_id, r.valid_max) for r in ops.accepted_then_dropped(normalized, RuleSet()).collect()]
    assert got == [(2, 45.0)]


def test_published_records_decode_to_their_readings(spark):
    normalized = ops.normalize_submissions(ops.check_submissions(submissions(spark), RuleSet()))
    encoded = encode_records(normalized).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
    back = ingest.public(ingest.decode_records(encoded, ()))
    cols = ["sensor", "value", "unit", "timestamp", "source", "anomaly"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == \
        sorted(map(tuple, normalized.select(*cols).collect()), key=str)
    keys = {bytes(r.key).decode() for r in encoded.collect()}
    assert keys == {"temperature", "humidity", "pressure"}
