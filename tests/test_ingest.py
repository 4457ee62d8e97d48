"""Decoding, event time, validation, flagging and corrupt marks on hand-built records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakewatch.operators import corrupt, ingest, zones
from lakewatch.rules import RuleSet
from lakewatch.schemas import RECORD_SCHEMA

T0 = 1772410323421  # 2026-03-02T00:12:03.421Z in epoch ms


def records(spark, payloads):
    """Topic records around made-up payloads (text, or None for a NULL value)."""
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(None if p is None else b"k", None if p is None else p.encode("utf-8"), "sensor-events", 0, i,
             base + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def reading(sensor="temperature", value=20.5, **extra):
    body = {"sensor": sensor, "value": value, "unit": "C", "timestamp": T0, "source": "site-1", "anomaly": False}
    body.update(extra)
    return json.dumps(body)


def test_decode_payload_shapes(spark):
    payloads = [
        None, "", "not json", '{"sensor": "temperature", "val', "[1]", "null", "{}",
        '{"Sensor": "temperature", "value": 20}',
        '{"sensor": "temperature", "value": "20.5"}',
        '{"sensor": "temperature", "value": true}',
        '{"sensor": "temperature", "value": NaN}',
        '{"sensor": "temperature", "value": 20}',
        reading(extra_key="ignored"),
        reading(timestamp="2026-03-02T00:12:03.421"),
        reading(timestamp=1772410323421.5),
    ]
    got = ingest.decode_records(records(spark, payloads)).orderBy("offset").collect()
    assert [r.sensor for r in got[:7]] == [None] * 7
    assert all(r.value is None for r in got[:7])
    assert got[7].sensor is None and got[7].value == 20.0
    assert got[8].sensor == "temperature" and got[8].value is None
    assert got[9].value is None
    assert got[10].value != got[10].value  # NaN
    assert got[11].value == 20.0
    assert got[12].timestamp == T0 and got[12].unit == "C"
    assert got[13].timestamp is None and got[13].value == 20.5
    assert got[14].timestamp is None


def test_reasons_follow_first_failure(spark):
    payloads = [None, "", "plain text", "[1]", "{}", '{"Sensor": "temperature", "value": 20}',
                reading("co2"), reading("Temperature"), reading("humidity "),
                '{"sensor": "temperature", "value": "20.5"}', '{"sensor": "temperature"}',
                '{"sensor": "temperature", "value": NaN}', reading(value=45.01), reading(value=45)]
    want = ["unparseable"] * 4 + ["unknown_sensor"] * 5 + ["missing_value"] * 2 + ["out_of_range"] * 2 + [None]
    rules = RuleSet()
    marked = corrupt.mark_corrupt(ingest.decode_records(records(spark, payloads)), rules).orderBy("offset")
    got = [(r.reason, r.is_corrupt) for r in marked.collect()]
    assert got == [(w, w is not None) for w in want]


@pytest.mark.parametrize("sensor,dropped,normal,anomalous", [
    ("temperature", [14.99, 45.01], [15, 35], [35.01, 45]),
    ("humidity", [29.99, 95.01], [30, 90], [90.01, 95]),
    ("pressure", [979.99, 1040.01], [990, 1030], [980, 989.99, 1030.01, 1040]),
])
def test_range_and_threshold_boundaries(spark, sensor, dropped, normal, anomalous):
    values = dropped + normal + anomalous
    df = ingest.enrich(records(spark, [reading(sensor, v) for v in values]), RuleSet())
    got = {r.value: r.is_anomaly_detected for r in df.collect()}
    assert set(got) == {float(v) for v in normal + anomalous}
    assert all(got[float(v)] is False for v in normal)
    assert all(got[float(v)] is True for v in anomalous)


def test_sender_flag_never_changes_rule_flag(spark):
    df = ingest.enrich(records(spark, [reading(value=40, anomaly=False), reading(value=20, anomaly=True)]),
                       RuleSet())
    got = sorted((r.value, r.anomaly, r.is_anomaly_detected) for r in df.collect())
    assert got == [(20.0, True, False), (40.0, False, True)]


def test_event_time_guard(spark):
    payloads = [reading(timestamp=T0), reading(timestamp=T0 // 1000), reading(timestamp=T0 * 1000),
                reading(timestamp=-1), reading(timestamp=253402300799999), reading(timestamp=253402300800000)]
    got = ingest.with_event_time(ingest.decode_records(records(spark, payloads))).orderBy("offset").collect()
    assert got[0].event_time == dt.datetime(2026, 3, 2, 0, 12, 3, 421000)
    assert got[1].event_time.year == 1970 and got[1].event_time.month == 1
    assert got[2].event_time is None
    assert got[3].event_time == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert got[4].event_time == dt.datetime(9999, 12, 31, 23, 59, 59, 999000)
    assert got[5].event_time is None


def test_valid_reading_without_timestamp_is_kept(spark):
    df = zones.to_curated(ingest.enrich(records(spark, [reading(timestamp=None)]), RuleSet()))
    (row,) = df.collect()
    assert row.event_time is None and row.year is None and row.value == 20.5


def test_raw_json_round_trip(spark):
    flagged = ingest.enrich(records(spark, [reading(value=36.5), reading(value=20, unit=None)]), RuleSet())
    raw = zones.to_raw(flagged)
    schema = ("sensor string, value double, unit string, timestamp bigint, source string, anomaly boolean, "
              "kafka_ts timestamp, event_time timestamp, is_anomaly_detected boolean")
    back = raw.select(F.from_json("raw_json", schema).alias("j"), "ingestion_ts").select("j.*", "ingestion_ts")
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) + (r.kafka_ts,) for r in flagged.select(
        "sensor", "value", "unit", "timestamp", "source", "anomaly", "kafka_ts", "event_time",
        "is_anomaly_detected").collect())
    assert got == want
    assert sum('"unit"' not in r.raw_json for r in raw.collect()) == 1


def test_valid_plus_corrupt_is_every_record(spark, small):
    from lakewatch.plans import record_jobs
    n = record_jobs.tables.records(spark, small).count()
    marks = record_jobs.corrupt_record_marks(spark, small)
    valid = record_jobs.valid_readings(spark, small).count()
    assert marks.count() == n
    assert marks.filter("is_corrupt").count() + valid == n


def test_decode_parses_payload_once(spark, tiny):
    from lakewatch.plans import record_jobs
    plan = record_jobs.valid_readings(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1
    # Doubtful fields are looked up again: each of three texts as four other types, the number as text.  None is copied elsewhere.
    assert plan.count("from_json(StructField") == 3 * 4 + 1 == plan.count("from_json") - 1
    assert "EvalPython" not in plan
