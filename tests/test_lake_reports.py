"""Reports and lookups over a small hand-built curated table, including ties, gaps and one-row groups."""

from __future__ import annotations

import datetime as dt

import pytest

from lakewatch.operators import lookups, reports
from lakewatch.rules import RuleSet
from lakewatch.schemas import CURATED_SCHEMA


def row(sensor, value, ts, anomaly):
    return (sensor, value, "u", ts, anomaly, "site-1", ts.year, ts.month, ts.day)


@pytest.fixture(scope="module")
def curated(spark):
    rows = [
        row("temperature", 20.0, dt.datetime(2024, 1, 31, 23, 58), False),
        row("temperature", 36.0, dt.datetime(2024, 1, 31, 23, 59, 59, 999000), True),
        row("temperature", 40.0, dt.datetime(2024, 2, 1, 0, 0), True),
        row("temperature", 24.0, dt.datetime(2024, 2, 5, 12, 0), False),
        row("humidity", 50.0, dt.datetime(2024, 2, 1, 0, 1), False),
        row("humidity", 92.0, dt.datetime(2024, 2, 1, 0, 4), True),
        row("pressure", 985.0, dt.datetime(2024, 2, 5, 12, 1), True),
        ("temperature", 30.0, None, None, False, None, None, None, None),
    ]
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def test_sensor_profile(curated):
    got = {r.sensor_type: r for r in reports.sensor_profile(curated).collect()}
    t = got["temperature"]
    assert (t.min_value, t.max_value) == (20.0, 40.0)
    assert t.mean_value == pytest.approx(30.0)
    assert t.anomaly_rate_pct == pytest.approx(40.0)
    p = got["pressure"]
    assert p.stddev_value is None and p.anomaly_rate_pct == 100.0
    assert got["humidity"].stddev_value == pytest.approx(29.698485, rel=1e-6)


def test_daily_trend_leaves_out_undated_rows(curated):
    got = [tuple(r) for r in reports.daily_trend(curated, "temperature").collect()]
    assert got == [(2024, 1, 31, 28.0, 1), (2024, 2, 1, 40.0, 1), (2024, 2, 5, 24.0, 0)]


def test_counts_and_slices(curated):
    assert reports.count_readings(curated).first().readings == 8
    assert reports.count_readings(curated, "temperature", 2024, 2).first().readings == 2
    assert reports.slice_readings(curated, "humidity", 2024, 2, anomalies_only=True).count() == 1
    assert reports.slice_readings(curated, None, None, None).count() == 8


def test_top_anomaly_days_breaks_ties_by_earlier_day(curated):
    got = [tuple(r) for r in reports.top_anomaly_days(curated, 2).collect()]
    assert got == [(2024, 2, 1, 2), (2024, 1, 31, 1)]


def test_recent_daily_stats_skips_gaps(curated):
    got = lookups.recent_daily_stats(curated, RuleSet(), "temperature", 2).collect()
    assert [r.date for r in got] == ["2024-02-01", "2024-02-05"]


def test_recent_anomalies_format(curated):
    (r,) = lookups.recent_anomalies(curated, RuleSet(), "temperature", 1).collect()
    assert (r.value, r.timestamp) == (40.0, "2024-02-01T00:00:00.000000")


@pytest.mark.parametrize("kwargs", [{"sensor": "co2"}, {"sensor": "Temperature"}, {"days": 0},
                                    {"days": 91}, {"days": "3"}, {"days": True}])
def test_lookup_arguments_are_checked(curated, kwargs):
    args = {"sensor": "temperature", "days": 3, **kwargs}
    with pytest.raises(ValueError):
        lookups.recent_daily_stats(curated, RuleSet(), args["sensor"], args["days"])
