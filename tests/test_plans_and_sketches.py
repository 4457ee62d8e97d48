"""Plan shape (pruning, pushdown, top-k, no Python) and the approximate and deduplicating jobs."""

from __future__ import annotations

import math

import duckdb
import pytest

from lakewatch.plans import lake_jobs, record_jobs, tables
from tests.compare import duck


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_sensor_month_count_prunes_partitions(spark, tiny):
    p = plan(lake_jobs.sensor_month_count(spark, tiny))
    scan = next(line for line in p.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [" in scan and "sensor_type" in scan.split("PartitionFilters:")[1]
    assert "year" in scan.split("PartitionFilters:")[1] and "month" in scan.split("PartitionFilters:")[1]


def test_filters_reach_the_scan(spark, tiny):
    p = plan(lake_jobs.recent_anomalies(spark, tiny))
    pushed = p.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(sensor_type,temperature)" in pushed and "EqualTo(is_anomaly,true)" in pushed
    assert "TakeOrderedAndProject" in p


def test_all_sensor_topn_limits_before_the_shuffle(spark, tiny):
    p = plan(lake_jobs.recent_anomalies_all_sensors(spark, tiny))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("job", [record_jobs.ingest_sensor_profile, record_jobs.corrupt_record_marks,
                                 lake_jobs.daily_value_quantiles, record_jobs.window_stats])
def test_no_python_on_the_data_path(spark, tiny, job):
    p = plan(job(spark, tiny))
    assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def _check_ranks(got, values_by_group, qs):
    for key, row_qs in got.items():
        values = sorted(values_by_group[key])
        n = len(values)
        for q, v in zip(qs, row_qs):
            exact = math.ceil(q * n)
            lo, hi = max(1, exact - math.ceil(0.01 * n)), min(n, exact + math.ceil(0.01 * n))
            assert v in values[lo - 1:hi], (key, q, v)


def test_daily_value_quantiles_within_one_percent_of_rank(spark, small):
    got = {(r.sensor_type, r.year, r.month, r.day): (r.p50_value, r.p95_value)
           for r in lake_jobs.daily_value_quantiles(spark, small).collect()}
    con = duck(small)
    rows = con.execute("SELECT sensor_type, year, month, day, value FROM lake_readings "
                       "WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL").fetchall()
    groups = {}
    for s, y, m, d, v in rows:
        groups.setdefault((s, y, m, d), []).append(v)
    assert set(got) == set(groups)
    _check_ranks(got, groups, (0.5, 0.95))


def test_ingestion_lag_quantiles_within_one_percent_of_rank(spark, small):
    got = {(r.sensor_type, r.ingest_date): (r.p50_lag_ms, r.p95_lag_ms, r.p99_lag_ms)
           for r in record_jobs.ingestion_lag_quantiles(spark, small).collect()}
    lags = record_jobs.ingestion_lag(spark, small)  # same rows, per hour
    assert sum(r.readings for r in lags.collect()) == sum(
        r.readings for r in record_jobs.ingestion_lag_quantiles(spark, small).collect())
    rows = [(r.sensor, r.kafka_ts.date(), r.lag) for r in record_jobs._flagged(spark, small, ()).filter(
        "event_time IS NOT NULL").selectExpr("sensor", "kafka_ts", "unix_millis(kafka_ts) - unix_millis(event_time) AS lag").collect()]
    groups = {}
    for s, d, lag in rows:
        groups.setdefault((s, d), []).append(lag)
    _check_ranks(got, groups, (0.5, 0.95, 0.99))


def test_drop_redeliveries_keeps_one_row_per_key(spark, small):
    deduped = lake_jobs.drop_redeliveries(spark, small)
    key = ["sensor_type", "source", "event_time", "value"]
    distinct = tables.lake(spark, small).select(*key).distinct().count()
    assert deduped.count() == distinct
    assert deduped.groupBy(*key).count().filter("count > 1").count() == 0


def test_publish_folder_holds_one_record_per_accepted_request(spark, tiny):
    from lakewatch.plans import submission_jobs
    published = submission_jobs.publish_readings(spark, tiny)
    accepted = submission_jobs.normalized_submissions(spark, tiny)
    assert published.count() == accepted.count()


def test_csv_export_replaces_earlier_output(spark, tiny):
    got = {r.sensor_type: r for r in lake_jobs.report_csv_export(spark, tiny).collect()}
    want = {r.sensor_type: r for r in lake_jobs.sensor_profile(spark, tiny).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ["mean_value", "min_value", "max_value", "stddev_value", "anomaly_rate_pct"]:
            text, value = getattr(got[k], c), getattr(w, c)
            if value is None:
                assert text is None
            else:
                assert math.isclose(float(text), value, rel_tol=1e-9)


def test_duckdb_available():
    assert duckdb.connect().execute("SELECT 1").fetchone() == (1,)
