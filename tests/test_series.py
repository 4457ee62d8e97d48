"""Site series, daily summaries and sessions against plain loops.  All readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from lakewatch.operators import series, summaries
from lakewatch.plans import lake_jobs
from lakewatch.schemas import CURATED_SCHEMA

START = dt.datetime(2026, 1, 1)


def curated(spark, readings):
    rows = [(kind, value, "C", at, bad, site, at and at.year, at and at.month, at and at.day) for kind, site, at, value, bad in readings]
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def hot_site(rng):
    """One site with most rows, over several days, among small ones; rows repeat and some lack a site or time."""
    rows = [("temperature", "hot" if rng.random() < 0.8 else f"s{rng.randrange(4)}", START + dt.timedelta(minutes=rng.randrange(8000)),
             round(20 + 3 * rng.random(), 1), rng.random() < 0.4) for _ in range(1500)]
    return rows + rows[:200] + [("temperature", None, START, 1.0, True), ("temperature", "hot", None, 1.0, True)]


def test_drift_equals_a_plain_loop_and_ignores_a_constant(spark):
    rows = hot_site(random.Random(1))
    want, by_series = {}, defaultdict(set)
    for kind, site, at, value, _ in rows:
        if site and at:
            by_series[site].add((at, value))
    for site, readings in by_series.items():
        values = [v for _, v in readings]
        mean = sum(values) / len(values)
        times = sorted({at for at, _ in readings})
        away = {t: sum(v - mean for at, v in readings if at <= t) for t in times[:-1]}
        peak = max(map(abs, away.values()))
        want[site] = min(t for t, d in away.items() if abs(d) >= peak * (1 - 1e-9)), peak / math.sqrt(sum((v - mean) ** 2 for v in values))
    for constant in (0, 1000):
        found = series.sensor_drift(curated(spark, [(k, s, at, v + constant, bad) for k, s, at, v, bad in rows])).collect()
        assert {r.source: r.shift_at for r in found} == {site: t for site, (t, _) in want.items()}
        assert all(math.isclose(r.strength, want[r.source][1], rel_tol=1e-6) for r in found)


def test_episodes_join_across_midnight(spark):
    rows = hot_site(random.Random(2))
    found = {(r.source, r.started_at): (r.last_anomaly_at, r.recovered_at, r.instants) for r in series.anomaly_episodes(curated(spark, rows)).collect()}
    want = {}
    for site in {site for _, site, _, _, _ in rows if site}:
        bad = defaultdict(bool)
        for _, of, at, _, flag in rows:
            if of == site and at:
                bad[at] |= flag
        run = []
        for at in [*sorted(bad), None]:
            if at and bad[at]:
                run.append(at)
            elif run:
                want[site, run[0]], run = (run[-1], at, len(run)), []
    assert found == want


def test_summaries_answer_any_period_within_the_error(spark):
    rng = random.Random(3)
    rows = [("humidity", "s", START + dt.timedelta(days=rng.choice([0, 1, 2, 5, 40]), seconds=i), round(rng.gauss(50, 9), 2), False) for i in range(30_000)]
    stored = summaries.daily_summaries(curated(spark, rows + [("humidity", "s", START, math.nan, False), ("humidity", "s", None, 1.0, False)]))
    for days in (3, 30):
        for r in summaries.rolling_quantiles(stored, days).collect():
            values = sorted(v for _, _, at, v, _ in rows if 0 <= (r.event_date - at.date()).days < days)
            assert r.readings == len(values)
            for q, value in ((0.5, r.p50_value), (0.95, r.p95_value)):
                ranks = [i for i, v in enumerate(values, 1) if v == value]
                assert ranks and ranks[0] - 0.01 * len(values) <= math.ceil(q * len(values)) <= ranks[-1] + 0.01 * len(values)


def test_quantile_job_covers_every_day_with_readings(spark, tiny):
    days = lake_jobs.rolling_quantiles(spark, tiny)
    assert days.count() == record_days(spark, tiny)


def record_days(spark, tables_dir):
    lake = spark.read.parquet(f"{tables_dir}/lake_readings.parquet").filter("event_time IS NOT NULL")
    return lake.selectExpr("sensor_type", "to_date(event_time)").distinct().count()
