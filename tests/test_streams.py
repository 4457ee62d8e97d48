"""Streams over a landing folder of record files: watermark and late rows, restarts, agreement with batch."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
import time
from lakewatch.rules import RuleSet
from lakewatch.schemas import RECORD_SCHEMA
from lakewatch.sources.lake import LakePaths, read_consumption, read_curated, read_raw
from lakewatch.sources.records import stream_records
from lakewatch.streaming.pairs import nearest_readings
from lakewatch.streaming.pipeline import await_all, run_pipeline
from lakewatch.streaming.silence import silent_sites

ONCE = {"availableNow": True}
DAY = dt.datetime(2024, 1, 1)


def ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def write_batches(spark, folder, batches):
    """One Parquet file per batch of made-up temperature readings at the given minutes:seconds."""
    offset = 0
    for batch in batches:
        rows = []
        for minute, second in batch:
            t = DAY + dt.timedelta(minutes=minute, seconds=second)
            body = {"sensor": "temperature", "value": 20.0 + minute, "unit": "C", "timestamp": ms(t),
                    "source": "site-1", "anomaly": False}
            rows.append((b"temperature", json.dumps(body).encode(), "sensor-events", 0, offset, t, 0))
            offset += 1
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def run(spark, landing, lake, zones_=("raw", "curated", "consumption")):
    stream = stream_records(spark, landing, max_files_per_trigger=1)
    await_all(run_pipeline(stream, lake, RuleSet(), ONCE, zones_))


def test_late_rows_counted_or_dropped_by_batch_watermark(spark):
    root = tempfile.mkdtemp(prefix="late-")
    landing, lake = f"{root}/landing", LakePaths(f"{root}/lake")
    write_batches(spark, landing, [[(1, 0), (6, 59)], [(7, 0)], [(2, 0)], [(3, 0), (5, 30)], [(12, 0)]])
    run(spark, landing, lake, ("consumption",))
    got = {r.window_start: r.observation_count for r in read_consumption(spark, lake.consumption).collect()}
    assert got == {DAY: 2, DAY + dt.timedelta(minutes=5): 3}
    run(spark, landing, lake, ("consumption",))
    assert read_consumption(spark, lake.consumption).count() == 2


def test_restart_adds_nothing_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    landing, lake = f"{root}/landing", LakePaths(f"{root}/lake")
    write_batches(spark, landing, [[(1, 0), (2, 0)], [(3, 0)]])
    run(spark, landing, lake)
    write_batches(spark, landing, [[(4, 0), (20, 0)]])
    run(spark, landing, lake)
    run(spark, landing, lake)
    curated = read_curated(spark, lake.curated)
    assert curated.count() == 5
    assert read_raw(spark, lake.raw).count() == 5
    assert curated.select("event_time").distinct().count() == 5
    assert {r.observation_count for r in read_consumption(spark, lake.consumption).collect()} == {4}


def streamed(spark, build, batches, schema, root):
    """What a query has emitted after each batch of rows, stopped and restarted between them."""
    spark.createDataFrame([], schema).write.parquet(f"{root}/in")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        out = build(spark.readStream.schema(schema).parquet(f"{root}/in"))
        await_all([out.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(**ONCE).format("parquet").start(f"{root}/out")])
        yield [tuple(r) for r in spark.read.schema(out.schema).parquet(f"{root}/out").collect()]


def test_one_alarm_per_silence_across_restarts(spark, tmp_path):
    def sign(source, hours, millis=0):  # made-up records; two of them are no valid readings
        at = DAY + dt.timedelta(hours=hours, milliseconds=millis)
        return (None, json.dumps({"sensor": "none", "source": source}).encode(), "sensor-events", 0, 0, at, 0)

    batches = [[sign("a", 0), sign("a", 0), sign("b", 0)], [sign("b", 6)], [sign(None, 6, 1)], [sign("a", 9), sign("b", 12, 1)], [sign(None, 40)]]
    alarm = lambda source, hours, millis=0: (source, *(DAY + dt.timedelta(hours=h, milliseconds=millis) for h in (hours, hours + 6)))
    want = [[], [], [alarm("a", 0)], [alarm("a", 0), alarm("b", 6)], [alarm("a", 0), alarm("a", 9), alarm("b", 6), alarm("b", 12, 1)]]
    got = [sorted(r for r in rows if r[0]) for rows in streamed(spark, silent_sites, batches, RECORD_SCHEMA, str(tmp_path / "cut"))]
    assert got == want
    whole = [sum(batches, [])]
    assert [sorted(r for r in rows if r[0]) for rows in streamed(spark, silent_sites, whole, RECORD_SCHEMA, str(tmp_path / "whole"))] == want[-1:]


def test_partners_are_sought_among_readings_of_about_the_same_time(spark):
    # made-up readings around the borders of time slots, before and after 1970
    times = {sensor: [s + k * 240 for k in (-2, 0, 1, 9) for s in steps] for sensor, steps in (("temperature", (-61, -1, 0, 59, 120)), ("humidity", (-60, 0.5, 61, 180)))}
    rows = [(sensor, float(i), "a", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)) for sensor, at in times.items() for i, s in enumerate(at)]
    paired = nearest_readings(spark.createDataFrame(rows, "sensor_type string, value double, source string, event_time timestamp"), "temperature", "humidity")
    want = {}
    for i, t in enumerate(times["temperature"]):
        near = [(abs(h - t), h, -float(j)) for j, h in enumerate(times["humidity"]) if abs(h - t) <= 60]
        if near:
            want[float(i)] = -min(near)[2]
    got = paired.collect()
    assert {r.temperature: r.humidity for r in got} == want and len(got) == len(want) > 8
    assert re.search(r"Join \[source#\d+, _slot#\d+L?\]", paired._jdf.queryExecution().sparkPlan().toString())


def test_nearest_partner_once_it_is_certain(spark, tmp_path):
    at = lambda seconds: DAY + dt.timedelta(seconds=seconds)
    row = lambda sensor, value, source, seconds: (sensor, value, source, at(seconds))
    schema = "sensor_type string, value double, source string, event_time timestamp"
    first = [row("temperature", 20.0, "a", 100), row("temperature", 20.0, "a", 100), row("humidity", 50.0, "a", 160), row("humidity", 51.0, "b", 100),
             row("temperature", 21.0, "a", 300), row("humidity", 52.0, "a", 290), row("humidity", 53.0, "a", 310), row("humidity", 54.0, "a", 290),
             row("temperature", 22.0, "a", 500), row("humidity", 55.0, "a", 560.001), row("temperature", 23.0, None, 100), row("humidity", 56.0, None, 100)]
    late, last = [row("humidity", 57.0, "a", 441), row("pressure", 1000.0, None, 679.999)], [row("pressure", 1000.0, None, 680)]
    pairs = [("a", at(100), 20.0, at(160), 50.0), ("a", at(300), 21.0, at(290), 54.0), ("a", at(500), 22.0, at(441), 57.0)]
    build = lambda df: nearest_readings(df, "temperature", "humidity")
    assert [sorted(r) for r in streamed(spark, build, [first, late, last], schema, str(tmp_path))] == [pairs[:2], pairs[:2], pairs]
    assert sorted(map(tuple, build(spark.createDataFrame(first + late + last, schema)).collect())) == pairs
