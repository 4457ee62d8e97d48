"""Repairs of a lake: late windows, lost curated readings, a new sensor kind.  Made-up readings are made up for the test."""

from __future__ import annotations

from collections import Counter
from lakewatch.operators.zones import to_curated
from lakewatch.operators.ingest import enrich
from lakewatch.plans import tables
from lakewatch.streaming.backfill import may_name


def rows(df):
    return Counter(map(repr, map(tuple, df.collect())))


def test_only_records_that_can_be_of_the_new_kind_are_replayed(spark):
    # made-up payloads: the name as it is, written with an escape, absent, and no payload
    payloads = [b'{"sensor": "co2"}', b'{"sensor": "co\\u0032"}', b'{"sensor": "humidity"}', None]
    kept = may_name(spark.createDataFrame([(p,) for p in payloads], "value binary"), "co2")
    assert [bytes(r.value) for r in kept.collect()] == payloads[:2]
