"""The rule set gives the same answers compiled into expressions and joined as a large table."""

from __future__ import annotations

import pytest

from lakewatch.operators import corrupt, ingest
from lakewatch.plans import tables
from lakewatch.rules import DEFAULT_RULES, MAX_INLINE_RULES, Rule, RuleSet
from lakewatch.schemas import RULES_SCHEMA


def big_rule_table(spark):
    # The three real kinds plus made-up kinds that never occur, enough to exceed the inline limit.
    extra = [Rule(f"kind-{i:04d}", "x", 0.0, 1.0, None, 0.5) for i in range(MAX_INLINE_RULES + 10)]
    rows = [(r.sensor, r.unit, r.valid_min, r.valid_max, r.anomaly_below, r.anomaly_above)
            for r in list(DEFAULT_RULES) + extra]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def test_large_rule_table_is_joined_with_same_results(spark, tiny):
    joined = RuleSet.from_table(big_rule_table(spark))
    inline = tables.rules(spark, tiny)
    assert not joined.inline and inline.inline
    records = tables.records(spark, tiny)
    cols = ["partition", "offset", "value", "is_anomaly_detected"]
    a = sorted(map(tuple, ingest.enrich(records, joined).select(*cols).collect()))
    b = sorted(map(tuple, ingest.enrich(records, inline).select(*cols).collect()))
    assert a == b
    ma = sorted(map(tuple, corrupt.mark_corrupt(ingest.decode_records(records), joined)
                    .select("partition", "offset", "reason").collect()), key=str)
    mb = sorted(map(tuple, corrupt.mark_corrupt(ingest.decode_records(records), inline)
                    .select("partition", "offset", "reason").collect()), key=str)
    assert ma == mb


def test_require_checks_exact_kind(spark):
    joined = RuleSet.from_table(big_rule_table(spark))
    joined.require("temperature")
    with pytest.raises(ValueError):
        joined.require("Temperature")
    with pytest.raises(ValueError):
        RuleSet().require("humidity ")


def test_rules_from_table_match_defaults(spark, tiny):
    assert tables.rules(spark, tiny).rules == DEFAULT_RULES


def test_duplicate_kinds_are_rejected():
    with pytest.raises(ValueError):
        RuleSet([DEFAULT_RULES[0], DEFAULT_RULES[0]])


def test_duplicate_kinds_are_rejected_in_a_large_table_too(spark):
    table = big_rule_table(spark)
    with pytest.raises(ValueError):
        RuleSet.from_table(table.union(table.filter("sensor = 'humidity'")))


def test_a_rule_can_be_looked_up_in_a_large_table(spark):
    assert RuleSet.from_table(big_rule_table(spark)).get("humidity") == RuleSet().get("humidity")
