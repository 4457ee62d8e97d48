"""Payloads and bodies that are almost one JSON object.  All texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakewatch.operators import corrupt, ingest, submissions
from lakewatch.plans import record_jobs
from lakewatch.rules import RuleSet
from lakewatch.schemas import RECORD_SCHEMA, SUBMISSION_SCHEMA

GOOD = '{"sensor": "temperature", "value": 20, "unit": "C"}'
NOT_ONE_OBJECT = {
    "trailing text": GOOD + " trailing", "stray brace": GOOD + "}", "stray bracket": GOOD + "]", "two objects": GOOD + GOOD,
    "objects in a list": f"{GOOD},{GOOD}", "more fields outside": GOOD + ',"x":1', "array": f"[{GOOD}]", "null": "null",
    "single quotes": GOOD.replace('"', "'"), "cut off": GOOD[:-1], "empty": "", "missing": None,
}
NOW = dt.datetime(2026, 3, 2)


def decoded(spark, text):
    rows = [(b"k", None if text is None else text.encode(), "sensor-events", 0, 0, NOW, 0)]
    return ingest.decode_records(spark.createDataFrame(rows, RECORD_SCHEMA))


@pytest.mark.parametrize("text", NOT_ONE_OBJECT.values(), ids=NOT_ONE_OBJECT)
def test_text_that_is_not_one_object_gives_nothing(spark, text):
    row = corrupt.mark_corrupt(decoded(spark, text), RuleSet()).first()
    assert (row.sensor, row.value, row.unit, row.reason) == (None, None, None, "unparseable")
    checked = submissions.check_submissions(spark.createDataFrame([(1, NOW, text)], SUBMISSION_SCHEMA), RuleSet()).first()
    assert (checked.status, checked.reason) == (400, "invalid_json")


def test_white_space_around_the_object_is_fine(spark):
    row = corrupt.mark_corrupt(decoded(spark, f"\n {GOOD} \t"), RuleSet()).first()
    assert (row.sensor, row.value, row.reason) == ("temperature", 20.0, None)


@pytest.mark.parametrize("field, sent, kept", [
    ("value", '"NaN"', None), ("value", '"20"', None), ("value", "true", None), ("sensor", "5", None), ("unit", '{"a": 1}', None),
    ("source", "7", None), ("source", "true", None), ("source", '"7"', "7"), ("unit", '"true"', "true"), ("value", "20", 20.0)])
def test_fields_keep_only_their_own_type(spark, field, sent, kept):
    body = {"sensor": '"temperature"', "value": "21.5", "unit": '"C"', "source": '"s"'} | {field: sent}
    row = decoded(spark, "{" + ", ".join(f"{json.dumps(k)}: {v}" for k, v in body.items()) + "}").first()
    assert row[field] == kept
    assert sum(row[f] is not None for f in body) == 3 + (kept is not None)


def test_quoted_nan_is_missing_and_bare_nan_out_of_range(spark):
    reasons = [corrupt.mark_corrupt(decoded(spark, f'{{"sensor": "temperature", "value": {v}}}'), RuleSet()).first().reason
               for v in ('"NaN"', "NaN")]
    assert reasons == ["missing_value", "out_of_range"]


@pytest.mark.parametrize("beside", ['"x": NaN', '"x": 1, "x": 2', '"x": {"unit": "C"}'])
def test_types_are_checked_whatever_else_the_object_holds(spark, beside):
    wrong = decoded(spark, '{"sensor": "temperature", "value": "NaN", "source": 7, "unit": NaN, %s}' % beside).first()
    assert (wrong.sensor, wrong.value, wrong.source, wrong.unit) == ("temperature", None, None, None)
    right = decoded(spark, '{"sensor": "[1", "value": NaN, "source": "7", "unit": "NaN", %s}' % beside).first()
    assert (right.sensor, str(right.value), right.source, right.unit) == ("[1", "nan", "7", "NaN")


def test_types_are_checked_once(spark, tiny):
    plan = record_jobs.window_stats(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 3  # one for each of sensor, unit and source at most
