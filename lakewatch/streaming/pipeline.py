"""The three-zone ingest as independent, checkpointed streaming queries.

One record stream feeds three queries: the raw zone (JSON lines by
ingestion hour), the curated zone (Parquet by sensor and event day) and the
consumption zone (closed 5-minute windows by sensor and month).  Each query
has its own checkpoint, so each resumes after its own last committed batch
and a stop between batches loses or repeats nothing.  Invalid records reach
no zone; ``lakewatch.operators.corrupt`` keeps them where wanted.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakewatch.operators.ingest import enrich
from lakewatch.operators.windows import closed_windows
from lakewatch.operators.zones import to_curated, to_raw
from lakewatch.rules import RuleSet
from lakewatch.sources.lake import LakePaths
from lakewatch.sources.sinks import write_consumption, write_curated, write_raw

ZONES = ("raw", "curated", "consumption")


def run_pipeline(records: DataFrame, lake: LakePaths, rules: RuleSet, trigger: Optional[dict] = None,
                 zones: Iterable[str] = ZONES, duration: str = "5 minutes",
                 lateness: str = "2 minutes") -> list[StreamingQuery]:
    """Start one query per zone over the record stream ``records``; returns the started queries.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict, by default a
    30-second processing-time trigger; ``{"availableNow": True}`` processes
    what is there and stops.
    """
    enriched = enrich(records, rules, keep=())
    queries = []
    for zone in zones:
        if zone == "raw":
            queries.append(write_raw(to_raw(enriched), lake.raw, lake.checkpoint("raw"), trigger))
        elif zone == "curated":
            queries.append(write_curated(to_curated(enriched), lake.curated, lake.checkpoint("curated"),
                                         trigger))
        elif zone == "consumption":
            windows = closed_windows(to_curated(enriched), duration, lateness)
            queries.append(write_consumption(windows, lake.consumption, lake.checkpoint("consumption"),
                                             trigger))
        else:
            raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has ended; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def await_any(queries: list[StreamingQuery]) -> None:
    """Block until any query ends (the long-running service mode)."""
    if queries:
        queries[0].sparkSession.streams.awaitAnyTermination()
