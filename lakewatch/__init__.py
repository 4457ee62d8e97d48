"""lakewatch: sensor telemetry on Spark.

Decodes JSON sensor readings from a topic (or files shaped like topic records),
validates and flags them against a per-sensor rule set, keeps a three-zone
lake (raw JSON lines, curated Parquet, 5-minute window aggregates) up to
date with Structured Streaming, and answers reports and lookups over the
curated zone.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial aggregation.  Operators never collect data, never create
or stop a session and hold no paths of their own; I/O lives in
``lakewatch.sources`` and the end-to-end jobs in ``lakewatch.plans`` and
``lakewatch.streaming``.
"""

from lakewatch.rules import Rule, RuleSet

__all__ = ["Rule", "RuleSet"]
