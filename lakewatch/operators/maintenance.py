"""Curated-zone maintenance: compaction and re-flagging under a changed rule set.

Both write new versions of partition folders beside the old ones and publish
them in one step (``lakewatch.sources.versions``), so a reader gets either the
old or the new files, never both or neither, and untouched folders stay as
they are.  Use these on zones written by batch jobs; a folder kept
by a streaming file sink is read through the sink's log and must be
rebuilt by its stream instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.rules import RuleSet
from lakewatch.schemas import CURATED_COLUMNS, CURATED_PARTITIONS
from lakewatch.sources.lake import read_curated
from lakewatch.sources.versions import publish, write_version

# Partition folders: at most this many are broadcast as a filter list.
MAX_BROADCAST_PARTITIONS = 100_000


def compact_zone(spark: SparkSession, zone: str) -> None:
    """Rewrite every partition folder of the curated zone into few files; rows are unchanged.

    Rows move only between files of the same folder.  The ``rebalance`` hint
    lets adaptive execution pack small folders into one task and split an
    oversized folder over several, so file sizes follow
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    publish(spark, zone, write_version(read_curated(spark, zone), zone, CURATED_PARTITIONS))


def ruled(curated: DataFrame, rules: RuleSet) -> DataFrame:
    """Curated rows whose sensor kind has a rule, with the ``_rule_*`` columns attached."""
    return rules.with_rule(curated, "sensor_type").filter(RuleSet.known())


def reflag(curated: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows of ruled sensors with ``is_anomaly`` recomputed from the rules; others are dropped."""
    return ruled(curated, rules).withColumn("is_anomaly", RuleSet.anomalous(F.col("value"))).select(
        *CURATED_COLUMNS)


def reflag_zone(spark: SparkSession, zone: str, rules: RuleSet) -> int:
    """Rewrite only the partition folders in which some stored flag changes; returns how many."""
    current = ruled(read_curated(spark, zone), rules)
    changed = (current.filter(~F.col("is_anomaly").eqNullSafe(RuleSet.anomalous(F.col("value"))))
               .select(*CURATED_PARTITIONS).distinct())
    n = changed.count()
    if n == 0:
        return 0
    keys = changed.select(*[F.col(c).alias(f"_key_{c}") for c in CURATED_PARTITIONS])
    keys = F.broadcast(keys) if n <= MAX_BROADCAST_PARTITIONS else keys
    cond = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in CURATED_PARTITIONS]
    affected = current.join(keys, cond, "left_semi").withColumn("is_anomaly", RuleSet.anomalous(F.col("value")))
    publish(spark, zone, write_version(affected.select(*CURATED_COLUMNS), zone, CURATED_PARTITIONS))
    return n
