"""Small tables kept current by a stream: one folder per committed version.

A ``foreachBatch`` writer stores each micro-batch's result as
``version=<batch id>`` and readers take the newest complete version, so a
reader never sees a half-written table and a replayed batch rewrites only
its own version.  Meant for small, bounded tables (one row per sensor kind
or per reason), not for zones.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "version="


def version_path(table: str, batch_id: int) -> str:
    return f"{table}/{_PREFIX}{batch_id:020d}"


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class VersionWriter:
    """Writes the versions of one table and removes those of its own that readers no longer need.

    The last ``keep`` versions stay, for readers that have just opened them and
    for the replay of a batch.  Versions of an earlier run are never removed.
    """

    def __init__(self, table: str, keep: int = 3) -> None:
        self._table, self._keep, self._own = table, keep, []

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = version_path(self._table, batch_id)
        df.coalesce(1).write.mode("overwrite").parquet(path)
        if path not in self._own:
            self._own.append(path)
        while len(self._own) > self._keep:
            old, fs = _fs(df.sparkSession, self._own.pop(0))
            fs.delete(old, True)


def latest_version(spark: SparkSession, table: str, before: Optional[int] = None) -> Optional[str]:
    """Path of the newest complete version (older than ``before`` when given), or None.

    Versions are tried from the newest down, so only an unfinished one costs a second look.
    """
    root, fs = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    batches = sorted((int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX)), reverse=True)
    for batch in batches:
        path = version_path(table, batch)
        if (before is None or batch < before) and fs.exists(_fs(spark, f"{path}/_SUCCESS")[0]):
            return path
    return None


def read_latest(spark: SparkSession, table: str, schema: T.StructType,
                before: Optional[int] = None) -> DataFrame:
    """The newest complete version, or an empty table with ``schema``."""
    path = latest_version(spark, table, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
