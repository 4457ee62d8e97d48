"""Cut a job's lineage through the cluster's shared folder, so that lost executors cost no repeated work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakewatch.config import checkpoint_root, new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder; for narrow tables."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` computed once and written as compressed Parquet in the shared folder; for texts and other wide rows."""
    folder = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
