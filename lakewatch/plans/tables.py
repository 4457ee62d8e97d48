"""Where jobs find their input tables, and how a flat curated table becomes a zone.

A tables folder holds ``sensor_records.parquet`` (topic records),
``lake_readings.parquet`` (curated readings), ``submissions.parquet`` (the
HTTP request log) and ``sensor_rules.parquet`` (the rule set).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakewatch.config import checkpoint_root, use_utc
from lakewatch.rules import RuleSet
from lakewatch.schemas import CURATED_SCHEMA
from lakewatch.sources.lake import read_curated
from lakewatch.sources.records import read_records, read_rules_table, read_submissions
from lakewatch.sources.sinks import write_curated_batch


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_records(spark, table_path(tables_dir, "sensor_records"))


def rules(spark: SparkSession, tables_dir: str) -> RuleSet:
    return RuleSet.from_table(read_rules_table(spark, table_path(tables_dir, "sensor_rules")))


def lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated readings table as stored (one flat table, not a zone)."""
    use_utc(spark)
    return spark.read.schema(CURATED_SCHEMA).parquet(table_path(tables_dir, "lake_readings"))


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_submissions(spark, table_path(tables_dir, "submissions"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _fingerprint(spark: SparkSession, path: str) -> str:
    hpath, fs = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    key = f"{fs.makeQualified(hpath).toString()}|{summary.getLength()}|{status.getModificationTime()}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def curated_zone(spark: SparkSession, tables_dir: str) -> str:
    """A curated-zone folder (partitioned by sensor_type, year, month, day) holding ``lake_readings``.

    The zone is written once per version of the table under the checkpoint
    root and shared read-only by later jobs.  It is written to a folder of its
    own and renamed into place, so a reader never sees half a zone and a job
    that died leaves nothing that later ones would wait for or trip over.  Jobs
    that change a zone make their own copy with ``copy_curated_zone``.
    """
    src = table_path(tables_dir, "lake_readings")
    final = f"{checkpoint_root(spark)}/lakewatch/zones/curated-{_fingerprint(spark, src)}"
    done, fs = _fs(spark, final + "/_SUCCESS")
    if not fs.exists(done):
        draft, _ = _fs(spark, copy_curated_zone(spark, tables_dir, f"{final}.draft-{uuid.uuid4().hex}"))
        if fs.exists(done) or not fs.rename(draft, _fs(spark, final)[0]):
            fs.delete(draft, True)  # another job was first; its zone has the same rows
    return final


def copy_curated_zone(spark: SparkSession, tables_dir: str, dest: str) -> str:
    """Write ``lake_readings`` as a new curated zone at ``dest`` (for jobs that rewrite it)."""
    write_curated_batch(lake(spark, tables_dir), dest, mode="overwrite")
    return dest


def zone_frame(spark: SparkSession, zone: str) -> DataFrame:
    use_utc(spark)
    return read_curated(spark, zone)
