"""Session settings the jobs rely on, and where jobs put the folders they create.

Jobs that write zones, exports or stream checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so calendar parts and text formats are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh private folder; any other
    session must be configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakewatch-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakewatch/{job}/{uuid.uuid4().hex}"


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)
