"""Topic records as a batch or a stream: from Kafka, or from files with the same columns.

A Kafka source subscribes to one topic from the earliest retained offset and
carries on past offsets lost to retention (``failOnDataLoss=false``).  A file
source (Parquet files of records, e.g. a landing folder or an exported
topic) gives the same columns and is interchangeable with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional, Union

from pyspark.sql import DataFrame, SparkSession

from lakewatch.schemas import RECORD_SCHEMA, RULES_SCHEMA, SUBMISSION_SCHEMA

TOPIC = "sensor-events"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic to read records from or publish to."""
    bootstrap_servers: str
    topic: str = TOPIC
    options: dict = field(default_factory=dict)

    def read_options(self, max_offsets_per_trigger: Optional[int] = None,
                     min_partitions: Optional[int] = None) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic,
                "startingOffsets": "earliest", "failOnDataLoss": "false"}
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        if min_partitions:
            opts["minPartitions"] = str(min_partitions)
        opts.update(self.options)
        return opts

    def write_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic,
                "kafka.acks": "all"}
        opts.update(self.options)
        return opts


Source = Union[KafkaTopic, str]


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source needs a folder or a glob; a single file becomes
    a one-character class on its last letter, which matches only itself.
    """
    if path.endswith("/") or any(ch in path for ch in "*?[{"):
        return path
    head, tail = path[:-1], path[-1]
    return f"{head}[{tail}]"


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_records(spark: SparkSession, source: Source, ending_offsets: str = "latest") -> DataFrame:
    """All retained records as a batch, decoded in the splits of the scan."""
    if isinstance(source, KafkaTopic):
        opts = source.read_options(min_partitions=spark.sparkContext.defaultParallelism)
        opts.pop("failOnDataLoss", None)
        return spark.read.format("kafka").options(**opts).option("endingOffsets", ending_offsets).load()
    return spark.read.schema(RECORD_SCHEMA).parquet(source)


def stream_records(spark: SparkSession, source: Source, max_files_per_trigger: Optional[int] = None,
                   max_offsets_per_trigger: Optional[int] = None,
                   min_partitions: Optional[int] = None) -> DataFrame:
    """Records as a stream, oldest first.  Files are taken in modification-time order.

    Each micro-batch is decoded in the splits of its scan.  ``min_partitions``
    lets Kafka cut its offset ranges into at least that many.
    """
    if isinstance(source, KafkaTopic):
        return (spark.readStream.format("kafka")
                .options(**source.read_options(max_offsets_per_trigger, min_partitions)).load())
    path = stream_glob(source) if _is_single_file(spark, source) else source
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_rules_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBMISSION_SCHEMA).parquet(path)
