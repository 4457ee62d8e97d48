"""Convert legacy ARC web archives to WARC.

An ARC file starts with a version block whose third line names the fields of
every record's header line: five in version 1, ten in version 2.  A record is
its header line, as many bytes as the line's last field declares, and a line
end.  WARC records carry named fields instead, so identifiers, timestamps,
record types and digests are synthesised here.  Payloads seen before become
``revisit`` records that refer to the one ``response`` keeping the bytes.

Both formats are written by Spark's text writer, one record per row, and read
as whole files, so an archive must fit a task's memory; the customary size is
100 MB.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
        "Archive-length"),
}
# Equal payloads shorter than this are stored each time.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
_BATCH_BYTES = 8 << 20

RECORD_COLUMNS = {
    "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "ip": pa.string(), "date": pa.string(),
    "content_type": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "refers_to": pa.string(),
    "http_head": pa.binary(), "payload": pa.binary(), "error": pa.string(),
}
_DDL = ", ".join(f"{name} {({pa.string(): 'string', pa.int64(): 'long', pa.binary(): 'binary'})[kind]}"
                 for name, kind in RECORD_COLUMNS.items())


def payload_digest(payload: bytes) -> str:
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


def digest_hex(digest: Column) -> Column:
    """The SHA-1 of a WARC digest field as bare lower-case hex."""
    @F.pandas_udf("string")
    def decode(digests: pd.Series) -> pd.Series:
        return digests.map(lambda d: b32decode(d.removeprefix("sha1:")).hex(), na_action="ignore")

    return decode(digest)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its blank line, and payload; a block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    for gap in (b"\r\n\r\n", b"\n\n"):
        head, found, body = block.partition(gap)
        if found:
            return head + found, body
    return block, b""


def parse_arc(archive: str, data: bytes) -> Iterator[dict]:
    """The records of one ARC file.

    A header line that can't be read, or a record shorter than it declares,
    gives a row with ``error`` and ends the file: lengths are the only way to
    the next record.
    """
    at, fields = 0, ARC_FIELDS[1]
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        if not line.strip():
            at = end + 1 if end >= 0 else len(data)
            continue
        first = line.startswith("filedesc:")
        values = line.rsplit(" ", len(ARC_FIELDS[1] if first else fields) - 1)
        header = dict(zip(ARC_FIELDS[1] if first else fields, values))
        length = header.get("Archive-length", "")
        if end < 0 or not (length.isascii() and length.isdigit()) or end + 1 + int(length) > len(data):
            yield {"target_uri": header["URL"], "error": f"{archive} at byte {at}: unreadable header or short record"}
            return
        block = data[end + 1:end + 1 + int(length)]
        try:
            date = datetime.strptime(header["Archive-date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            date = "1970-01-01T00:00:00Z"
        head, payload = split_http(block)
        kind = "warcinfo" if first else "response" if head else "resource"
        if first:
            names = block.decode("utf-8", "replace").split("\n")
            version = names[0].split(" ")[0]
            fields = tuple(names[1].split()) if len(names) > 1 and names[1].strip() else ARC_FIELDS.get(int(version or 1), ARC_FIELDS[1])
            payload = f"software: converted from ARC version {version}\r\nformat: WARC File Format 1.1\r\n".encode()
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{at} {line}')}>", "record_type": kind,
            "target_uri": archive if first else header["URL"], "ip": header["IP-address"], "date": date,
            "content_type": "application/warc-fields" if first else "application/http; msgtype=response" if head else header["Content-type"],
            "payload_digest": payload_digest(payload), "payload_bytes": len(payload), "http_head": head, "payload": payload}
        at = end + 1 + len(block)


def parse_warc(archive: str, data: bytes) -> Iterator[dict]:
    """The records of one WARC file; an unreadable record gives a row with ``error`` and ends the file.

    Digests of stored payloads are computed, not copied.  A revisit has the
    digest it declares and the length its HTTP head declares.
    """
    at = 0
    while at < len(data):
        end = data.find(RECORD_END.encode(), at)
        lines = data[at:max(at, end)].decode("utf-8", "replace").split("\r\n")
        named = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        length = named.get("content-length", "")
        start = end + len(RECORD_END)
        if not lines[0].startswith("WARC/") or not length.isdigit() or start + int(length) > len(data):
            yield {"error": f"{archive} at byte {at}: unreadable header or short record"}
            return
        head, payload = split_http(data[start:start + int(length)])
        kind = named.get("warc-type")
        digest, size = payload_digest(payload), len(payload)
        if kind == "revisit":
            inner = {name.lower(): value.strip() for name, _, value in
                     (line.partition(":") for line in head.decode("latin-1").splitlines())}.get("content-length", "")
            digest, size = named.get("warc-payload-digest"), int(inner) if inner.isdigit() else None
        yield {"record_id": named.get("warc-record-id"), "record_type": kind, "target_uri": named.get("warc-target-uri"),
               "ip": named.get("warc-ip-address"), "date": named.get("warc-date"), "content_type": named.get("content-type"),
               "payload_digest": digest, "payload_bytes": size, "refers_to": named.get("warc-refers-to"),
               "http_head": head, "payload": payload}
        at = start + int(length) + len(RECORD_END)


def _read(spark: SparkSession, folder: str, parse, payloads: bool) -> DataFrame:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r.get(name) for r in rows], kind) for name, kind in RECORD_COLUMNS.items()],
                                   list(RECORD_COLUMNS))

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows, held = [], 0
                for r in parse(path.as_py().rsplit("/", 1)[-1], data):
                    if not payloads:
                        r["payload"] = None
                    rows.append(r)
                    held += len(r.get("payload") or b"") + 500
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(records, _DDL)


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC files in a folder, plain or gzipped, with the fields their WARC records will have."""
    return _read(spark, folder, parse_arc, payloads)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, plain or gzipped."""
    return _read(spark, folder, parse_warc, payloads)


def revisits(records: DataFrame, prefer: Column) -> DataFrame:
    """``revisit_id`` of each record whose payload another one keeps, and that record's ``kept_id``, ``kept_uri`` and ``kept_date``.

    Of responses with the same payload of at least ``MIN_REVISIT_BYTES``, the
    one with the largest ``prefer`` keeps it; ties go to the larger record id.
    """
    same = ["payload_digest", "payload_bytes"]
    light = (records.filter((F.col("record_type") == "response") & (F.col("payload_bytes") >= MIN_REVISIT_BYTES))
             .select(*same, F.struct(prefer.alias("prefer"), "record_id", "target_uri", "date").alias("record")))
    kept = light.groupBy(*same).agg(F.max("record").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (light.join(kept, same).filter("record.record_id <> kept.record_id")
            .select(F.col("record.record_id").alias("revisit_id"), F.col("kept.record_id").alias("kept_id"),
                    F.col("kept.target_uri").alias("kept_uri"), F.col("kept.date").alias("kept_date")))


def _warc_text(again: Column) -> Column:
    """A row as the text of its WARC record, without the two line ends that close it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    only = lambda name, value: F.when(again, line(name, value))
    block = F.concat(F.coalesce("http_head", F.lit(b"")), F.when(again, F.lit(b"")).otherwise(F.coalesce("payload", F.lit(b""))))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        F.when(F.col("record_type") == "warcinfo", line("WARC-Filename", F.col("target_uri"))).otherwise(line("WARC-Target-URI", F.col("target_uri"))),
        F.when(F.col("record_type") != "warcinfo", line("WARC-IP-Address", F.col("ip"))), line("WARC-Payload-Digest", F.col("payload_digest")),
        only("WARC-Profile", F.lit(REVISIT_PROFILE)), only("WARC-Refers-To", F.col("kept_id")),
        only("WARC-Refers-To-Target-URI", F.col("kept_uri")), only("WARC-Refers-To-Date", F.col("kept_date")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(head.cast("binary"), F.lit(RECORD_END.encode()), block).cast("string")


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, prefer: Column | None = None) -> DataFrame:
    """Write the records of all ARC files as gzipped WARC files; returns the rows that could not be read.

    ``prefer`` is computed from a record's columns other than ``payload`` and
    says which of several equal payloads is kept; by default the latest.
    """
    again = revisits(read_arc(spark, arc_folder, payloads=False), F.col("date") if prefer is None else prefer)
    records = read_arc(spark, arc_folder).filter("error IS NULL")
    (records.join(again, F.col("record_id") == F.col("revisit_id"), "left")
     .select(_warc_text(F.col("revisit_id").isNotNull()).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder))
    return read_arc(spark, arc_folder, payloads=False).filter("error IS NOT NULL").select("target_uri", "error")
