"""Pack tokenised documents into fixed-length training sequences with bounded space.

Each partition keeps a fixed number of open sequences.  A document's tail goes
where it leaves the least room; when it fits nowhere, the fullest sequence is
topped up with a cut of it and leaves.  What is still open at the end of a
partition, a bounded amount whatever the partition held, is merged with the
open sequences of other partitions.  The last tokens of a merge become short
sequences whose lengths are powers of two, which need no padding.

A NULL or empty text is its end mark alone.  Repeated rows are packed as often
as they occur.
"""

from __future__ import annotations

import re
import zlib
from array import array
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.config import new_run_dir

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 32
# A shorter gap is left as padding rather than filled with a scrap of text.
LEAST_CUT = 16
END_ID = 1
# Partitions whose open sequences are merged in one task.
MERGED_PARTITIONS = 64
# How the vocabulary cuts text into words before merging bytes, and the text of its end mark, whose id follows the ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's look-ahead gives up on about a million blanks in a row, so runs of this length are encoded on their own.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
END_TEXT = "<|endoftext|>"
TEXTS_AT_ONCE = 512
COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary(),
           "merge_group": pa.int32()}


class Encoder:
    """Token ids of whole texts by a byte-level BPE vocabulary, given as the lines of a rank file."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        ranks_of = {b64decode(token): int(rank) for token, rank in pairs}
        self._bpe, self._blanks = (tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks_of, special_tokens={END_TEXT: len(ranks_of)})
                                   for pattern in (SPLIT_PATTERN, r"\s+"))

    def _found(self, text: str) -> list[int]:
        return self._bpe.encode(text, allowed_special="all") if END_TEXT in text else self._bpe.encode_ordinary(text)

    def ids(self, text: str) -> np.ndarray:
        """The end mark counts as one id where a text spells it out."""
        found, at = array("I"), 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank goes with what follows
            found.extend(self._found(text[at:run.start()]))
            found.extend(self._blanks.encode_ordinary(text[run.start():end]))
            at = end
        found.extend(self._found(text[at:]))
        return np.frombuffer(found, "<u4")


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens))


@dataclass
class Packer:
    """Places pieces into open sequences; finished sequences come back as lists of pieces."""

    size: int = SEQUENCE_TOKENS
    most_open: int = OPEN_SEQUENCES
    least_cut: int = LEAST_CUT
    open: list[list[Piece]] = field(default_factory=list)
    room: list[int] = field(default_factory=list)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        while len(piece.ids):
            fits = [(room, at) for at, room in enumerate(self.room) if room >= len(piece.ids)]
            if fits:
                room, at = min(fits)
                self.open[at].append(piece)
                self.room[at] = room - len(piece.ids)
                if not self.room[at]:
                    self.room.pop(at)
                    yield self.open.pop(at)
                return
            if len(self.open) < self.most_open:
                self.open.append([piece])
                self.room.append(self.size - len(piece.ids))
                return
            at = self.room.index(min(self.room))
            room, fullest = self.room.pop(at), self.open.pop(at)
            if room >= self.least_cut:
                top, piece = piece.cut(room)
                fullest.append(top)
            yield fullest

    def close(self) -> Iterator[list[Piece]]:
        """Merge what is still open, fullest first, into full sequences and a tail of powers of two."""
        order = sorted(range(len(self.open)), key=lambda at: self.room[at])
        pieces = [piece for at in order for piece in self.open[at]]
        left = sum(len(p.ids) for p in pieces)
        self.open, self.room = [], []
        sequence, room = [], min(self.size, 1 << left.bit_length() - 1) if left else 0
        for piece in pieces:
            while len(piece.ids):
                part, piece = piece.cut(min(room, len(piece.ids)))
                sequence.append(part)
                room, left = room - len(part.ids), left - len(part.ids)
                if not room:
                    yield sequence
                    sequence, room = [], min(self.size, 1 << left.bit_length() - 1) if left else 0


class _Rows:
    """Collects output rows column by column and hands them over as Arrow batches."""

    def __init__(self, keep_ids: bool) -> None:
        self._keep_ids, self._rows = keep_ids, []

    def put(self, sequence: list[Piece], sequence_id: int | None, group: int) -> None:
        offset = 0
        for p in sequence:
            raw = p.ids.astype("<u4").tobytes()
            self._rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(raw), p.doc_tokens, sequence_id, offset,
                               raw if self._keep_ids or sequence_id is None else None, group))
            offset += len(p.ids)

    def take(self, id_type: pa.DataType, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self._rows) >= least:
            columns = zip(*self._rows)
            self._rows = []
            yield pa.record_batch([pa.array(values, id_type if name == "doc_id" else kind)
                                   for values, (name, kind) in zip(columns, COLUMNS.items())], list(COLUMNS))


def pack(docs: DataFrame, ranks_file: str, keep_ids: bool = True, size: int = SEQUENCE_TOKENS,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document.

    ``start`` is the piece's place in its document's ids, ``sequence_id`` and
    ``offset`` its place in the packed data, ``ids`` its token ids as
    little-endian unsigned 32-bit integers (NULL unless ``keep_ids``),
    ``ids_crc32`` their checksum, and ``doc_tokens`` the document's length with
    the end mark.  ``ranks_file`` holds a byte-level BPE vocabulary as lines of
    base64 token and rank; it is read here and travels with the job.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())
    id_type = docs.schema["doc_id"].dataType
    ddl = (f"doc_id {id_type.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, ids binary, merge_group int")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, rows = Encoder(ranks.value), Packer(size, most_open), _Rows(keep_ids)
        partition, n, id_type = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encoder.ids(text or ""), np.uint32(END_ID))
                    for sequence in packer.add(Piece(doc_id, 0, ids, len(ids))):
                        rows.put(sequence, (partition << 32 | n) << 1, 0)
                        n += 1
                yield from rows.take(id_type, 2000)
        for sequence in packer.open:
            rows.put(sequence, None, partition // MERGED_PARTITIONS)
        yield from rows.take(id_type)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers, rows = {}, _Rows(keep_ids)
        partition, n, id_type = TaskContext.get().partitionId(), 0, None

        def done(sequences: Iterator[list[Piece]]) -> None:
            nonlocal n
            for sequence in sequences:
                rows.put(sequence, (partition << 32 | n) << 1 | 1, 0)
                n += 1

        for batch in batches:
            id_type = batch.schema.field(0).type
            for r in batch.to_pylist():
                packer = packers.setdefault(r["merge_group"], Packer(size, most_open))
                done(packer.add(Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])))
            yield from rows.take(id_type, 2000)
        for packer in packers.values():
            done(packer.close())
        yield from rows.take(id_type)

    folder = f"{new_run_dir(spark, 'packing')}/pieces"
    docs.select("doc_id", "text").mapInArrow(place, ddl).write.parquet(folder)
    pieces = spark.read.schema(ddl).parquet(folder)
    leftovers = (pieces.filter("sequence_id IS NULL").repartition("merge_group")
                 .sortWithinPartitions("merge_group", F.desc("length"), "doc_id", "start"))
    return pieces.filter("sequence_id IS NOT NULL").unionByName(leftovers.mapInArrow(merge, ddl)).drop("merge_group")
