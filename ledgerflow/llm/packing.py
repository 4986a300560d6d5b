"""Packing of tokenized documents into training sequences of one length.

Harmonic packing: a piece belongs to class k if k pieces of its length fit into
one sequence but k + 1 don't, and a sequence takes exactly k pieces of one class.
No sequence needs to be searched for, so every worker fills its own.

Documents are cut so that little room is lost: whole sequences first, then pieces
that fill a k-th of a sequence exactly, until what is left wastes almost nothing
in its class.  Sequences that a worker can't complete are handed on to ever fewer
workers; the last one closes the remainder, which is as small for any input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import encoder
from ledgerflow.llm.words import steps
from ledgerflow.sources.store import new_run_root

#: A piece is cut no further once its class wastes at most this many tokens on it.
SLACK = 16
#: Workers whose unfinished sequences one worker of the next round gets.
FAN_IN = 32
_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")
Piece = tuple[int | None, int, int, bytes, int]


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of so many tokens is cut into."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if capacity // k - rest <= SLACK:
            return [*pieces, rest]
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


class _Packer:
    """Open sequences of one worker, by class; placed pieces come out as rows."""

    def __init__(self, capacity: int, level: int):
        self.capacity = capacity
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.next_id = (level << 56) | (TaskContext.get().partitionId() << 32)
        self.rows: list[tuple] = []

    def _place(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: Piece) -> None:
        k = self.capacity // piece[2]
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            self._place(self.open.pop(k))

    def hand_on(self) -> None:
        self.rows += [(*piece, None, None) for pieces in self.open.values() for piece in pieces]

    def close(self) -> None:
        """Place what no class completes: the longest first, each where it still fits."""
        sequences, room = [], np.zeros(0, np.int64)
        for piece in sorted((p for x in self.open.values() for p in x), key=lambda p: -p[2]):
            fits = np.flatnonzero(room >= piece[2])
            if not len(fits):
                sequences.append([])
                room = np.append(room, self.capacity)
                fits = [len(room) - 1]
            sequences[fits[0]].append(piece)
            room[fits[0]] -= piece[2]
        for pieces in sequences:
            self._place(pieces)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _COLUMNS)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset): ids are
    little-endian 32-bit integers, start counts the document's ids before the
    piece, and offset those before it in the sequence.  Every document ends with
    ``end_id``, so a null or empty text is one piece of one id.  Repeated rows are
    packed as often as they come.  ``tokenizer`` is a file on every machine.

    Sequences completed by the workers are kept in the session's shared folder.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = _Packer(capacity, 0), encoder(tokenizer).encode
        for batch in steps(batches):
            ids, places = encode(batch["text"], end_id)
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), places.tolist(), places[1:].tolist()):
                at = a
                for length in cut(b - a, capacity):
                    packer.add((doc_id, at - a, length, ids[at:at + length].tobytes(), b - a))
                    at += length
            yield packer.batch()
        packer.hand_on()
        yield packer.batch()

    def repack(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = _Packer(capacity, level)
            for batch in batches:
                for piece in zip(*(batch[c].to_pylist() for c in _COLUMNS[:5])):
                    packer.add(piece)
                yield packer.batch()
            packer.close() if last else packer.hand_on()
            yield packer.batch()
        return run

    spark, root = docs.sparkSession, new_run_root(docs.sparkSession, "packing")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, _SCHEMA)
    workers, level, done = None, 0, []
    while workers != 1:
        rows.write.parquet(f"{root}/{level}")
        stored = spark.read.schema(_SCHEMA).parquet(f"{root}/{level}")
        done.append(stored.filter("sequence_id is not null"))
        left = stored.filter("sequence_id is null")
        before = workers or left.select(F.spark_partition_id()).rdd.getNumPartitions()
        workers, level = -(-before // FAN_IN), level + 1
        rows = left.repartition(workers).mapInArrow(repack(level, workers == 1), _SCHEMA)
    for part in done:
        rows = rows.unionByName(part)
    return rows
