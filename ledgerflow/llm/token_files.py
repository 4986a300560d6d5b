"""Files of token ids, each id stored in the fewest bits that hold the vocabulary.

A file holds blocks of packed ids, then an index, then the index's length and a
mark.  The index lists where each block begins, and each document's id and number
of tokens, so any range of ids is read by opening only the blocks it touches.

Tasks write their files under names of their own, and a file counts only once the
list of files names it.  Spark commits that list from one attempt of each task, so
files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import encoder
from ledgerflow.llm.words import steps

MARK = b"packed-ids-1"
BLOCK_IDS = 1 << 16
#: Characters of text whose ids go to one file.
FILE_CHARS = 8 << 20
FILES = "part long, path string, documents long, tokens long"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """The ids one after the other, ``bits`` bits each, the highest first."""
    spread = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(spread[:, 32 - bits:]).tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """``count`` ids from what ``pack_bits`` gave."""
    spread = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8)
    spread[:, 32 - bits:] = np.unpackbits(packed, count=count * bits).reshape(count, bits)
    return np.packbits(spread, axis=1).view(">u4").ravel().astype("<u4")


class TokenWriter:
    """Writes one file to an open binary stream."""

    def __init__(self, out, vocabulary: int):
        self.out, self.bits = out, max(1, (vocabulary - 1).bit_length())
        self.waiting: list[np.ndarray] = []
        self.count = self.at = 0
        self.blocks: list[int] = []
        self.documents: list[int | None] = []
        self.tokens: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document."""
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"id {ids.max()} takes more than {self.bits} bits")
        self.documents.append(doc_id)
        self.tokens.append(len(ids))
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= BLOCK_IDS:
            self._blocks(BLOCK_IDS)

    def _blocks(self, least: int) -> None:
        ids, at = np.concatenate([np.zeros(0, "<u4"), *self.waiting]), 0
        while len(ids) - at >= least:
            self.blocks.append(self.at)
            self.at += self.out.write(pack_bits(ids[at:at + BLOCK_IDS], self.bits))
            at = min(at + BLOCK_IDS, len(ids))
        self.waiting, self.count = [ids[at:]], len(ids) - at

    def close(self) -> None:
        """Write the last block and the index."""
        if self.count:
            self._blocks(1)
        index = io.BytesIO()
        known = np.array([d is not None for d in self.documents], bool)
        np.savez(index, bits=self.bits, blocks=np.array([*self.blocks, self.at], np.int64), known=known,
                 documents=np.array([d or 0 for d in self.documents], np.int64),
                 tokens=np.array(self.tokens, np.int64))
        self.out.write(index.getvalue() + len(index.getvalue()).to_bytes(8, "little") + MARK)


class TokenFile:
    """Random access to one file, open for reading."""

    def __init__(self, file):
        self.file = file
        tail = 8 + len(MARK)
        file.seek(file.size() - tail)
        end = file.read(tail)
        if end[8:] != MARK:
            raise ValueError("this is no complete file of packed ids")
        size = int.from_bytes(end[:8], "little")
        file.seek(file.size() - tail - size)
        index = np.load(io.BytesIO(file.read(size)))
        self.bits, self.blocks, self.tokens = int(index["bits"]), index["blocks"], index["tokens"]
        self.documents = [int(d) if k else None for d, k in zip(index["documents"], index["known"])]
        self.starts = np.concatenate([[0], np.cumsum(self.tokens)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        self.file.seek(int(self.blocks[first]))
        data = self.file.read(int(self.blocks[last + 1] - self.blocks[first]))
        # A full block ends on a whole byte, as it holds a multiple of eight ids.
        count = min((last + 1) * BLOCK_IDS, int(self.starts[-1])) - first * BLOCK_IDS
        return unpack_bits(data, self.bits, count)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode the documents in ascending doc_id order into files under ``folder``.

    Returns the list of files (part, path, documents, tokens), which is also kept as
    Parquet in ``folder``/files; part gives their order.  Each document ends with
    ``end_id``; a null or empty text is that id alone.  Documents without an id
    come first, and equal ids are ordered by their text.  ``folder`` is new, and on
    storage that every machine reaches through pyarrow's file systems.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/ids", recursive=True)
        part = TaskContext.get().partitionId()
        name = f"ids/{part:06d}-{uuid.uuid4().hex}.bin"
        with store.open_output_stream(f"{root}/{name}") as out:
            writer = TokenWriter(out, encode.tokenizer.get_vocab_size())
            for batch in steps(batches):
                ids, places = encode.encode(batch["text"], end_id)
                for doc_id, a, b in zip(batch["doc_id"].to_pylist(), places, places[1:]):
                    writer.add(doc_id, ids[a:b])
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "documents": [len(writer.tokens)],
                                          "tokens": [sum(writer.tokens)]})

    spark = docs.sparkSession
    (docs.repartitionByRange(int(chars // FILE_CHARS) + 1, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, FILES).write.parquet(f"{folder}/files"))
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of each document in the listed files.

    ``start`` counts the ids of all documents before it; ids are little-endian
    32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: small however large the files are.
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{root}/{path}") as file:
                    tokens = TokenFile(file)
                    a = 0
                    while a < len(tokens.tokens):
                        b = max(a + 1, int(np.searchsorted(tokens.starts, tokens.starts[a] + 16 * BLOCK_IDS)))
                        b = min(b, len(tokens.tokens))
                        ids, at = tokens.ids(int(tokens.starts[a]), int(tokens.starts[b])), tokens.starts[a]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(tokens.documents[a:b], pa.int64()),
                            pa.array(tokens.starts[a:b] + start),
                            pa.array([ids[i - at:j - at].tobytes() for i, j in
                                      zip(tokens.starts[a:b], tokens.starts[a + 1:b + 1])], pa.binary()),
                        ], ["doc_id", "start", "ids"])
                        a = b

    n = max(1, files.count())
    return (placed.repartition(n, "part").select("path", "start")
            .mapInArrow(run, "doc_id long, start long, ids binary"))
