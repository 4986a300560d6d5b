"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in few bits have nearly the same distance to any
third one.  So each fingerprint gets a table row of its distances to fixed
pivots; a pair whose rows differ anywhere by more than the allowed bits is
discarded, and only survivors are compared bit by bit.

Which pairs meet at all is decided by shared bits: with the fingerprint cut into
two blocks more than the bits that may differ, two linked fingerprints agree in
at least two whole blocks, so they meet under one of the pairs of blocks.
Fingerprints of exact copies are one row throughout.  A crowded pair of blocks is
dealt to many tasks in cells, and each task gives links that connect what belongs
together instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import LOWER_ASCII, SPACE, Words, mix, steps
from ledgerflow.operators.components import connected_components
from ledgerflow.sources.store import ensure_checkpoint_dir

BITS = 64
SEED = 42
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
#: Shingles turned into bits at a time, and fingerprints of one crowded cell.
SHINGLES, CELL = 1 << 18, 2048
#: Groups up to this size are compared together, larger ones one by one.
SMALL = 6


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text; bit 63 comes first in its hexadecimal form."""
    words = Words(texts, SPACE, LOWER_ASCII)
    data, starts, ends = words.spaced()
    data = data.tobytes()
    begin, end = words.runs(shingle, short=True)
    owner = words.text_of(begin)
    ones = np.zeros((len(texts), BITS), np.int64)
    for at in range(0, len(begin), SHINGLES):
        part = slice(at, at + SHINGLES)
        spans = zip(starts[begin[part]].tolist(), ends[end[part] - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        change = np.flatnonzero(np.diff(owner[part], prepend=-1))
        ones[owner[part][change]] += np.add.reduceat(bits, change, axis=0, dtype=np.int32)
    n = np.bincount(owner, minlength=len(texts))
    return np.packbits(2 * ones > n[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of each document; the fingerprint's bits are a signed long.

    A text of fewer words than a shingle has one shingle; null and empty texts
    have none and get fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            prints = text_fingerprints(batch["text"], shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _connect(prints: np.ndarray, pivots: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints reachable over ``most`` differing bits."""
    links, left, reached = [], np.arange(len(prints)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        x = reached.pop()
        near = np.flatnonzero(np.abs(pivots[left] - pivots[x]).max(axis=1, initial=0) <= most)
        near = near[np.bitwise_count(prints[left[near]] ^ prints[x]) <= most]
        links += [(x, y) for y in left[near]]
        reached += left[near].tolist()
        left = np.delete(left, near)
    return links


def linked(group: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """Rows (i, j) that link fingerprints of one group; ``group`` is sorted."""
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)) if len(group) else np.zeros(0, int)
    size = np.diff(np.append(starts, len(group)))
    small = np.repeat(size <= SMALL, size)
    found = [np.zeros((0, 2), np.int64)]
    for step in range(1, SMALL):
        i = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
        i = i[np.abs(pivots[i + step] - pivots[i]).max(axis=1, initial=0) <= most]
        i = i[np.bitwise_count(prints[i + step] ^ prints[i]) <= most]
        found.append(np.stack([i, i + step], axis=1))
    for a, n in zip(starts[size > SMALL], size[size > SMALL]):
        links = _connect(prints[a:a + n], pivots[a:a + n], most)
        found.append(np.array(links, np.int64).reshape(-1, 2) + a)
    return np.concatenate(found)


def _links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each group; a group may go on in the next batch."""
    rest = np.zeros((3, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            new = np.stack([batch[c].to_numpy() for c in ("cell", "fingerprint", "first_id")])
            rest = np.concatenate([rest, new], axis=1)
            whole = int(np.searchsorted(rest[0], rest[0, -1])) if rest.shape[1] else 0
        else:
            whole = rest.shape[1]
        now, rest = rest[:, :whole], rest[:, whole:]
        pairs = linked(now[0], now[1].view(np.uint64), most)
        yield pa.RecordBatch.from_arrays([pa.array(now[2][pairs[:, k]]) for k in (0, 1)], ["a", "b"])


def links(classes: DataFrame, most: int) -> DataFrame:
    """Edges (a, b) between first_ids whose fingerprints differ in at most ``most`` bits.

    ``classes`` has one row (fingerprint, first_id) per distinct fingerprint.
    Every two linked fingerprints are connected by edges, directly or over others.
    """
    blocks = most + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = classes.select("fingerprint", "first_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("key"))
    crowds = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    cells = F.ceil(F.col("n") / F.lit(CELL))
    own = F.pmod(F.xxhash64("fingerprint"), cells)
    # Each cell of a crowded key meets every other one; cells meet themselves there, too.
    others = F.filter(F.sequence(F.lit(0).cast("long"), cells - 1), lambda j: (j != own) | (cells == 1))
    met = (keyed.join(crowds, "key")
           .select("fingerprint", "first_id", "key", own.alias("own"), F.explode(others).alias("other"))
           .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                   "fingerprint", "first_id"))
    return (met.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _links(batches, most), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    Documents are linked when their fingerprints differ in at most ``most``
    bits; component_id is the smallest doc_id that can be reached over links.
    Documents without an id are linked by their text but never name a component
    that has any other document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(links(classes.filter("first_id is not null"), most), "a", "b")
    named = (classes.join(parts, classes["first_id"] == parts["node"], "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
