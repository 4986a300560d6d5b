"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once.  The top bits choose one of the bins, and a bin
keeps its smallest hash.  An empty bin borrows from another one: every bin has its
own fixed random order of all bins, and takes the first that isn't empty, so two
texts borrow alike where they are alike.  Four bits of each bin are stored, two
bins to a byte, and the agreement expected by chance is taken off the estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import SPACE, Words, steps

BINS, BITS, SHINGLE = 512, 4, 5
_EMPTY = np.uint64(2**64 - 1)
_ORDER = np.stack([np.random.default_rng(bin).permutation(BINS) for bin in range(BINS)])
_RANK = np.argsort(_ORDER, axis=1)
#: Turns in which all bins of a batch borrow together, before sparse texts go one by one.
_TURNS = 16


def _filled(table: np.ndarray) -> np.ndarray:
    """The table (texts, bins) with every empty bin's borrowed value."""
    out, bins = table.copy(), np.arange(BINS)
    for turn in range(_TURNS):
        out = np.where(out == _EMPTY, table[:, _ORDER[bins, turn]], out)
    for row in np.flatnonzero((out == _EMPTY).any(axis=1) & (table != _EMPTY).any(axis=1)):
        full = np.flatnonzero(table[row] != _EMPTY)
        lender = full[_RANK[:, full].argmin(axis=1)]
        out[row] = np.where(out[row] == _EMPTY, table[row, lender], out[row])
    return out


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """Fingerprints (texts, bytes); all zero for a text without words."""
    words = Words(texts, SPACE)
    begin, hashes = words.grams(shingle, short=True)
    table = np.full((len(texts), BINS), _EMPTY)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    value = hashes & ((np.uint64(1) << shift) - np.uint64(1))
    place = words.text_of(begin) * BINS + (hashes >> shift).astype(np.int64)
    np.minimum.at(table.reshape(-1), place, value)
    low = (_filled(table) & np.uint64(15)).astype(np.uint8)
    low[words.counts == 0] = 0
    return low[:, ::2] << 4 | low[:, 1::2]


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The estimated share of common shingles of fingerprints (texts, bytes), from 0 to 1.

    Texts without words are like each other and like no other text.
    """
    other = left ^ right
    same = ((other >> 4 == 0).sum(axis=1) + (other & 15 == 0).sum(axis=1)) / BINS
    chance = 2.0**-BITS
    found = np.clip((same - chance) / (1 - chance), 0, 1)
    bare = ~left.any(axis=1), ~right.any(axis=1)
    return np.where(bare[0] | bare[1], (bare[0] & bare[1]).astype(float), found)


def fingerprint_texts(docs: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]] | None = None,
                      shingle: int = SHINGLE) -> DataFrame:
    """The documents with a fingerprint of each text column, and the likeness of some of them.

    ``columns`` names the binary column that each text column's fingerprint goes to,
    and ``near`` the two text columns that each column of likeness compares.  All
    these columns are added or replaced.  A text with fewer words than a shingle is
    one shingle; null and empty texts have a fingerprint of zeros.
    """
    near = near or {}
    docs = docs.drop(*columns.values(), *near).withColumns({c: F.col(c).cast("string") for c in columns})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, next(iter(columns))):
            found = {c: text_fingerprints(batch[c], shingle) for c in columns}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([x.tobytes() for x in f], pa.binary()) for f in found.values()),
                 *(pa.array(estimate(found[a], found[b])) for a, b in near.values())],
                [*batch.schema.names, *columns.values(), *near])

    return docs.mapInArrow(run, T.StructType(
        [*docs.schema.fields, *(T.StructField(c, T.BinaryType()) for c in columns.values()),
         *(T.StructField(c, T.DoubleType()) for c in near)]))


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The estimated share of common shingles of two stored fingerprints, from 0 to 1."""
    return pd.Series(estimate(*(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (left, right))))
