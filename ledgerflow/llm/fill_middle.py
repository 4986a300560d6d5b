"""Fill-in-the-middle training examples, cut between words.

A unit is a run of ASCII letters or any other single character.  Texts are read as
64-bit words of eight UTF-8 bytes.  Arithmetic on whole words marks every byte that
ends a unit, and counting marked bits per word gives running totals.  A cut after
the k-th unit is then a binary search for its word and a selection inside that word,
so no Python code runs per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import steps

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_LOW = ~_TOP
_ONE, _SEVEN, _BYTE = np.uint64(1), np.uint64(7), np.uint64(8)

EXAMPLE = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType())])


class Marks:
    """Marked bytes of a buffer, one top bit each, with running totals by word."""

    def __init__(self, marked: np.ndarray):
        self.marked = marked
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marked), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each position."""
        word = at >> 3
        inside = (_ONE << (_BYTE * (at & 7).astype(np.uint64))) - _ONE
        return self.before[word] + np.bitwise_count(self.marked[word] & inside)

    def after(self, k: np.ndarray) -> np.ndarray:
        """The position just after the k-th marked byte, counted from 1."""
        word = np.searchsorted(self.before, k) - 1
        wanted = (k - self.before[word]).astype(np.uint64)
        # Byte b of the product holds how many marks bytes 0 to b have.
        upto = (self.marked[word] >> _SEVEN) * _EACH
        fewer = (((wanted - _ONE) * _EACH | _TOP) - upto) & _TOP
        return 8 * word + np.bitwise_count(fewer) + 1


def _of_next(marked: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    return marked >> _BYTE | np.append(marked[1:], np.uint64(0)) << np.uint64(56)


def text_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """(unit ends, character starts) of texts that lie one after the other in a buffer."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    folded = (words | np.uint64(0x2020202020202020)) & _LOW
    # 0x1F lifts "a" and 0x05 the character after "z" to the top bit.
    letter = (folded + np.uint64(0x1F) * _EACH) & ~(folded + np.uint64(0x05) * _EACH) & ~words & _TOP
    inner = words & ~(words << _ONE) & _TOP
    ends = _TOP & ~_of_next(inner) & ~(letter & _of_next(letter))
    ends.view(np.uint8)[offsets[1:][offsets[1:] > offsets[:-1]] - 1] |= 0x80
    return Marks(ends), Marks(_TOP & ~inner)


def _examples(texts: pa.Array, draws: pa.Array, plain: int, spm: int) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    at = at - at[0]
    units, chars = text_marks(raw, at)
    first, h = units.count(at), draws.flatten().to_numpy().reshape(-1, 4)
    n = np.diff(first)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    places = np.where(cuts > 0, units.after(np.maximum(first[:-1, None] + cuts, 1)), at[:-1, None])
    marked = pc.match_substring_regex(texts, "<[PSM]>").to_numpy(zero_copy_only=False)
    whole = (n == 0) | marked | (h[:, 2] % 100 >= 100 - plain)
    suffix_first = h[:, 3] % 100 < spm
    view, out = memoryview(raw), []
    for a, b, c, d, as_is, swap in zip(at.tolist(), *places.T.tolist(), at[1:].tolist(), whole.tolist(),
                                       suffix_first.tolist()):
        prefix, suffix = (b"<P>", view[a:b]), (b"<S>", view[c:d])
        parts = (view[a:d],) if as_is else (*(suffix + prefix if swap else prefix + suffix), b"<M>", view[b:c])
        out.append(b"".join(parts))
    edge = chars.count(np.column_stack([at[:-1], places]))
    sizes = np.diff(edge, axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(np.where(whole, "plain", np.where(suffix_first, "spm", "psm"))),
         pa.array(sizes[:, 0], mask=whole), pa.array(sizes[:, 1], mask=whole), pa.array(out, pa.string())],
        EXAMPLE.names)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20,
                   into: str = "example") -> DataFrame:
    """The documents with a struct column of a fill-in-the-middle example of each.

    ``into`` (n, form, prefix_chars, middle_chars, output) is added or replaced.  A text
    of n units is cut at two places that ``seed`` and its doc_id alone decide.  The form is
    ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` for ``spm`` percent of the
    cut texts (suffix first), or ``plain``: the text as it is, for ``plain`` percent and for
    texts that are null, empty or contain one of the three marks; these have no sizes.
    Equal rows give equal examples, and rows without an id are cut as if it were empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                    .cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    given = docs.drop(into).withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            i = batch.num_columns - 1
            yield batch.set_column(i, into, _examples(batch["text"], batch.column(i), plain, spm))

    return given.withColumn(into, draws).mapInArrow(
        run, T.StructType([*given.schema.fields, T.StructField(into, EXAMPLE)]))


def restored_text(example: Column) -> Column:
    """The exact text that an example was made of, from its output and form."""
    part = F.split(example["output"], "<[PSM]>", -1)
    return (F.when(example["form"] == "psm", F.concat(part[1], part[3], part[2]))
            .when(example["form"] == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(example["output"]))
