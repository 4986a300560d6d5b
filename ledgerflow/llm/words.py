"""Words and word n-grams of many texts at once, as numpy arrays.

A batch of texts is one byte buffer.  Words are found by looking every byte up
in a table, and hashed through running sums of a polynomial, so no Python code
runs per word.  Two equal words or n-grams have equal 64-bit hashes; unequal
ones share a hash with probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most bytes of text handled in one step, unless a single text is longer, and
#: what each text counts besides its own bytes.
STEP_BYTES, TEXT_BYTES = 2 << 20, 1 << 10

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space, ASCII punctuation and control characters; digits, letters and
#: all bytes of other scripts belong to words.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_ASCII = SAME_CASE.copy()
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xC2B2AE3D27D4EB4F
#: Values that are summed up at a time.
_SLICE = 1 << 19
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, 1 << 16)
        inverse = pow(base, -1, 1 << 64)
        tables = []
        for b in (base, inverse):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        have = _powers[base] = (tables[0], tables[1])
    return have


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                base: int = _GRAM_BASE) -> np.ndarray:
    """A 64-bit hash of each of the runs start:end of bytes or hashes; starts ascend."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(values) + _SLICE, _SLICE))
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            low, high = starts[a], ends[a:b].max()
            part = values[low:high]
            part = _BYTE_VALUES[part] if part.dtype == np.uint8 else part
            up, down = _power_table(base, len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * up[:len(part)], out=sums[1:])
            begin = starts[a:b] - low
            out[a:b] = mix((sums[ends[a:b] - low] - sums[begin]) * down[begin])
    return out


class Words:
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACE,
                 fold: np.ndarray = SAME_CASE):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = at = at - at[0]
        self.bytes = fold[raw]
        inside = ~separators[self.bytes]
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, at)
        self.counts = np.diff(self.first)

    @property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.bytes, self.starts, self.ends, _BASE)

    def runs(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(first word, word after the last) of all runs of n words inside one text.

        With ``short``, a text of 1 to n - 1 words gives one run of all its words.
        """
        last = self.first[1:]
        room = np.repeat(last, self.counts) - np.arange(len(self.starts))
        begin = np.flatnonzero(room >= n)
        if not short:
            return begin, begin + n
        few = np.flatnonzero((self.counts > 0) & (self.counts < n))
        begin = np.sort(np.concatenate([begin, self.first[few]]))
        return begin, np.minimum(begin + n, last[self.text_of(begin)])

    def grams(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each run that ``runs`` gives."""
        begin, end = self.runs(n, short)
        return begin, span_hashes(self.hashes, begin, end)

    def spaced(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bytes, starts, ends) of the words with one byte after each.

        That byte is a space between words of one text and a line feed after its last.
        """
        length = self.ends - self.starts
        ends = np.cumsum(length + 1) - 1
        starts = ends - length
        out = np.full(int(length.sum()) + len(length), 0x20, np.uint8)
        out[ends[self.first[1:][self.counts > 0] - 1]] = 0x0A
        shift = np.repeat(starts - self.starts, length)
        source = np.arange(len(shift)) + np.repeat(self.starts - np.cumsum(length) + length, length)
        out[source + shift] = self.bytes[source]
        return out, starts, ends

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The index of the text that each word lies in."""
        return np.searchsorted(self.first, words, side="right") - 1


def steps(batches: Iterator[pa.RecordBatch], text: str = "text",
          most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        size = size + TEXT_BYTES
        part = (np.cumsum(size, dtype=np.int64) - size) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
