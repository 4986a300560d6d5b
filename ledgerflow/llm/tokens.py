"""Token ids of many texts, encoding each distinct piece of text once.

The vocabularies supported here never form a token over the place where ASCII
white space begins after another character.  So a text's ids are those of its
pieces, cut at such places, one after the other.  A worker keeps the ids of the
pieces it has met in sorted arrays, up to a fixed number, and no Python code runs
for a piece it knows.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerflow.llm.words import SPACE, Words, span_hashes

#: Pieces a worker remembers before it starts anew.
REMEMBERED = 2_000_000
#: White space outside ASCII: next to it, other white space may join a token, so
#: a text that has any is encoded as one piece.
_OTHER_SPACE = (r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, piece starts, piece ends, first piece of each text)."""
    words = Words(texts, SPACE)
    begin, end = words.offsets[:-1], words.offsets[1:]
    starts = np.append(0, words.ends)[:len(words.ends)]
    led = words.first[:-1][words.counts > 0]
    starts[led] = begin[words.counts > 0]
    owner = words.text_of(np.arange(len(starts)))
    # White space after a text's last word is a piece, too.
    last = begin.copy()
    last[words.counts > 0] = words.ends[words.first[1:][words.counts > 0] - 1]
    tail = np.flatnonzero(last < end)
    starts, ends = np.append(starts, last[tail]), np.append(words.ends, end[tail])
    owner = np.append(owner, tail)
    odd = pc.fill_null(pc.match_substring_regex(texts, _OTHER_SPACE), False).to_numpy(zero_copy_only=False)
    if odd.any():
        cut, whole = ~odd[owner], np.flatnonzero(odd)
        starts, ends = np.append(starts[cut], begin[whole]), np.append(ends[cut], end[whole])
        owner = np.append(owner[cut], whole)
    order = np.argsort(starts, kind="stable")
    return words.bytes, starts[order], ends[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _runs(starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run, one run after the other."""
    return np.arange(length.sum()) + np.repeat(starts - np.cumsum(length) + length, length)


class Encoder:
    """Ids of whole texts by one tokenizer file, also for control strings in them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.array([len(x) for x in found])
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], "<u4")])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start, self.length = np.insert(self.start, at, start), np.insert(self.length, at, length)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text's begin); each text ends with ``end_id``."""
        data, starts, ends, first = _pieces(texts)
        hashes, place, which = np.unique(span_hashes(data, starts, ends),
                                         return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in
                                      zip(starts[place[new]].tolist(), ends[place[new]].tolist())])
        row = np.searchsorted(self.known, hashes)[which]
        length = self.length[row]
        size = np.append(0, np.cumsum(length))[first] + np.arange(len(texts) + 1)
        ids = np.full(size[-1], end_id, "<u4")
        inner = np.ones(len(ids), bool)
        inner[size[1:] - 1] = False
        ids[inner] = self.ids[_runs(self.start[row], length)]
        return ids, size


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, which every machine must have there."""
    return Encoder(path)
