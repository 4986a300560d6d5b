"""Text scores by a probabilistic suffix tree of words.

A state of the tree is a context: one or more words that came before.  It is kept if
the words seen after it diverge enough from what shorter states predict.  The longest
state that fits the words before a word gives its probability, smoothed by the shorter
ones down to plain word frequencies.

The tree is as large as the corpus makes it, so no machine holds it.  Documents are
kept in blocks of bounded size.  In each turn a block adds up what it knows of the
contexts and word sequences in its own documents, ranges of their hashes are totalled
over the corpus, and the totals go back to the blocks that asked.  A turn costs a few
bytes for each distinct sequence of a block, however often the block repeats it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.blocks import Blocks
from ledgerflow.llm.words import LOWER_ASCII, SPACE, Words, mix

#: Characters of text in a block of documents.
BLOCK_CHARS = 8 << 20
_END = np.uint64(0x94D049BB133111EB)
_HALF = np.uint64(32)
_BEFORE, _WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

QUESTION = "name string, span int, block long, keys binary, sums array<binary>"
ANSWER = "name string, span int, block long, totals binary, tokens double, kinds double"
SCORE = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
    T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
    T.StructField("score", T.DoubleType())])


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unplaned(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the place of each key among them, like np.unique.

    Plain numbers sort several times faster than their places do.  So the last bits of
    each hash make room for its place, which rarely changes the order.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).view(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(keys)
        ordered = keys[order]
    first = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(first) - 1
    return ordered[first], which


class Block:
    """The tokens of a block of texts, and what is known of them over the corpus."""

    def __init__(self, docs: pa.Table, answers: pa.Table):
        texts = docs["row"].combine_chunks().field("text")
        words = Words(texts, SPACE, LOWER_ASCII)
        self.hashes = np.insert(words.hashes, words.first[1:], _END)
        self.counts = words.counts + 1
        self.place = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        learn = pc.fill_null(docs["learn"], False).combine_chunks().to_numpy(zero_copy_only=False)
        self.learn = np.repeat(learn, self.counts).astype(float)
        self.answers: dict[str, list] = {}
        for name, span, totals in sorted(zip(*(answers[c].to_pylist() for c in ("name", "span", "totals")))):
            self.answers.setdefault(name, []).append(totals)
        self.asked: dict[str, tuple] = {}

    def _total(self, name: str, keys: np.ndarray, *values: np.ndarray) -> np.ndarray | None:
        """The answer for each key, or None if it has to be asked first."""
        if not len(keys):
            return np.zeros(0)
        distinct, which = _distinct(keys)
        if name in self.answers:
            return np.concatenate([_unplaned(x, "<f4") for x in self.answers[name]])[which].astype(float)
        self.asked[name] = distinct, [np.bincount(which, v, len(distinct)) for v in values]
        return None

    def shares(self, tokens: float, kinds: float, depth: int, least: int) -> tuple | None:
        """(occurrences, plain probability, probability in context) of each token, if all is known."""
        seen = self._total("count0", self.hashes, self.learn)
        if seen is None:
            return None
        known, plain = seen, (seen + 1) / (tokens + kinds + 1)
        share, complete, sequence = plain.copy(), True, self.hashes
        for k in range(1, depth + 1):
            context, occurs = np.append(_END, sequence[:-1]), np.append(0.0, seen[:-1])
            sequence = mix(context * _BEFORE + self.hashes * _WORD)
            at = np.flatnonzero((self.place >= k) & (occurs >= least))
            count = self._total(f"count{k}", sequence[at], self.learn[at])
            if count is None:
                return None
            seen = np.zeros(len(seen))
            seen[at] = count
            if complete:
                learn, often = self.learn[at], np.maximum(count, 1)
                # Summed over all places of a context: its divergence times its size, and its distinct next words.
                gain = learn * np.log(often / occurs[at] / share[at])
                after = self._total(f"state{k}", context[at], gain, learn / often)
                complete = after is not None
            if complete:
                at, after, count = at[after > 0], after[after > 0], count[after > 0]
                share[at] = (count + after * share[at]) / (occurs[at] + after)
        return (known, plain, share) if complete else None


def _questions(block: Block, number: int, spans: int) -> pa.Table:
    rows = []
    for name, (keys, sums) in block.asked.items():
        span = ((keys >> _HALF) * np.uint64(spans) >> _HALF).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(span)) + 1).tolist(), len(keys)]
        # Single precision is exact up to 2**24 occurrences of one word in a block.
        # Keys ascend, so the steps between them are smaller than they are.
        rows += [(name, int(span[a]), number, _planes(np.diff(keys[a:b], prepend=np.uint64(0))),
                  [_planes(s[a:b].astype("<f4")) for s in sums])
                 for a, b in zip(cuts, cuts[1:]) if a < b]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary())]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["name", "span", "block", "keys", "sums"])


def _totalled(asked: pa.Table, divergence: float) -> pa.Table:
    """Answers to all questions about one range of hashes."""
    asked = asked.sort_by("block")
    parts = [np.cumsum(_unplaned(k, "<u8"), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    keys, which = _distinct(np.concatenate(parts))
    sums = [np.bincount(which, np.concatenate([_unplaned(x, "<f4") for x in s]), len(keys))
            for s in zip(*asked["sums"].to_pylist())]
    totals, name = sums[0], asked["name"][0].as_py()
    if name.startswith("state"):
        gain, after = sums[0], np.round(sums[1])
        totals = np.where(gain > divergence * after, after, 0.0)
    ends = np.cumsum([len(p) for p in parts])[:-1]
    once = np.zeros((2, len(parts)))
    once[:, 0] = totals.sum(), (totals > 0).sum()
    return pa.table({"name": asked["name"], "span": asked["span"], "block": asked["block"],
                     "totals": pa.array([_planes(x.astype("<f4")) for x in np.split(totals[which], ends)], pa.binary()),
                     "tokens": once[0], "kinds": once[1]})


def _scores(block: Block, tokens: float, found: tuple) -> pa.Array:
    known, plain, share = found
    text = np.repeat(np.arange(len(block.counts)), block.counts)
    def summed(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, len(block.counts))
    return pa.StructArray.from_arrays(
        [pa.array(block.counts), pa.array(summed(known > 0).astype(np.int64)),
         pa.array(np.full(len(block.counts), int(tokens))), pa.array(summed(np.log10(plain))),
         pa.array(summed(np.log10(share)))], SCORE.names)


def score_texts(docs: DataFrame, learn: Column, depth: int = 2, least: int = 2, divergence: float = 2.0,
                into: str = "likelihood") -> DataFrame:
    """The documents with a struct column of how likely each text is, learned from some of them.

    Rows for which ``learn`` is true teach the tree.  A token is a word between white
    space, with A-Z in lower case, or the end that every text has; null texts have only
    that.  A state has up to ``depth`` words and at least ``least`` occurrences, and the
    next words diverge from what the longest shorter state predicts by over ``divergence`` nats for each
    distinct one.  ``into`` is added or replaced: n_tokens, n_known (tokens that were
    learned), train_tokens (all that were learned from), base_score (log10 probability
    by word frequencies plus one) and score (by the tree).  Unknown words share the
    probability of one word.  With nothing to learn from, every token has probability 1.
    """
    docs = docs.drop(into).withColumn("text", F.col("text").cast("string"))
    blocks = Blocks(docs.select(learn.alias("learn"), F.struct(*docs.columns).alias("row")),
                    F.length("row.text"), BLOCK_CHARS)
    spans, known = blocks.number, docs.sparkSession.createDataFrame([], ANSWER)
    tokens = kinds = 0.0

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left, right)
        block.shares(tokens, kinds, depth, least)
        return _questions(block, left["block"][0].as_py(), spans)

    # Word counts first, then each turn the counts of one more word and the states of the last turn.
    for turn in range(depth + 2 if depth else 1):
        asked = blocks.rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(ask, QUESTION)
        known = blocks.send(asked.groupBy("name", "span").applyInArrow(
            lambda table: _totalled(table, divergence), ANSWER), "answers")
        if not turn:
            tokens, kinds = (x or 0.0 for x in known.agg(F.sum("tokens"), F.sum("kinds")).first())

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left, right)
        found = _scores(block, tokens, block.shares(tokens, kinds, depth, least))
        return pa.table({"row": left["row"], into: found})

    scored = blocks.rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, T.StructType([T.StructField("row", docs.schema), T.StructField(into, SCORE)]))
    return scored.select("row.*", into)
