"""Removal of word passages that an earlier document already has.

A window is a run of consecutive words.  Looking every window up over the whole
corpus would move several times the corpus, so the work goes in three turns over
documents that are dealt once into blocks of bounded size:

1. Every window names one short phrase inside it, chosen by content alone, so
   equal windows name equal phrases.  Phrases that only one document has are
   dropped; what recurs is reported back to the blocks that hold it.
2. The windows around recurring phrases are confirmed over the corpus.  A block
   learns one place of each confirmed passage and the first document that has it.
3. Each block compiles its passages into Aho-Corasick automata of bounded size and
   streams its documents through them.  Where an automaton finds a passage that an
   earlier document has, its words go.

A phrase or passage counts once per block, however many documents share it, so a
passage in a third of all documents costs one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import Words

PHRASE = 6
#: Characters of text in a block of documents.
BLOCK_CHARS = 4 << 20
#: Passages in one automaton, and the letters that spell its words.
SHARD, LETTERS = 1 << 16, 256
_NONE = np.uint64(2**64 - 1)
_LAST = np.iinfo(np.int64).max


def _choices(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each window, first word of the phrase it names, phrase hash by word)."""
    begin, _ = words.runs(window)
    size = min(PHRASE, window)
    at, hashes = words.grams(size)
    by_word = np.full(len(words.starts) + window, _NONE)
    by_word[at] = hashes
    chosen = np.zeros(0, np.int64)
    if len(begin):
        inside = sliding_window_view(by_word, window - size + 1)
        chosen = begin + np.concatenate([inside[begin[i:i + (1 << 18)]].argmin(axis=1)
                                         for i in range(0, len(begin), 1 << 18)])
    return begin, chosen, by_word


def _ids(table: pa.Table, words: Words, at: np.ndarray) -> np.ndarray:
    """The id of the document that each word lies in; a missing id comes after all others."""
    ids = table["doc_id"].combine_chunks().fill_null(_LAST).to_numpy()
    return ids[words.text_of(at)]


def _reach(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct key, its smallest id, its largest id, one place where it stands)."""
    order = np.lexsort([ids, keys])
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    ends = np.append(starts[1:], len(keys))[:len(starts)] - 1
    return keys[starts], ids[starts], ids[ends], order[starts]


def _in_order(docs: pa.Table) -> pa.Table:
    """A block's documents in an order that every turn sees alike, so that places keep their meaning."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _texts(table: pa.Table) -> Words:
    return Words(table["text"].cast(pa.large_string()).combine_chunks())


def _named_phrases(docs: pa.Table, window: int) -> pa.Table:
    """(phrase, holder) once per block; the holder is its complement if two documents name it."""
    words = _texts(docs)
    _, chosen, by_word = _choices(words, window)
    chosen = np.unique(chosen)
    keys, low, high, _ = _reach(by_word[chosen], _ids(docs, words, chosen))
    block = np.full(len(keys), docs["block"][0].as_py())
    return pa.table({"phrase": keys.view(np.int64),
                     "holder": np.where(low < high, ~block, block).astype(np.int32)})


def _windows(docs: pa.Table, phrases: pa.Table, window: int) -> pa.Table:
    """(block, passage, low, high, place): windows around recurring phrases, once per block."""
    if not docs.num_rows or not phrases.num_rows:
        return pa.table({"block": np.zeros(0, np.int32), **dict.fromkeys(
            ("passage", "low", "high", "place"), np.zeros(0, np.int64))})
    docs = _in_order(docs)
    words = _texts(docs)
    begin, chosen, by_word = _choices(words, window)
    _, hashes = words.grams(window)
    near = np.isin(by_word[chosen], phrases["phrase"].to_numpy().view(np.uint64))
    begin = begin[near]
    keys, low, high, example = _reach(hashes[near], _ids(docs, words, begin))
    return pa.table({"block": np.full(len(keys), docs["block"][0].as_py(), np.int32),
                     "passage": keys.view(np.int64), "low": low, "high": high, "place": begin[example]})


def _occurrences(words: Words, places: np.ndarray, window: int, shard: int = SHARD,
                 letters: int = LETTERS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, number of the passage) of all occurrences of the passages that start at ``places``.

    Automata search the branches of a state one by one, so words are numbers of equal
    length in an alphabet of at most 256 letters.  Words of no passage share one number.
    """
    inside = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(inside, places, 1)
    np.subtract.at(inside, places + window, 1)
    hashes = words.hashes
    known = np.unique(hashes[np.cumsum(inside)[:-1] > 0])
    number = np.searchsorted(known, hashes)
    number[np.append(known, _NONE)[number] != hashes] = len(known)
    width = 1
    while letters**width <= len(known):
        width += 1
    digits = [number // letters**i % letters for i in reversed(range(width))]
    text = np.stack(digits, axis=1).astype(np.uint8).tobytes().decode("latin-1")
    for start in range(0, len(places), shard):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, place in enumerate(places[start:start + shard].tolist(), start):
            automaton.add_word(text[place * width:(place + window) * width], i)
        automaton.make_automaton()
        edges = words.first.tolist()
        for a, b in zip(edges, edges[1:]):
            hits = np.fromiter(automaton.iter(text[a * width:b * width]), np.dtype((np.int64, 2)))
            hits = hits[(hits[:, 0] + 1) % width == 0]
            yield a + (hits[:, 0] + 1) // width - window, hits[:, 1]


def _kept(words: Words, keep: np.ndarray) -> pa.Array:
    """The texts without the words that aren't kept; all else stays byte for byte.

    Of the white space before and after a cut, the one with more line breaks stays,
    the first one of equals; at the ends of a text, the outer one.
    """
    text = words.text_of(np.arange(len(keep)))
    leads, ends_text = (np.append(True, text[1:] != text[:-1])[:len(text)],
                        np.append(text[1:] != text[:-1], True)[:len(text)])
    # White space around each word, up to its neighbours or the ends of its text.
    left = np.where(leads, words.offsets[text], np.append(0, words.ends[:-1])[:len(text)])
    right = np.where(ends_text, words.offsets[text + 1], np.append(words.starts[1:], 0)[:len(text)])
    first = np.flatnonzero(~keep & (leads | np.append(True, keep[:-1])[:len(keep)]))
    last = np.flatnonzero(~keep & (ends_text | np.append(keep[1:], True)[:len(keep)]))
    breaks = np.flatnonzero(words.bytes == 0x0A)
    before, after = (np.searchsorted(breaks, b) - np.searchsorted(breaks, a) for a, b in (
        (left[first], words.starts[first]), (words.ends[last], right[last])))
    whole = leads[first] & ends_text[last]
    keep_after = ~leads[first] & (ends_text[last] | (after > before))
    begin = np.where(whole | keep_after, left[first], words.starts[first])
    stop = np.where(keep_after & ~whole, words.ends[last], right[last])
    edges = np.concatenate([[0], np.stack([begin, stop], axis=1).ravel(), [len(words.bytes)]])
    stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    gone = np.concatenate([[0], np.cumsum(stop - begin)])
    offsets = words.offsets - gone[np.searchsorted(stop, words.offsets, side="right")]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(words.bytes[stays])).cast(pa.string())


def _without_repeats(docs: pa.Table, passages: pa.Table, window: int, into: str) -> pa.Table:
    docs = _in_order(docs)
    words = _texts(docs)
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if passages.num_rows:
        first = passages["first"].to_numpy()
        for begin, passage in _occurrences(words, passages["place"].to_numpy(), window):
            begin = begin[first[passage] < _ids(docs, words, begin)]
            covered[begin] += 1
            covered[begin + window] -= 1
    keep = np.cumsum(covered)[:-1] == 0
    gone = np.concatenate([[0], np.cumsum(~keep)])[words.first]
    counts = pa.StructArray.from_arrays([pa.array(words.counts), pa.array(np.diff(gone))],
                                        ["n_words", "n_removed"])
    out = docs.drop_columns(["block"])
    out = out.set_column(out.column_names.index("text"), "text", _kept(words, keep))
    return out.append_column(into, counts)


def remove_repeated_passages(docs: DataFrame, window: int = 13, into: str = "removal") -> DataFrame:
    """The documents without the words that earlier documents already have.

    A word goes when a window of ``window`` words over it also starts in a
    document with a smaller doc_id; windows are judged on the given texts.  Kept
    words keep the white space between them, so a text without repeats stays as it
    is; one that loses all its words becomes empty.  Other columns stay as they are, and
    the struct column ``into`` (n_words, n_removed) is added or replaced.
    Null texts have no words and become empty.  Rows with equal ids never take
    words from each other, and a row without an id counts as the latest.
    Columns named ``block`` or like ``into`` are not kept.
    """
    docs = docs.drop("block", into).withColumns({
        "doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    dealt = (docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
             .repartition(blocks, "block"))
    named = dealt.groupBy("block").applyInArrow(
        lambda table: _named_phrases(table, window), "phrase long, holder int")
    holder = F.when(F.col("holder") < 0, F.bitwise_not("holder")).otherwise(F.col("holder"))
    together = Window.partitionBy("phrase")
    recurring = (named.withColumn("holders", F.count(F.lit(1)).over(together))
                 .filter("holders > 1 or holder < 0")
                 .select(holder.alias("block"), "phrase"))
    around = dealt.groupBy("block").cogroup(recurring.groupBy("block")).applyInArrow(
        lambda left, right: _windows(left, right, window),
        "block int, passage long, low long, high long, place long")
    confirmed = (around.withColumn("first", F.min("low").over(Window.partitionBy("passage")))
                 .filter("first < high").select("block", "place", "first"))
    kept = T.StructType([*docs.schema.fields, T.StructField(into, T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))])
    return dealt.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(
        lambda left, right: _without_repeats(left, right, window, into), kept)
