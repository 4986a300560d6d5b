"""Benchmark items that training documents contain, also when edited.

The runs of two words of all items are counted over the documents first.  Rare runs
are seeds: a document that has one is aligned with the item around that place by the
Smith-Waterman recurrence over words, and the best local alignment is the score.  A
run is rare if its places, times the items that share it, stay below its share of a
fixed number of places a corpus word, so more items don't cost more places.  Every
stretch of an item keeps at least its rarest run that occurs at all, as an edited copy
lacks the runs that an edit touched.  Places that have too few of the item's words to
reach the score, in whatever order, need no alignment.

The fewer words an item has, the closer a copy must be, since a few of its words stand
in many other texts.  Items of one or two words only match a text that has no others.

Items are a query set.  They are taken in blocks of bounded size.  Each block is a
further step over the documents, and every task holds all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import LOWER_ASCII, NOT_ALNUM, Words, steps

#: Characters of items that are sent to every task at a time.
ITEM_CHARS = 8 << 20
SEED_WORDS = 2
#: Places a corpus word that the runs of a block of items share out, places that are never too
#: many for a run, and words of an item that keep at least one seed.
PLACES, FEW, STRETCH = 0.05, 8, 40
#: From WHOLE words on, the score asked for falls from 1 to the least at LONG words.
WHOLE, LONG = 5, 13
MATCH, MISMATCH, GAP = 2, -1, 1
#: Alignments computed together, and pairs of equal runs looked at together.
TOGETHER, PAIRS = 256, 1 << 19
MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("start_word", T.LongType()), T.StructField("end_word", T.LongType())]))


def _words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALNUM, LOWER_ASCII)


@dataclass
class Items:
    """A block of items: their words, and their seeds sorted by hash."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray
    seed_item: np.ndarray


def _item_blocks(items: DataFrame) -> Iterator[pa.RecordBatch]:
    """The items in record batches of about ITEM_CHARS characters."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= ITEM_CHARS:
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
    if ids:
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})


def _count_runs(docs: DataFrame, runs: np.ndarray) -> tuple[np.ndarray, int]:
    """(places of each of the sorted runs in the documents, words of all documents)."""
    sent = docs.sparkSession.sparkContext.broadcast(runs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry counts words.
        places = np.zeros(len(sent.value) + 1, np.int64)
        for batch in steps(batches):
            words = _words(batch["text"])
            _, hashes = words.grams(SEED_WORDS, short=True)
            at = np.searchsorted(sent.value, hashes)
            at = at[sent.value[np.minimum(at, len(sent.value) - 1)] == hashes]
            places += np.bincount(at, minlength=len(places))
            places[-1] += len(words.starts)
        found = np.flatnonzero(places)
        yield pa.record_batch({"run": found, "places": places[found]})

    counted = docs.select("text").mapInArrow(run, "run long, places long").groupBy("run").agg(F.sum("places").alias("n"))
    table, places = counted.toArrow(), np.zeros(len(runs) + 1, np.int64)
    places[table["run"].to_numpy()] = table["n"].to_numpy()
    return places[:-1], int(places[-1])


def _seeded(block: pa.RecordBatch, docs: DataFrame) -> Items | None:
    """The items with their seeds, the runs of words that are rare in the documents."""
    words = _words(block["text"])
    begin, hashes = words.grams(SEED_WORDS, short=True)
    if not len(begin):
        return None
    runs, which, shared = np.unique(hashes, return_inverse=True, return_counts=True)
    places, total = _count_runs(docs, runs)
    cost = (places * shared)[which]
    item = words.text_of(begin)
    seed = (cost > 0) & (cost <= max(FEW, total * PLACES / len(runs)))
    # Runs without places can't stand for a stretch.
    stretch = np.cumsum(np.append(True, (np.diff(item) != 0) | (np.diff((begin - words.first[item]) // STRETCH) != 0)))
    order = np.lexsort([cost, cost == 0, stretch])
    seed[order[np.append(True, np.diff(stretch[order]) != 0)]] = True
    begin, hashes, item = begin[seed], hashes[seed], item[seed]
    order = np.argsort(hashes, kind="stable")
    return Items(block["id"].to_pylist(), words.hashes, words.first, hashes[order],
                 (begin - words.first[item])[order], item[order])


def score_asked(length: np.ndarray, least: float) -> np.ndarray:
    """The score that an item of so many words must reach."""
    return least + (1 - least) * np.clip((LONG - length) / (LONG - WHOLE), 0, 1)


def align(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(best local alignment score, column it ends in) of each row pair.

    ``left`` and ``right`` hold word hashes, one pair a row; zero is padding and
    matches nothing.
    """
    rows, width = right.shape
    slope = np.arange(width + 1) * GAP
    above = np.zeros((rows, width + 1), np.int64)
    best, end = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    for i in range(left.shape[1]):
        word = left[:, i:i + 1]
        now = np.maximum(above - GAP, 0)
        score = np.where((word == right) & (word != 0), MATCH, MISMATCH)
        now[:, 1:] = np.maximum(now[:, 1:], above[:, :-1] + score)
        # A gap to the right costs its length, so the best start is a running maximum.
        above = np.maximum.accumulate(now + slope, axis=1) - slope
        top = above.argmax(axis=1)
        value = above[np.arange(rows), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best, end


def _padded(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(max(1, (ends - starts).max()))
    return np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], 0)


def _codes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, padding: int) -> np.ndarray:
    """Short codes of the words, one column a run; equal words have equal codes, padding has its own."""
    codes = (_padded(hashes, starts, ends) >> np.uint64(48)).astype(np.uint16) | np.uint16(2)
    codes[np.arange(codes.shape[1]) >= (ends - starts)[:, None]] = padding
    return np.ascontiguousarray(codes.T)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many codes of each column of ``left`` stand anywhere in that column of ``right``."""
    found = np.zeros(left.shape, bool)
    for row in right:
        found |= left == row
    return found.sum(axis=0)


def _places(words: Words, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, item, first word, word after the last) of the places around seeds, in portions."""
    begin, hashes = words.grams(SEED_WORDS, short=True)
    low, high = (np.searchsorted(items.seeds, hashes, side) for side in ("left", "right"))
    hit = np.flatnonzero(high > low)
    begin, low, times = begin[hit], low[hit], (high - low)[hit]
    portion = (np.cumsum(times) - times) // PAIRS
    for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(portion)) + 1):
        n = times[part]
        place = np.repeat(begin[part], n)
        seed = np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)
        text, item = words.text_of(begin[part]).repeat(n), items.seed_item[seed]
        length = np.diff(items.first)[item]
        fits = (length > SEED_WORDS) | (length == words.counts[text])
        place, seed, text, item, length = (x[fits] for x in (place, seed, text, item, length))
        # Seeds of one copy lie on about one diagonal; a quarter of the item is room for edits.
        room = length // 4 + 2
        origin = place - items.seed_at[seed]
        cell = origin // room
        cell -= cell.min(initial=0)
        _, one = np.unique((text * len(items.ids) + item) * (cell.max(initial=0) + 1) + cell, return_index=True)
        text, item, origin, length, room = (x[one] for x in (text, item, origin, length, room))
        yield (text, item, np.maximum(origin - room, words.first[text]),
               np.minimum(origin + length + room, words.first[text + 1]))


def _found(words: Words, items: Items, least: float) -> tuple[np.ndarray, ...]:
    """(text, item, score, first word, word after the last) of the best alignments."""
    hashes, found = words.hashes, []
    for text, item, start, stop in _places(words, items):
        first, end = items.first[item], items.first[item + 1]
        asked = score_asked(end - first, least)
        by_size = np.argsort(end - first, kind="stable")
        able = [by_size[:0]]
        for i in range(0, len(text), 4 * TOGETHER):
            part = by_size[i:i + 4 * TOGETHER]
            common = _common(_codes(items.words, first[part], end[part], 0),
                             _codes(hashes, start[part], stop[part], 1))
            able.append(part[common / (end - first)[part] >= asked[part]])
        able = np.concatenate(able)
        for i in range(0, len(able), TOGETHER):
            part = able[i:i + TOGETHER]
            best, last = align(_padded(items.words, first[part], end[part]),
                               _padded(hashes, start[part], stop[part]))
            score = best / (MATCH * (end - first)[part])
            good = score >= asked[part]
            found.append((text[part][good], item[part][good], score[good], (start[part] + last)[good]))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    text, item, score, last = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort([last, -score, item, text])
    text, item, score, last = (x[order] for x in (text, item, score, last))
    lead = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0))[:len(text)]
    text, item, score, last = (x[lead] for x in (text, item, score, last))
    last = last - words.first[text]
    return text, item, score, np.maximum(last - np.diff(items.first)[item], 0), last


def find_contamination(docs: DataFrame, items: DataFrame, least: float = 0.4,
                       into: str = "contamination") -> DataFrame:
    """The documents with a column of the benchmark items that each contains.

    ``into`` is added or replaced: an array of (item_id, score, start_word,
    end_word), with one entry per item whose alignment reaches ``least``, where 1
    is an unchanged copy; items of under LONG words must reach more, and those of up
    to WHOLE words must be unchanged.  The documents are read twice.  Words are runs of letters and digits in lower case,
    counted from 0; start_word is where an unedited copy that ends at end_word
    would start.  Null and empty texts contain nothing and null or empty items are
    in no document.  Repeated items each get an entry.
    """
    out = docs.drop(into).withColumn("text", F.col("text").cast("string"))
    out = out.withColumn(into, F.array().cast(MATCHES))
    for block in _item_blocks(items):
        found = _seeded(block, docs.select(F.col("text").cast("string").alias("text")))
        if found is not None:
            out = _with_matches(out, found, least, into)
    return out


def _with_matches(docs: DataFrame, items: Items, least: float, into: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            text, item, score, start, end = _found(_words(batch["text"]), sent.value, least)
            column = batch.column(into)
            if len(text):
                lists = column.to_pylist()
                for t, *match in zip(text.tolist(), item.tolist(), score.tolist(), start.tolist(),
                                     end.tolist()):
                    match[0] = sent.value.ids[match[0]]
                    lists[t].append(dict(zip(("item_id", "score", "start_word", "end_word"), match)))
                column = pa.array(lists, column.type)
            yield batch.set_column(batch.schema.get_field_index(into), into, column)

    return docs.mapInArrow(run, docs.schema)
