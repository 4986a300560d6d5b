"""How the vocabulary of each source differs from that of the others in its language.

Texts repeat the same chunks between white space over and over, so only distinct
chunks are split into terms:

1. Documents are kept in blocks of bounded size, mostly of one source each, and a block
   names each of its distinct chunks once, grouped by ranges of their hashes.
2. Each chunk that is distinct over the whole corpus is split into terms once.
3. The terms go back to the blocks, which count chunks per document and add up the
   documents and occurrences of each term.

Sources are then compared over slices of the vocabulary, in whole numbers throughout.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import Blocks
from ledgerflow.llm.words import LOWER_ASCII, SPACE, Words
from ledgerflow.sources.store import new_run_root

#: Characters of text in a block; shares compared at a time; sources compared with all others at a time.
BLOCK_CHARS, CELLS, STRIP = 12 << 20, 1 << 20, 512
#: Runs of ASCII letters and of all characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Stands for a chunk that is a term as a whole; no term contains it.
_ITSELF = "="
SCALE = 10**9


def _words(texts: pa.ChunkedArray) -> Words:
    return Words(texts.cast(pa.large_string()).combine_chunks(), SPACE, LOWER_ASCII)


def _strings(words: Words, at: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    length = words.ends[at] - words.starts[at]
    ends = np.cumsum(length)
    source = np.arange(length.sum()) + np.repeat(words.starts[at] - ends + length, length)
    return pa.LargeStringArray.from_buffers(
        len(at), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(words.bytes[source])).cast(pa.string())


def _chunks(docs: pa.Table, spans: int) -> pa.Table:
    """(span, block, chunks): the distinct chunks of a block by range of their hashes, in that order."""
    words = _words(docs["text"])
    hashes, first = np.unique(words.hashes, return_index=True)
    span = ((hashes >> np.uint64(32)) * np.uint64(spans) >> np.uint64(32)).astype(np.int32)
    cuts = [0, *(np.flatnonzero(np.diff(span)) + 1).tolist(), len(span)]
    chunks = _strings(words, first)
    parts = [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
    return pa.table({"span": span[[a for a, _ in parts]], "block": pa.repeat(docs["block"][0], len(parts)),
                     "chunks": pa.array([zstandard.compress("\n".join(chunks[a:b].to_pylist()).encode())
                                         for a, b in parts], pa.binary())})


def _split(asked: pa.Table) -> pa.Table:
    """(span, block, terms): the terms of each chunk on a line, in the order of the chunks."""
    words = _words(pa.chunked_array([[zstandard.decompress(x).decode() for x in asked["chunks"].to_pylist()]]))
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    distinct = []
    for chunk in _strings(words, first).to_pylist():
        terms = " ".join(TERM.findall(chunk))
        distinct.append(_ITSELF if terms == chunk else terms)
    lines = pa.array(distinct, pa.string()).take(pa.array(which)).to_pylist()
    return pa.table({"span": asked["span"], "block": asked["block"],
                     "terms": ["\n".join(lines[a:b]) for a, b in zip(words.first, words.first[1:])]})


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct key, sum of its values)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _term_counts(docs: pa.Table, chunks: pa.Table) -> pa.Table:
    """(lang, source, term, documents, occurrences) of a block, from its texts and the terms of its chunks."""
    words = _words(docs["text"])
    _, first, chunk = np.unique(words.hashes, return_index=True, return_inverse=True)
    lines = chunks.sort_by("span")["terms"].to_pylist()
    given = pa.array("\n".join(lines).split("\n") if lines else [], pa.string())
    terms = _words(pa.chunked_array([pc.if_else(pc.equal(given, _ITSELF), _strings(words, first), given)]))
    _, sample, term = np.unique(terms.hashes, return_index=True, return_inverse=True)
    # How often each document has each of its chunks, then each of its terms.
    n_chunks, n_terms = max(1, len(terms.counts)), max(1, len(sample))
    pairs, times = np.unique(words.text_of(np.arange(len(chunk))) * n_chunks + chunk, return_counts=True)
    doc, chunk = pairs // n_chunks, pairs % n_chunks
    n = terms.counts[chunk]
    place = np.arange(n.sum()) + np.repeat(terms.first[chunk] - np.cumsum(n) + n, n)
    pairs, times = _sums(np.repeat(doc, n) * n_terms + term[place], np.repeat(times, n))
    doc, term = pairs // n_terms, pairs % n_terms
    group = pa.StructArray.from_arrays([docs[c].combine_chunks() for c in ("lang", "source")], ["lang", "source"])
    names = pa.array([f"{len(a)} {a}{b}" for a, b in zip(*(group.field(i).to_pylist() for i in (0, 1)))], pa.string())
    of_doc = names.dictionary_encode().indices.to_numpy()
    keys, occurrences = _sums(of_doc[doc] * n_terms + term, times)
    _, documents = _sums(of_doc[doc] * n_terms + term, np.ones(len(term), np.int64))
    some_doc = np.unique(of_doc, return_index=True)[1][keys // n_terms]
    return pa.table({"lang": docs["lang"].take(pa.array(some_doc)), "source": docs["source"].take(pa.array(some_doc)),
                     "term": _strings(terms, sample[keys % n_terms]), "documents": documents,
                     "occurrences": occurrences})


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, documents, occurrences) for every term of every source.

    Terms are runs of ASCII letters and of characters beyond ASCII, with A-Z in lower
    case.  Null texts, languages and sources count as empty ones.  Every row is a
    document of its own, also when rows repeat.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # Ranges split a large source over many blocks.
    parts = docs.repartitionByRange("lang", "source", F.xxhash64("text"))
    blocks = Blocks(parts, F.length("text"), BLOCK_CHARS)
    spans = blocks.number
    asked = blocks.rows.groupBy("block").applyInArrow(
        lambda table: _chunks(table, spans), "span int, block long, chunks binary")
    back = asked.groupBy("span").applyInArrow(_split, "span int, block long, terms string")
    counted = blocks.rows.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(
        _term_counts, "lang string, source string, term string, documents long, occurrences long")
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE (count + 2) / (total + 2 terms)), exact for counts of any size."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """(lang, source, item, value): one slice of terms compared between a strip of sources and all others."""
    names = sources["source"].combine_chunks()
    if not len(names):
        return pa.table({"lang": names, "source": names, "item": names, "value": pa.array([], pa.int64())})
    terms = cells["term"].combine_chunks().dictionary_encode()
    share = np.tile(sources["unseen"].to_numpy(), (len(terms.dictionary), 1))
    at = pc.index_in(cells["source"].combine_chunks(), names).to_numpy(zero_copy_only=False).astype(np.int64)
    share[terms.indices.to_numpy(), at] = cells["share"].to_numpy()
    own = np.flatnonzero(sources["own"].to_numpy(zero_copy_only=False))
    value = np.zeros((len(own), len(names)), np.int64)
    for row, i in enumerate(own):
        p = share[:, i:i + 1]
        value[row] = ((p - share) ** 2 // (p + share)).sum(axis=0)
    left, right = np.repeat(own, len(names)), np.tile(np.arange(len(names)), len(own))
    other = left != right
    return pa.table({"lang": pa.repeat(sources["lang"][0], int(other.sum())), "source": names.take(pa.array(left[other])),
                     "item": names.take(pa.array(right[other])), "value": value.ravel()[other]})


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs within its language.

    A language keeps the terms that at least ``least`` of its documents have.  The share
    of each in a source or language is smoothed and scaled to whole numbers, and two
    shares p and q differ by (p - q)^2 / (p + q), rounded down.  In part ``pair``, item is
    every other source of the language and value the sum over all kept terms.  In part
    ``term``, item is one of the ``top`` terms that set the source apart most, being more
    frequent there than in the language.  Sources without terms are compared, too; an
    empty table gives no rows, and so does the only source of a language without terms.
    """
    root = new_run_root(docs.sparkSession, "audit")
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return docs.sparkSession.read.parquet(f"{root}/{name}")

    over_sources = Window.partitionBy("lang", "term")
    counted = count_terms(docs).withColumns({"n": F.sum("documents").over(over_sources),
                                             "in_lang": F.sum("occurrences").over(over_sources)})
    cells = stored(counted.filter(F.col("n") >= least).drop("n", "documents"), "cells")

    langs = (cells.select("lang", "term", "in_lang").distinct().groupBy("lang")
             .agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total")))
    totals = cells.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = (docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
              .distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"])
              .withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang"))))
    groups = stored(groups.select("*", (F.floor(F.col("terms") * F.col("sources") / CELLS) + 1).alias("slices"),
                                  (F.floor(F.col("sources") / STRIP) + 1).alias("strips")), "groups")
    shared = cells.join(groups, ["lang", "source"]).withColumns({
        "share": _share(F.col("occurrences"), F.col("total"), F.col("terms")),
        "usual": _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))})

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = (shared.filter("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _difference(F.col("share"), F.col("usual")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))

    strip = F.explode(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1)).alias("strip")
    parts = (groups.select(
        "lang", "source", "strips", strip, "slices",
        F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
        .alias("unseen"))
        .select("lang", "strip", "source", "unseen", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
                .alias("slice"), (F.pmod(F.xxhash64("source"), "strips") == F.col("strip")).alias("own")))
    sliced = shared.select(
        "lang", strip, F.pmod(F.xxhash64("term"), "slices").alias("slice"), "source", "term", "share")
    key = ["lang", "strip", "slice"]
    pairs = (sliced.groupBy(*key).cogroup(parts.groupBy(*key))
             .applyInArrow(_compared, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(apart)
