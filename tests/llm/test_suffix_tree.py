"""The suffix tree against one grown in plain Python, and on texts it hasn't seen."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import suffix_tree
from ledgerflow.llm.suffix_tree import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _plain_scores(texts, learn, depth, least, divergence):
    after = defaultdict(Counter)
    for text in (t for t, use in zip(texts, learn) if use):
        tokens = _tokens(text)
        for i, word in enumerate(tokens):
            for k in range(min(i, depth) + 1):
                after[tuple(tokens[i - k:i])][word] += 1
    plain, states = after[()], {()}
    total, kinds = sum(plain.values()), len(plain)
    def share(context, word):
        if not context:
            return (plain[word] + 1) / (total + kinds + 1)
        shorter = share(context[1:], word)
        if context not in states:
            return shorter
        n, own = sum(after[context].values()), len(after[context])
        return (after[context][word] + own * shorter) / (n + own)
    for k in range(1, depth + 1):
        found = set()
        for context, words in after.items():
            n = sum(words.values())
            if len(context) == k and n >= least:
                gain = sum(c * math.log(c / n / share(context[1:], w)) for w, c in words.items())
                if gain > divergence * len(words):
                    found.add(context)
        states |= found
    out = []
    for tokens in map(_tokens, texts):
        in_tree = [math.log10(share(tuple(tokens[max(0, i - depth):i]), w)) for i, w in enumerate(tokens)]
        out.append((len(tokens), sum(w in plain for w in tokens), total,
                    sum(math.log10(share((), w)) for w in tokens), sum(in_tree)))
    return out, len(states)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in which some words lead to others, with odd ones among them."""
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdé", k=3)) for _ in range(50)]
    def text(n):
        out = draw.choices(words, k=2)
        while len(out) < n:
            out.append(words[(words.index(out[-1]) * 7 + words.index(out[-2])) % 50] if draw.random() < 0.6
                       else draw.choice(words))
        return " ".join(out).title()
    return [text(draw.randint(2, 60)) for _ in range(300)] + [None, "", " \n", "x", "b " * 5000, text(9000), "new"]


@pytest.mark.parametrize("depth", [0, 1, 2, 3])
def test_scores_equal_a_plain_tree(spark, texts, monkeypatch, depth):
    monkeypatch.setattr(suffix_tree, "BLOCK_CHARS", 20_000)
    rows = [(i, t, "clash", i % 7 != 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, "x", None, None)],
                                 "doc_id long, text string, block string, learn boolean").repartition(3)
    got = score_texts(docs, F.col("learn"), depth)
    assert got.columns == [*docs.columns, "likelihood"]
    wanted, states = _plain_scores([*texts, texts[4]], [*(r[3] for r in rows), True], depth, 2, 2.0)
    found = {r.doc_id: r.likelihood for r in got.collect()}
    assert len(found) == len(rows) + 1 and states > depth
    for i in range(len(rows)):
        assert tuple(found[i]) == pytest.approx(wanted[i], rel=1e-4)


def test_contexts_make_unseen_texts_likelier(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:300])], "doc_id long, text string")
    row = (score_texts(docs, F.col("doc_id") % 7 != 2).filter("doc_id % 7 = 2")
           .agg(F.sum("likelihood.score"), F.sum("likelihood.base_score")).first())
    assert row[0] > 0.8 * row[1]


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {tuple(r.likelihood) for r in score_texts(docs, F.lit(False)).collect()} == {(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("most", [3, 40, 2**64 - 1])
def test_distinct_hashes_are_those_of_numpy(most):
    # Small numbers differ only in the bits that make room for places.
    keys = np.random.default_rng(5).integers(0, most, 3000, np.uint64, endpoint=True)
    for part in (keys, keys[:1], keys[:0]):
        for got, wanted in zip(suffix_tree._distinct(part), np.unique(part, return_inverse=True)):
            assert got.tolist() == wanted.tolist()
