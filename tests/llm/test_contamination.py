"""Short benchmark items leave other documents alone, and many items cost no more places than few."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import contamination
from ledgerflow.llm.contamination import find_contamination

# Made-up items of one to eight words, and documents that have some of their words.
ITEMS = ["Hamlet", "New York", "Who wrote Hamlet?", "Name the largest planet", "What is two plus two?",
         "What is the capital of France?", "In which year did the war end?", "How many legs does a common spider have?"]
OTHERS = ["What is the capital of Spain, and who wrote the letter to the king of France?", "Hamlet lives in New York now.",
          "The largest planet is far away. In which year did it form? How many moons does it have?", "", None, "Hamlet !"]


def test_short_items_match_only_whole_copies(spark):
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    docs = [(i, t) for i, t in enumerate(OTHERS)]
    docs += [(100 + i, t.upper() if i < 2 else f"So he asked: {t.lower()} Nobody knew.") for i, t in enumerate(ITEMS)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    got = {r.doc_id: [m.item_id for m in r.contamination] for r in found}
    assert got == {**{i: [] for i in range(len(OTHERS))}, 5: [0], **{100 + i: [i] for i in range(len(ITEMS))}}


RANKS = np.arange(1, 20_001)


def _natural(draw, n):
    """Words whose frequencies fall with their rank, as in natural text."""
    return " ".join(f"w{r}" for r in draw.choice(RANKS, n, p=1 / RANKS / (1 / RANKS).sum()))


def test_many_items_have_no_more_places_than_few(spark):
    draw = np.random.default_rng(1)
    texts = [_natural(draw, 300) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words, counts = contamination._words(pa.array(texts)), []
    for n in (50, 2500):
        block = pa.record_batch({"id": np.arange(n), "text": pa.array([_natural(draw, 40) for _ in range(n)])})
        items = contamination._seeded(block, docs)
        assert set(items.seed_item) == set(range(n))
        counts.append(sum(len(p[0]) for p in contamination._places(words, items)))
    assert counts[1] < 0.2 * len(words.starts)


def test_edited_copies_are_found_among_natural_text(spark):
    draw, pick = np.random.default_rng(2), random.Random(2)
    items = [_natural(draw, 40) for _ in range(300)]
    docs = [(1000 + i, _natural(draw, 300)) for i in range(600)]
    for i, text in enumerate(items):
        step = pick.choice([3, 5, 6])
        copy = " ".join("edited" if k % step == 1 else w for k, w in enumerate(text.split()))
        docs += [(i, f"{_natural(draw, 20)} {copy} {_natural(draw, 20)}"), (2000 + i, text)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {r.doc_id: {m.item_id for m in r.contamination} for r in found.filter(F.size("contamination") > 0).collect()}
    assert all(i in got.get(i, ()) and i in got[2000 + i] for i in range(300))
