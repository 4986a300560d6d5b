"""Every stage of the corpus pipeline on small made-up tables, with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline

NAMES = ["block", "score", "removal", "contamination", "rest", "row", "found", "fingerprint"]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(rows, folder with the tables): good and junk texts, copies, a repeated passage and a leaked item."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    def text(n):
        return " ".join(draw.choices(words, k=n))
    texts = [text(60) for _ in range(80)] + ["### $$$ " * 30 + text(3) for _ in range(40)]
    passage, item = text(30), text(40)
    texts += [texts[0], f"{text(20)}\n{passage} {text(20)}", f"{text(20)} {passage}\n\n{text(20)}",
              f"{text(20)} {item} {text(20)}", None, ""]
    rows = [(i, t, len(t or ""), *NAMES) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 80), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "no"), (3, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    # A repeated row and one without an id.
    rows += [rows[5], (None, text(50), 1, *NAMES)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return rows, folder


@pytest.mark.parametrize("name,gone,copies", [
    ("quality", set(range(80, 120)), 2), ("near_duplicates", {120, 125}, 1), ("repeated_passages", {120}, 2),
    ("decontamination", {123}, 2)])
def test_a_stage_drops_what_it_must_and_nothing_else(spark, corpus, name, gone, copies):
    rows, folder = corpus
    docs = spark.createDataFrame(rows, SCHEMA)
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = kept.collect()
    ids = [r.doc_id for r in found]
    # Texts without words have no quality of their own, so the classifier may judge them either way.
    open_to_both = {124, 125} if name == "quality" else set()
    assert set(ids) - open_to_both == {r[0] for r in rows} - gone - open_to_both
    assert ids.count(5) == copies
    assert all([r[n] for n in NAMES] == NAMES for r in found)
    if name == "repeated_passages":
        text = {r.doc_id: r.text for r in found}
        assert text[121] == rows[121][1] and len(text[122].split()) == 40
        assert all(r.n_chars == len(r.text or "") for r in found)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_pipeline_packs_every_document_that_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[1])
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(80)) | {121, 122, None} <= ids and not ids & (set(range(80, 121)) | {123})
