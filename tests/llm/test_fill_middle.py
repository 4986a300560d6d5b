"""Fill-in-the-middle examples against a version that works character by character."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerflow.llm.fill_middle import fill_in_middle, restored_text


def _plain_example(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version_and_give_back_the_text(spark):
    draw = random.Random(3)
    letters = "abzAZ@[`{ \n1é漢😀\x00\x7f<>PSM"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "a", "é", "x <P> y", "<S", "word " * 50_000, "漢" * 9, "<", texts[5], "P>a<S<"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (7, texts[7], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, example string").repartition(3)
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "example"]
    got = made.withColumn("back", restored_text(F.col("example"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.example) == _plain_example(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.example.form for row in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
