"""The audit of sources against a plain count over all documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import source_audit
from ledgerflow.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _plain_audit(rows, least, top):
    docs, count = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(terms))
        count[lang or "", source or ""].update(terms)
    out = set()
    for lang, n in docs.items():
        kept = [t for t in n if n[t] >= least]
        own = {s: c for (l, s), c in count.items() if l == lang}
        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}
        p, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        def ranked(part, source, values):
            best = sorted(values, key=lambda x: (-x[1], x[0].encode()))
            out.update((lang, source, part, item, v, i + 1) for i, (item, v) in enumerate(best))
            return best
        def f(a, b):
            return (a - b) ** 2 // (a + b)
        for s in own:
            ranked("pair", s, [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in own if o != s])
            apart = [(t, f(p[s][t], usual[t])) for t in kept if own[s][t] and p[s][t] > usual[t]]
            ranked("term", s, sorted(apart, key=lambda x: (-x[1], x[0].encode()))[:top])
    return out


@pytest.mark.parametrize("cells,strip", [(1 << 20, 512), (64, 3)])
def test_audit_equals_a_plain_count(spark, monkeypatch, cells, strip):
    monkeypatch.setattr(source_audit, "BLOCK_CHARS", 3000)
    monkeypatch.setattr(source_audit, "CELLS", cells)
    monkeypatch.setattr(source_audit, "STRIP", strip)
    # Made-up texts in which one term stands in several chunks of a document.
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdéß漢", k=draw.randint(1, 4))) for _ in range(60)]
    def text(k):
        return "".join(draw.choice(words[k:k + 40]).title() + draw.choice([" ", ", ", "-", ".\n", "1", "\xa0"])
                       for _ in range(draw.randint(0, 60)))
    rows = [(i, text(i % 5), draw.choice(["en", "en", "de", None]), f"s{i % 5}", "clash") for i in range(300)]
    rows += [(300, None, "en", None, "x"), (301, "12 34", "xx", "a", "x"), (302, "", "xx", "b", "x"), rows[3], rows[3],
             (None, "a", None, "s0", None), (304, "b " * 9000, "en", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, terms string")
    got = audit_sources(docs.repartition(5), top=3).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _plain_audit(rows, 10, 3)


def test_no_documents_give_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
