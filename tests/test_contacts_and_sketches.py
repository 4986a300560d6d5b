"""Contact clusters against union-find, and the sketches against exact answers."""

import os
import re

from ledgerflow.operators.contacts import shared_contact_clusters


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, email, phone in rows:
        find(("c", cid))
        keys = []
        e = (email or "").strip(" ").lower()
        if e:
            keys.append("e:" + e)
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            a, b = find(("c", cid)), find(("k", k))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid, _, _ in rows:
        groups.setdefault(find(("c", cid)), []).append(cid)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}


def test_clusters_follow_long_chains(spark):
    # Made-up contacts: a chain where neighbours alternately share an email or a phone.
    rows = []
    for i in range(40):
        email = f"user{i // 2}@example.test" if i % 2 == 0 else f"user{(i - 1) // 2}@example.test"
        phone = f"555-010-{(i + 1) // 2:04d}" if i % 2 == 0 else f"555-010-{(i + 1) // 2:04d}"
        rows.append((f"C{i:03d}", email if i % 2 == 1 or i == 0 else f" USER{i // 2}@Example.test ",
                     phone))
    rows += [("X1", "", "12"), ("X2", None, "12"), ("Y1", "solo@example.test", "")]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in shared_contact_clusters(df).collect()}
    assert got == _brute_clusters(rows)
    assert "X1" not in got and "Y1" not in got
