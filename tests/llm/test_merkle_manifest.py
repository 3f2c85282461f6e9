"""The manifest against a plain recursive tree. All records are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle_manifest
from ledgerlens.llm.merkle_manifest import verified_manifest

COLUMNS = ["doc_id", "source", "text"]


def h(text):
    return sha256(text.encode()).hexdigest()


def raised(nodes):
    return [h("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]


def root_of(nodes):
    while len(nodes) > 1:
        nodes = raised(nodes)
    return nodes[0]


def siblings(nodes, i):
    out = []
    while len(nodes) > 1:
        first = i - i % 3
        out += [n for j, n in enumerate(nodes[first:first + 3], first) if j != i]
        nodes, i = raised(nodes), i // 3
    return out


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def check(spark, rows):
    """rows: (doc_id, source, text, received text)."""
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, source string, text string, other string, tree string, place int")
    got = verified_manifest(docs.repartition(5), {"text": F.col("other")}, COLUMNS).collect()
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3]))) for s in order}
    subroots = [root_of([leaf(r[:3]) for r in groups[s]]) for s in order]
    root, want = root_of(subroots), []
    for k, s in enumerate(order):
        leaves = [leaf(r[:3]) for r in groups[s]]
        for i, r in enumerate(groups[s]):
            proof = siblings(leaves, i) + siblings(subroots, k)
            changed = leaves[:i] + [leaf((r[0], r[1], r[3]))] + leaves[i + 1:]
            folded = root_of(subroots[:k] + [root_of(changed)] + subroots[k + 1:])
            want.append((r[0], leaves[i], subroots[k], root, h("".join(proof)), folded, folded == root))
    assert sorted(repr(tuple(r[c] for c in r.asDict() if c != "copied")) for r in got) == sorted(map(repr, want))
    for r in got:
        assert (r["copied"] or [r["folded_root"]])[-1] == r["folded_root"]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3 ** levels)
    sources = ["hot"] * 40 + ["", None, "é", "z", "z", "b", "b", "b", "b"]
    rows = [(i, s, None if i % 7 == 3 else f"text {i}\n", None if i % 7 == 3 else f"text {i}" + "\n" * (i % 2))
            for i, s in enumerate(sources)]
    check(spark, rows)


def test_odd_records(spark):
    check(spark, [(1, None, "a", "a")])
    check(spark, [(1, "s", "a", "b"), (1, "s", "a", "a"), (None, "s", "", None), (2, "s", "long " * 50_000, "long")])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert verified_manifest(docs, {}, COLUMNS).count() == 0
