"""Token alignments against a version that compares all tokens of a text. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerlens.llm import byte_bpe, token_alignment as ta

ODD = [" ", "  ", "\n", "a", "é", "日本", "1", "23", ".", "<|endoftext|>", "<s>", "　", "the ", "ing", "'s", "😀", "\x00", "​", "ﬁ",
       "<0x0A>", "\r\n", " x", "hello", "\U00010940"]


def test_products_of_sparse_matrices():
    r = np.random.default_rng(4)
    for _ in range(50):
        n, k, m = r.integers(1, 9, 3)
        a, b = (r.integers(0, 3, s) * r.integers(0, 2, s) for s in ((n, k), (k, m)))

        def sparse(x):
            return ta.Sparse(np.concatenate(([0], np.cumsum((x != 0).sum(axis=1)))), np.nonzero(x)[1], x[np.nonzero(x)])

        def dense(s, width):
            out = np.zeros((len(s.starts) - 1, width), int)
            for i in range(len(out)):
                out[i, s.columns[s.starts[i]:s.starts[i + 1]]] = s.values[s.starts[i]:s.starts[i + 1]]
            return out

        assert (dense(ta.product(sparse(a), sparse(b)), m) == a @ b).all()
        assert (dense(ta.transposed(sparse(a), k), n) == a.T).all()


def test_links_and_groups():
    got = ta.align(np.array([2, 1, 3]), np.array([1, 2, 3]))
    assert got.overlap.starts.tolist() == [0, 2, 3, 4] and got.overlap.columns.tolist() == [0, 1, 1, 2]
    assert got.overlap.values.tolist() == [1, 1, 1, 3]
    assert ta.group_links(got).columns.tolist() == [0, 1, 0, 1, 2]


def brute(texts, bpe, pieces):
    """All figures by comparing every token of A with every one of B."""
    docs, holders = [], Counter()
    bytes_a, bytes_b = ([v.bytes.values[i:j].tobytes() for i, j in zip(v.bytes.starts, v.bytes.starts[1:])] for v in (bpe, pieces))
    for text in texts:
        full = " " + (text or "")
        a = bpe.tokenizer(False).encode(full, add_special_tokens=False).ids if text else []
        b = pieces.model.encode(text) if text else []
        spans = []
        for ids, bytes_of in ((a, bytes_a), (b, bytes_b)):
            if b"".join(bytes_of[i] for i in ids) != full.encode():
                a = b = []
            ends = np.cumsum([len(bytes_of[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        if not a:
            docs.append(None)
            continue
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        groups, at_a, at_b = [], 0, 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            ga, gb = ([i for s, e, i in span if at <= s and e <= end] for span, at in ((spans[0], at_a), (spans[1], at_b)))
            groups.append((ga, gb))
            at_a = at_b = end
        docs.append((a, b, links, groups))
        holders.update(set(links))
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    out = []
    for d in docs:
        if d is None:
            out.append((0,) * 7 + ("",))
            continue
        a, b, links, groups = d
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
                    sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links),
                    sha256(text.encode()).hexdigest()))
    return out


def test_documents_equal_brute_force(spark, tokenizer_dir):
    paths = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    r = random.Random(8)
    texts = [None, "", " ", "a ▁ b", "trailing ", "the cat sat", "the cat sat", "ab" * 300, "long words again " * 40,
             *("".join(r.choice(ODD) for _ in range(r.randint(1, 14))) for _ in range(400))]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "clash", 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pairs string, n long").repartition(3)
    got = {d["doc_id"]: d for d in ta.aligned_tokens(docs, *paths).collect()}
    want = brute(texts, byte_bpe.load(paths[0]), ta.Pieces(paths[1]))
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        d = got[i if i != 5 else None]
        assert tuple(d[c] for c in (*ta.COUNTS, "n_best", "count_sum", "groups_sha256")) == w, repr(texts[i])


def test_very_long_text_and_empty_table(spark, tokenizer_dir):
    paths = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "some words " * 60_000)], "doc_id long, text string")
    row = ta.aligned_tokens(docs, *paths).first()
    assert row["n_groups"] == 120_001 and row["n_best"] == row["n_links"] == row["count_sum"]
    assert ta.aligned_tokens(docs.limit(0), *paths).count() == 0
