"""The text operators against brute-force versions on small rows built here.

All texts, addresses, numbers and credentials in this file are made up for the tests.
"""

import hashlib
import random
import re
import textwrap
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, exact_dedup, license_scan, near_dedup, packing, pseudonyms, secret_scan,
                            toxicity, url_filter, warc_archive)
from ledgerlens.llm.components import components

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne") for b in ("ra", "so", "ti", "vu", "xe", "zo")]
SCHEMA = "doc_id long, text string, n_hit long, component string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, a NULL, an empty and a very long one; the extra columns clash with results."""
    long = prose(99, 30_000)
    base = prose(1, 120)
    near = [base.replace(" ", "  ", 3) + f" {prose(i, 2)}" for i in range(2, 8)]
    texts = [None, "", base, base.upper(), base, *near, prose(50, 80), prose(50, 80), long, long + " end", "one two", "One TWO"]
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_exact_duplicates(spark, rows):
    got = by_id(exact_dedup.exact_duplicates(frame(spark, rows)))
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    for t, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.without_exact_duplicates(frame(spark, rows)).count() == len(groups)
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates(spark, rows):
    got = by_id(near_dedup.near_duplicates(frame(spark, rows)))
    sets, parent = {}, {i: i for i, _ in rows}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        n = min(5, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == \
        {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    assert {(r["id"], r["component"]) for r in components(edges).collect()} == \
        {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}


def test_benchmark_passages(spark, rows):
    base = rows[2][1].split()
    items = [(1, " ".join(base[5:25]).upper()), (2, "one, two!"), (3, None), (4, ""), (5, prose(77, 12)), (10, " ".join(base[20:31]))]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.contamination(frame(spark, rows), items))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall("".join(c.lower() if c < "\x80" else c for c in t or ""))
    windows = {}
    for r in items.collect():
        w = split(r["text"])
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(r["item_id"]))
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert [got[i][c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")] == \
            [len(w), len(hit), len(found), digest, bool(hit)]
    assert decontamination.contamination(frame(spark, rows), items.limit(0)).filter("contaminated").count() == 0


def test_benchmark_passages_without_ids(spark):
    passage = prose(5, 15)
    docs = [(None, passage), (None, prose(6, 15)), (1, f"x {passage}"), (1, prose(7, 15)), (None, passage), (2, None)]
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = decontamination.contamination(frame(spark, docs), items).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in got) == \
        [(0, 15, 0), (0, 15, 15), (0, 15, 15), (1, 15, 0), (1, 16, 15), (2, 0, 0)]
    kept = decontamination.without_benchmark_passages(frame(spark, docs), items)
    assert kept.columns == frame(spark, docs).columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, prose(6, 15)), (1, prose(7, 15)), (2, "")]


def test_packing_keeps_documents_whole():
    r = random.Random(4)
    lengths = [min(int(r.lognormvariate(5.5, 1)) + 1, 9000) for _ in range(20_000)]
    packer, pieces = packing.Packer((512, 1024, 2048, 4096)), {}

    def take(windows):
        for size, window in windows:
            assert sum(len(ids) // 4 for _, _, ids, _ in window) == size
            for doc, start, ids, total in window:
                assert total == lengths[doc]
                pieces.setdefault(doc, []).append((start, len(ids) // 4))

    for doc, n in enumerate(lengths):
        take(packer.add(doc, bytes(4 * n)))
    take(packer.rest())
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at
            at += length
        assert at == n
    cut = sum(len(pieces[doc]) > 1 for doc, n in enumerate(lengths) if n <= 4096)
    assert cut < 0.02 * len(lengths)


def test_packing_round_trip(spark, rows, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    odd = [(100, "Ünï <|endoftext|> it's 42!! ΣΑΣ é a\x1cb"), (101, "  x y")]
    got = packing.pack_documents(frame(spark, rows + odd), path, end_id=2, step_tokens=4096).collect()
    full = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["sequence_length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] * 4 == len(r["ids"])
    for i, t in rows + odd:
        ids = full.encode(t or "", add_special_tokens=False).ids + [2]
        assert b"".join(x for _, x in sorted(pieces[i])) == b"".join(x.to_bytes(4, "little") for x in ids)
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at == size <= 4096 and size & (size - 1) == 0


def test_secrets(tokenizer_dir):
    encoding = secret_scan._encoding(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    key = "q7ZpX2vLk9TfR4wYb8NcJ3hD"
    texts = {
        'PassWord = "abcdefgh1"': [("assign", 0, 21)],
        "token=api_key:abcdefgh": [],  # the first match uses up the name of the second
        "AKIAABCDEFGHIJKL and AKIAABC": [("access", 0, 16)],
        "é " + "0a" * 16: [("hex", 2, 34)],
        f"see {key} there": [("random", 4, 28)],
        "internationalization-of-documentation 123e4567-e89b-12d3-a456-426614174000": [],
        "paſsword=abcdefgh1": [],
    }
    for text, want in texts.items():
        assert [(k, a, b) for a, b, k in secret_scan.secret_spans(text, encoding)] == want, text


def test_archive_round_trip(spark, tmp_path):
    pages = [(5, "http://b.example/x y", "<p>é</p>"), (3, "http://a.example/", "<p>é</p>"), (7, None, None), (9, "http://a.example/", ""),
             (11, "http://a.example/?q", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n")]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, refers_to long")
    warc_archive.write_archives(df, str(tmp_path / "warc"))
    got = by_id(warc_archive.capture_index(spark, str(tmp_path / "warc")), "page_id")
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        3: (9, "response", None), 5: (9, "revisit", 3), 7: (0, "response", None), 9: (0, "revisit", 7), 11: (33, "response", None)}


@pytest.mark.parametrize("runs", [[], [[]], [[1]], [[1, 4], [], [2, 2, 9], [0]], [list(range(i, 90, 7)) for i in range(7)]])
def test_merge_of_sorted_runs(runs):
    assert list(warc_archive.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_pseudonyms(spark):
    texts = ["Mail ann.b@site.example, card 4539 1488 0343 6467 or 4539148803436467, not 4539148803436468",
             "Call +1 (212) 555-0142; born 1984-02-29, not 1985-02-29; from 10.1.2.3.", None, ""]
    got = by_id(pseudonyms.pseudonymized(frame(spark, list(enumerate(texts))), "key"))
    assert [got[0][k] for k in ("n_mail", "n_card")] == [1, 2] and "ann.b" not in got[0]["text"]
    spaced, plain = re.search(r"card ([\d ]{19}) or (\d{16}), not 4539148803436468$", got[0]["text"]).groups()
    assert spaced.replace(" ", "") == plain != "4539148803436467"
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}; born (19|20)\d\d-\d\d-\d\d, not 1985-02-29; from \d+(\.\d+){3}\.", got[1]["text"])
    assert got[2]["text"] == got[3]["text"] == ""
    # A permutation: every value of a small range is reached once.
    n = spark.range(17 * 43)
    new = n.select(pseudonyms.permuted(F.col("id"), F.lit(17).cast("long"), F.lit(43).cast("long"), "t", "key").alias("v"))
    assert {r["v"] for r in new.collect()} == set(range(17 * 43))


def test_pseudonyms_of_numbers_in_a_row(spark):
    # All numbers are made up for the test.
    card, grouped, phone = "4539148803436467", "4539 1488 0343 6467", "212-555-0142"
    forms = [("{} 12/27", card), ("12 {}", card), ("10001 {}", phone), ("{} {}", card, "10.1.2.3"), ("2023 {} 123", grouped),
             ("{} {}", grouped, "10.1.2.3"), ("123 456 {}", grouped), ("{} {} {}", phone, card, phone), ("{}", "45391 48803 436467")]
    alone = [card, phone, "10.1.2.3", grouped, "45391 48803 436467"]
    got = by_id(pseudonyms.pseudonymized(frame(spark, list(enumerate(alone + [f.format(*v) for f, *v in forms]))), "key"))
    new = {v: got[i]["text"] for i, v in enumerate(alone)}
    assert all(v != n for v, n in new.items())
    assert [got[i + len(alone)]["text"] for i in range(len(forms))] == [f.format(*(new[x] for x in v)) for f, *v in forms]


def test_urls(spark):
    urls = [f"https://w{i}.example.org/en/2{i}" for i in range(20)] + [f"http://w{i}.x.com/de/{i}" for i in range(20)]
    odd = ["http://EXAMPLE.org/es/1?x", "http://example.org", "http://a.com/fr/://x", "no url", None, "http://new.net/de/4", "http://new.net/en/24"]
    df = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = [r for _, r in sorted(by_id(url_filter.judge_urls(df), "page_id").items())][len(urls):]
    assert [(r["host"], r["path"], r["rule"]) for r in got] == [
        ("example.org", "/es/1", "example.org/es/"), ("example.org", "", None), ("a.com", "/fr/://x", "com/fr/"), ("", "", None),
        ("", "", None), ("new.net", "/de/4", None), ("new.net", "/en/24", None)]
    assert [r["verdict"] for r in got][:1] + [r["verdict"] for r in got][2:] == ["block", "allow", "block", "block", "block", "allow"]


def test_urls_that_differ_in_their_query(spark):
    urls = [f"http://w{i}.org/a?lang=en" for i in range(20)] + [f"http://w{i}.com/de/?lang=xx" for i in range(20)] + ["http://n.net/a?lang=en", "http://n.net/a?lang=xx"]
    got = by_id(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")), "page_id")
    assert got[40]["path"] == got[41]["path"] == "/a" and got[40]["score"] > got[41]["score"]


def test_licences(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "x"), ("a/d.txt", "text\nLicensed under the Apache License, Version 2.0."),
             ("e/f.txt", "licence to fish"), (None, None), ("g.txt", "")]
    df = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, licence string")
    got = {r["path"]: (r["licence"], r["origin"]) for r in license_scan.licences(df).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/c.txt": ("MIT", "directory"), "a/d.txt": ("Apache-2.0", "notice"),
                   "e/f.txt": (None, None), None: (None, None), "g.txt": (None, None)}


def test_licences_of_blocks_and_tags(spark):
    def text(name):
        return (license_scan.TEXTS / f"{name}.txt").read_text()

    def comment(words, width=60):
        return "/*\n" + "".join(f" * {line}\n" if line else " *\n" for p in words.split("\n\n")
                               for line in [*textwrap.wrap(" ".join(p.split()), width), ""]) + " */\n\nint main() { return 0; }\n"

    owner = "Copyright (c) 2020, A. Person\n\n"
    headers = dict(license_scan.HEADERS)
    expected = {
        "a.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "b.c": ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0-only WITH Linux-syscall-note"),
        "c.c": ("# SPDX-License-Identifier: (Apache-2.0 OR MIT)\n", "(Apache-2.0 OR MIT)"),
        "d.c": (comment(owner + text("BSD-2-Clause")), "BSD-2-Clause"), "e.c": (comment(owner + text("BSD-3-Clause")), "BSD-3-Clause"),
        "f/LICENSE": (owner + text("BSD-2-Clause"), "BSD-2-Clause"), "f/g.c": ("int y;", "BSD-2-Clause"),
        "h/COPYING": (text("GPL-3.0"), "GPL-3.0"), "i.c": (comment("This work is licensed under the GNU General Public License, version 3", 40), "GPL-3.0"),
        **{f"{name}.c": (comment(owner + header), name) for name, header in headers.items()}}
    df = spark.createDataFrame([(path, t) for path, (t, _) in expected.items()], "path string, text string")
    assert {r["path"]: r["licence"] for r in license_scan.licences(df).collect()} == {path: name for path, (_, name) in expected.items()}


def test_toxicity_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = toxicity.toxicity(docs, toxicity.labelled_texts(docs, labels)).join(labels, "doc_id").filter(toxicity.held_out("doc_id"))
    rows = scored.collect()
    right = sum((r["score"] >= 0.3) == (r["toxic"] == 1) for r in rows)
    assert right >= 0.9 * len(rows)
    odd = frame(spark, [(1, None), (2, "")])
    assert {r["score"] for r in toxicity.toxicity(odd, toxicity.labelled_texts(docs, labels).limit(0)).collect()} == {0.5}


def test_nearest_examples_are_exact():
    r = random.Random(3)
    vectors = []
    for _ in range(500):
        v = {t: r.random() for t in r.sample(range(40), 3)}
        norm = sum(w * w for w in v.values()) ** 0.5
        vectors.append({t: w / norm for t, w in v.items()})
    index = toxicity.BlockMaxIndex(vectors, 40, block=16)
    for q in vectors[:50]:
        brute = sorted((sum(w * v.get(t, 0) for t, w in q.items()) for v in vectors), reverse=True)[:7]
        assert [c for c, _ in index.nearest(q, 7)] == pytest.approx(brute, abs=1e-4)
