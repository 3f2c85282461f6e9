"""Copies in unusual tables: repeated ids, and one large group of near copies. All texts are made up for the tests."""

import random

import pytest

from ledgerlens.llm import exact_dedup, near_dedup

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne") for b in ("ra", "so", "ti", "vu", "xe", "zo")]


def test_exact_copies_with_repeated_ids(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, "b", 3), (None, "c", 4), (None, "c", 4), (None, "d", 5), (3, None, 6), (4, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id int")
    got = exact_dedup.without_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=repr) == sorted([rows[0], rows[3], rows[4], rows[6], rows[8]], key=repr)


def test_near_copies_make_links_in_proportion(spark, monkeypatch):
    """Of a text and its edited copies, most copies are similar to the text and not to each other."""
    made = {}

    def counted(df, kind):
        out = plain(df, kind)
        made[kind] = made.get(kind, 0) + out.count()
        return out

    plain = near_dedup.written
    monkeypatch.setattr(near_dedup, "written", counted)
    r, totals = random.Random(4), []
    for copies in (60, 240):
        base = [r.choice(WORDS) + r.choice(WORDS) for _ in range(150)]
        texts = [" ".join(base)]
        for i in range(copies):
            words = list(base)
            for at in r.sample(range(0, 150, 8), 3):
                words[at] = f"{i}x{at}"
            texts.append(" ".join(words))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        made.clear()
        assert near_dedup.near_duplicates(docs).filter("kept").count() == 1
        totals.append(made["hub_pairs"] + made["components"])
    assert totals[1] < 8 * totals[0]


def test_low_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        near_dedup.near_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), percent=50)
