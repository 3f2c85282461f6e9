"""Token ids by the lexicon against the tokenizer itself. All texts are made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import bpe_lexicon, byte_bpe

ODD = [" ", "  ", "\n", "\t", "a", "é", "日本", "1", "23", ".", "<|endoftext|>", "　", "\xa0", "the", "ing", "'s", "'S",
       "😀", "\x00", "\x85", "​", "ﬁ", "é", "\r\n", "࢏", "\U00010940", "\x1c", "_", "x" * 90]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def odd_texts(n):
    r = random.Random(5)
    return ["".join(r.choice(ODD) for _ in range(r.randint(1, 12))) for _ in range(n)]


def test_words_join_to_the_text_and_merge_like_the_tokenizer(vocabulary):
    bpe, texts = byte_bpe.load(vocabulary), [*odd_texts(20_000), None, ""]
    starts, numbers, distinct = byte_bpe.words(pa.array(texts, pa.string()))
    table, listed = bpe.ids(distinct), distinct.to_pylist()
    assert len(set(listed)) == len(listed)
    for i, text in enumerate(texts):
        held = numbers[starts[i]:starts[i + 1]]
        assert "".join(listed[k] for k in held) == (text or "")
        want = bpe.tokenizer(True).encode(text or "", add_special_tokens=False).ids
        assert table.take(held).values.tolist() == want, repr(text)
        assert bpe.decode(np.array(want, int)) == bpe.tokenizer(True).decode(want, skip_special_tokens=False)
    cut = [k for k, w in enumerate(listed) if "<|endoftext|>" not in w]
    assert bpe.ids(distinct, special=False).take(np.array(cut)).values.tolist() == table.take(np.array(cut)).values.tolist()


def test_lexicon_finds_exactly_its_words(tmp_path):
    r = random.Random(3)
    entries = sorted({bytes(r.choices(b"abcd", k=r.randint(1, 7))) + r.choice([b"", b"ing", b"tion"]) for _ in range(3000)})
    held, others = entries[::2], entries[1::2]
    (tmp_path / "lexicon").write_bytes(bpe_lexicon.compile_lexicon((w, [i, i + 1][:1 + i % 2]) for i, w in enumerate(held)) + b"\n")
    lexicon = bpe_lexicon.Lexicon(str(tmp_path / "lexicon"))
    assert lexicon.numbers(pa.array(held)).tolist() == list(range(len(held)))
    assert set(lexicon.numbers(pa.array([*others, b"", b"a" * 100])).tolist()) == {-1}
    for i in (0, 1, len(held) - 1):
        assert lexicon.tokens.take(np.array([i])).values.tolist() == [i, i + 1][:1 + i % 2]
    # Shared endings: far fewer states than a tree of the words would have.
    assert len(lexicon.ends) < len({w[:k] for w in held for k in range(len(w) + 1)}) / 2


def test_documents_are_encoded_and_decoded(spark, vocabulary):
    texts = [None, "", "the cat sat on the mat", "the cat sat on the mat", "word " * 40_000 + "end", *odd_texts(300)]
    rows = [(i if i != 3 else None, t, "clash", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n long").repartition(3)
    for share in (1e-5, 0.01, 2.0):  # all words, some, none in the lexicon
        got = bpe_lexicon.encode(docs, vocabulary, share=share).withColumn("back", bpe_lexicon.decoded("token_ids", vocabulary))
        bpe = byte_bpe.load(vocabulary)
        seen = {r["doc_id"]: (np.frombuffer(r["token_ids"], np.uint32).tolist(), r["back"]) for r in got.collect()}
        assert len(seen) == len(texts)
        for i, text, *_ in rows:
            ids = bpe.tokenizer(True).encode(text or "", add_special_tokens=False).ids
            assert seen[i] == (ids, bpe.tokenizer(True).decode(ids, skip_special_tokens=False))


def test_memory_of_a_large_batch_is_bounded(vocabulary, tmp_path):
    r = random.Random(7)
    texts = [" ".join(f"w{r.randrange(50_000)}" for _ in range(150)) for _ in range(10_000)]
    (tmp_path / "lexicon").write_bytes(bpe_lexicon.compile_lexicon([(b" w1", [1])]) + b"\n")
    lexicon, bpe = bpe_lexicon.Lexicon(str(tmp_path / "lexicon")), byte_bpe.load(vocabulary)
    bpe.ids(pa.array(["load", " all"]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])

    def peak(pieces):
        """MB that Python and numpy hold at most while the pieces are made, none of which is kept."""
        tracemalloc.start()
        for _ in pieces:
            pass
        most = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        return most

    assert peak(bpe_lexicon.encoded_pieces(iter([batch]), lexicon, bpe)) < 30
    ids = pa.array([np.array(bpe.tokenizer(True).encode(t).ids, np.uint32).tobytes() for t in texts], pa.binary())
    assert peak(bpe_lexicon.decoded_pieces(iter([ids]), bpe)) < 6
    assert pa.chunked_array(bpe_lexicon.decoded_pieces(iter([ids]), bpe)).to_pylist() == texts


def test_frequent_words_are_bounded_by_their_share(spark):
    docs = spark.createDataFrame([("a b " * 50 + "rare",), (None,), ("",)], "text string")
    got = {r["word"]: r["n"] for r in bpe_lexicon.frequent_words(docs, share=0.1).collect()}
    assert got == {" a": 49, " b": 50}


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_lexicon.encode(docs, vocabulary).select(F.sum("doc_id")).first()[0] is None
