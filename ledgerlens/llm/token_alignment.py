"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

A tokenization of a text is an incidence matrix of tokens and bytes. With the matrices A and B of two
tokenizers, A·Bᵀ links each pair of tokens that share a byte. Where tokens of both end at the same byte, the
text falls into groups; the matrices of tokens and groups link tokens of the same group in the same way.

No token of either tokenizer crosses the start of a new word, so the products are taken once for each distinct
word of a batch, all in one matrix. How many documents of the corpus hold a pair of ids linked is counted in
two steps, within batches and over them, and only the pairs of each batch are joined with the counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm import byte_bpe
from ledgerlens.llm.byte_bpe import Ragged
from ledgerlens.llm.common import importable, read_table, written

SPACE = "▁"  # stands for a space in the pieces of the second tokenizer


class Sparse(NamedTuple):
    """A matrix in compressed rows: row i has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def incidence(sizes: np.ndarray) -> Sparse:
    """Rows that cover columns one after another, ``sizes[i]`` of them in row i."""
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return Sparse(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))


def transposed(m: Sparse, width: int) -> Sparse:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    order = np.argsort(m.columns, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(m.columns, minlength=width))))
    return Sparse(starts, rows[order], m.values[order])


def product(a: Sparse, b: Sparse) -> Sparse:
    """a·b by rows: row i adds up the rows of b that row i of a names, each times its value."""
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    entry = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(ends[-1] if len(ends) else 0) - (ends - sizes)[entry] + b.starts[a.columns][entry]
    rows = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))[entry]
    columns, values = b.columns[at], a.values[entry] * b.values[at]
    order = np.lexsort((columns, rows)) if np.any((np.diff(columns) < 0) & (np.diff(rows) == 0)) else slice(None)
    rows, columns, values = rows[order], columns[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(rows) != 0) | (np.diff(columns) != 0)))[:len(rows)])
    values = np.add.reduceat(values, first) if len(first) else values
    return Sparse(np.searchsorted(rows[first], np.arange(len(a.starts))), columns[first], values)


def _coarser(sizes: np.ndarray, ends: np.ndarray) -> Sparse:
    """Incidence of tokens and the groups that end at the bytes ``ends``."""
    groups = np.searchsorted(ends, np.cumsum(sizes))
    return Sparse(np.arange(len(sizes) + 1), groups, np.ones(len(sizes), np.int64))


class Alignment(NamedTuple):
    """Of a list of words joined to one text: the tokens of both tokenizers, their links and groups."""

    overlap: Sparse  # A tokens x B tokens: shared bytes
    group_a: Sparse  # A tokens x groups
    group_b: Sparse  # B tokens x groups


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given as the tokens' sizes (none of them 0)."""
    a, b = incidence(sizes_a), incidence(sizes_b)
    ends = np.intersect1d(a.starts[1:], b.starts[1:], assume_unique=True)
    return Alignment(product(a, transposed(b, int(b.starts[-1]))), _coarser(sizes_a, ends), _coarser(sizes_b, ends))


def group_links(alignment: Alignment) -> Sparse:
    """A tokens x B tokens of the same group. In a long group these are very many; :func:`align` doesn't list them."""
    groups = int(alignment.group_a.columns[-1]) + 1 if len(alignment.group_a.columns) else 0
    return product(alignment.group_a, transposed(alignment.group_b, groups))


class Pieces:
    """The second tokenizer: pieces of a model file, bytes where it has no piece."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.space = self.model.piece_to_id(SPACE)
        kinds = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.vocab_size())]
        self.bytes = Ragged.of([bytes([int(p[3:5], 16)]) if single else p.replace(SPACE, " ").encode() for p, single in kinds],
                               np.uint8)

    def ids(self, words: pa.Array) -> Ragged:
        """Ids of words that begin with a space, which the model puts before any text itself."""
        bare = pc.utf8_slice_codeunits(words, 1).to_pylist()
        return Ragged.of([ids if word else [self.space] for word, ids in zip(bare, self.model.encode(bare, num_threads=1))], np.int64)


@lru_cache(maxsize=4)
def load(path: str) -> Pieces:
    """One model per worker process."""
    return Pieces(path)


@lru_cache(maxsize=1)
def _written_ids(size: int) -> Ragged:
    """Each id as text with a comma, a bar or a semicolon after it."""
    return Ragged.of([f"{i}{mark}".encode() for i in range(size) for mark in ",|;"], np.uint8)


def _kept(words: pa.Array, ids: Ragged, table: Ragged) -> np.ndarray:
    """For each word, whether the tokens' bytes are those of the word."""
    ends = np.concatenate(([0], np.cumsum(np.diff(table.starts)[ids.values])))[ids.starts]
    text = Ragged.of_bytes(words)
    same = np.diff(ends) == np.diff(text.starts)
    rows = np.flatnonzero(same)
    text = text.take(rows)
    other = np.flatnonzero(text.values != table.take(ids.take(rows).values).values)
    same[rows[np.searchsorted(text.starts, other, "right") - 1]] = False
    return same


class Words(NamedTuple):
    """What the distinct words of a batch give to the documents that hold them."""

    same: np.ndarray  # whether both tokenizers keep the word's bytes
    counts: np.ndarray  # words x COUNTS
    pairs: Ragged  # of each word's links: A id << 32 | B id
    groups: list[bytes]  # ids of each group, with a semicolon after it


def aligned_words(words: pa.Array, a: byte_bpe.ByteBpe, b: Pieces) -> Words:
    ids_a, ids_b, n = a.ids(words, special=False), b.ids(words), len(words)
    same = _kept(words, ids_a, a.bytes) & _kept(words, ids_b, b.bytes)
    word_a, word_b = (np.repeat(np.arange(n), np.diff(ids.starts)) for ids in (ids_a, ids_b))
    flat_a, flat_b = ids_a.values[same[word_a]].astype(np.int64), ids_b.values[same[word_b]]
    word_a, word_b = word_a[same[word_a]], word_b[same[word_b]]
    overlap, group_a, group_b = align(np.diff(a.bytes.starts)[flat_a], np.diff(b.bytes.starts)[flat_b])
    token = np.repeat(np.arange(len(flat_a)), np.diff(overlap.starts))

    n_groups = int(group_a.columns[-1]) + 1 if len(flat_a) else 0
    size_a, size_b = (np.bincount(g.columns, minlength=n_groups) for g in (group_a, group_b))
    before_a, before_b = (np.concatenate(([0], np.cumsum(size))) for size in (size_a, size_b))
    group_word = word_a[before_a[:-1]]
    links = np.bincount(word_a[token], minlength=n)
    counts = np.stack([np.bincount(word_a, minlength=n), np.bincount(word_b, minlength=n), np.bincount(group_word, minlength=n),
                       links, np.bincount(group_word, size_a * size_b, n).astype(np.int64)], axis=1)

    # Within a group, the tokens of A come before those of B.
    marked = np.empty(len(flat_a) + len(flat_b), np.int64)
    marked[np.arange(len(flat_a)) + before_b[group_a.columns]] = 3 * flat_a
    marked[np.arange(len(flat_b)) + before_a[group_b.columns + 1]] = 3 * flat_b
    marked[before_a[1:] + before_b[:-1] - 1] += 1
    marked[before_a[1:] + before_b[1:] - 1] += 2
    text = _written_ids(max(len(a.bytes.starts), len(b.bytes.starts))).take(marked)
    ends = text.starts[np.concatenate(([0], np.cumsum(counts[:, 0] + counts[:, 1])))].tolist()
    raw = text.values.tobytes()
    return Words(same, counts, Ragged(np.concatenate(([0], np.cumsum(links))), flat_a[token] << 32 | flat_b[overlap.columns]),
                 [raw[i:j] for i, j in zip(ends, ends[1:])])


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


def _aligned(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, pieces: str) -> DataFrame:
    """Each document with its figures and linked pairs (places in its batch's pairs, and how often).

    The first document of a batch also carries the batch's distinct pairs, ascending, and in how many of its
    documents each occurs.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("batch", T.LongType()),
                           *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("groups_sha256", T.StringType()),
                           T.StructField("places", T.BinaryType()), T.StructField("times", T.BinaryType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("holders", T.ArrayType(T.LongType()))])

    def some(ids: pa.Array, texts: pa.Array, batch: int) -> pa.RecordBatch:
        starts, numbers, distinct = byte_bpe.words(pc.binary_join_element_wise("", texts.fill_null(""), " "))
        spaced = pc.starts_with(distinct, " ")  # the others are the empty starts of the texts
        words = aligned_words(distinct.filter(spaced), byte_bpe.load(tokenizer), load(pieces))
        spaced = spaced.to_numpy(zero_copy_only=False)
        place = np.cumsum(spaced) - 1
        figures, digests, held, times = np.zeros((len(texts), len(COUNTS)), np.int64), [], [], []
        full = (pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False) > 0).tolist()
        for i, (start, end) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
            at = numbers[start:end]
            at = place[at[spaced[at]]]
            if not full[i] or not words.same[at].all():
                digests.append("")
                held.append(np.empty(0, np.int64))
                times.append(held[-1])
                continue
            figures[i] = words.counts[at].sum(axis=0)
            digests.append(sha256(b"".join([words.groups[k] for k in at.tolist()])[:-1]).hexdigest())
            pairs, uses = np.unique(words.pairs.take(at).values, return_counts=True)
            held.append(pairs)
            times.append(uses)
        pairs, at, holders = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        ends = np.cumsum([0, *map(len, held)])
        first = [None] * (len(texts) - 1)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([batch] * len(texts), pa.int64()), *(pa.array(c) for c in figures.T), pa.array(digests, pa.string()),
             byte_bpe.binary(ends, at), byte_bpe.binary(ends, np.concatenate(times)),
             pa.array([pairs, *first], pa.list_(pa.int64())), pa.array([holders, *first], pa.list_(pa.int64()))], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for number, batch in enumerate(byte_bpe.pieces_of(batches), number):
            yield some(batch.column(0), batch.column(1), number)

    importable(docs.sparkSession)
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` of linked ids, ``n`` documents that hold it, and whether that is the highest for its first id."""
    pairs = aligned.filter("pairs is not null").select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    return (pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("n"))
            .withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))))


def aligned_tokens(docs: DataFrame, tokenizer: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a piece model (B) over each document.

    Both take the text with a space before it. Returns one row per input row: ``id_col``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` (pairs of tokens that share a byte), ``n_group_links`` (pairs in the same group),
    ``n_best`` (links whose pair of ids is found in as many documents as any with the same A id),
    ``count_sum`` (documents that hold the pair, added up over links) and ``groups_sha256`` (digest of the ids of
    all groups). A text that is NULL or empty, or whose bytes a tokenizer doesn't keep, has no tokens: zeros
    and an empty digest. Rows that repeat an id and rows without one are documents of their own; other
    columns are ignored; an empty table gives no rows.
    """
    aligned = written(_aligned(docs, id_col, text_col, tokenizer, pieces), "token_alignments")
    found = (aligned.filter("pairs is not null").select(F.col("batch").alias("batch_of_pair"), F.explode("pairs").alias("pair"))
             .join(written(link_counts(aligned), "link_counts"), "pair"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def scored(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pair")
        n, best = pairs["n"].to_numpy(np.int64), pairs["best"].to_numpy(np.int64)
        rows = [(int(best[p] @ t), int(n[p] @ t)) for p, t in
                ((np.frombuffer(p, np.uint32), np.frombuffer(t, np.uint32).astype(np.int64))
                 for p, t in zip(docs["places"], docs["times"]))]
        return docs[["id", *COUNTS, "groups_sha256"]].assign(n_best=[r[0] for r in rows], count_sum=[r[1] for r in rows])

    return (aligned.drop("pairs", "holders").groupBy("batch").cogroup(found.groupBy("batch_of_pair"))
            .applyInPandas(scored, f"id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
                                   "n_best long, count_sum long")
            .withColumnRenamed("id", id_col))


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment of a byte-level vocabulary with a piece model."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                          os.path.join(tokenizers, "piece_bpe_32k.model"))
