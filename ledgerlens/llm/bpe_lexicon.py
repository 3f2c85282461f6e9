"""Token ids of whole corpora by a lexicon of their frequent words.

Most words of a corpus are repeats. The words that make up a given share of it are counted over all
documents and compiled, with the token ids of each, into a minimal acyclic automaton: words share their
prefixes and suffixes, and the numbers on a word's transitions add up to its place in the table of ids.
The automaton is one file, which every worker maps into memory. Each piece of a batch looks up its distinct words
in it together; a word that is not in the lexicon goes through the vocabulary's merges, so the ids are always
those of the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm import byte_bpe
from ledgerlens.llm.common import importable, read_table, written
from ledgerlens.session import fresh_dir

# Longer words, in bytes, are always merged; with the share this bounds the lexicon.
LONGEST = 64
# Characters encoded, and ids decoded, at once: a worker's memory beside the rows that Spark hands it.
PIECE = 500_000


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The automaton of distinct non-empty words with their ids, given in ascending order of the words.

    A state is known by whether a word ends there and by its transitions, so equal endings of different
    words become the same states as soon as no later word can change them.
    """
    states: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # of the last word: whether a word ends here, transitions
    last, starts, ids = b"", [0], []

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = states.setdefault((ends, tuple(edges)), len(states))
            path[-1][1].append((last[len(path) - 1], state))

    for word, tokens in entries:
        close(len(os.path.commonprefix([last, word])))
        path.extend([False, []] for _ in range(len(word) - len(path) + 1))
        path[-1][0] = True
        last = word
        ids += tokens
        starts.append(len(ids))
    close(0)
    states[(path[0][0], tuple(path[0][1]), "first")] = len(states)

    edges, targets, skips, below = [], [], [], []
    for state, (ends, out, *_) in enumerate(states):  # targets come before the states that lead to them
        before = int(ends)
        for byte, target in out:
            edges.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += below[target]
        below.append(before)
    ends = np.array([s[0] for s in states], np.int32)
    parts = [np.array(edges, np.int64), *(np.array(x, np.int32) for x in (targets, skips, ends, starts, ids))]
    return np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        sizes, at, parts = data[:48].view(np.int64), 48, []
        for n, kind in zip(sizes.tolist(), (np.int64, *[np.int32] * 5)):
            width = np.dtype(kind).itemsize
            parts.append(data[at:at + n * width].view(kind))
            at += n * width
        self.edges, self.targets, self.skips, self.ends, *tokens = parts
        self.tokens = byte_bpe.Ragged(*tokens)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the lexicon's words, -1 for words that it lacks."""
        starts, text = byte_bpe.Ragged.of_bytes(words)
        first, lengths = starts[:-1], np.diff(starts)
        found = np.full(len(words), -1, np.int64)
        at = np.flatnonzero(lengths <= LONGEST) if len(self.edges) else np.empty(0, np.int64)
        state, number, depth = np.full(len(at), len(self.ends) - 1), np.zeros(len(at), np.int64), 0
        while len(at):
            done = lengths[at] == depth
            found[at[done]] = np.where(self.ends[state[done]] == 1, number[done], -1)
            at, state, number = at[~done], state[~done], number[~done]
            key = state << 8 | text[first[at] + depth]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = self.edges[edge] == key
            at, edge = at[on], edge[on]
            state, number = self.targets[edge].astype(np.int64), number[on] + self.skips[edge]
            depth += 1
        return found


def frequent_words(docs: DataFrame, text_col: str = "text", share: float = 1e-5) -> DataFrame:
    """``word`` and its number ``n`` of uses, for words that are at least this share of all words.

    Counts cover all texts. There are at most ``1 / share`` such words, each of up to 64 bytes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.pieces_of(batches):
            _, numbers, distinct = byte_bpe.words(batch.column(1))
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(numbers, minlength=len(distinct)))], names=["word", "n"])

    importable(docs.sparkSession)
    counts = docs.filter(F.length(text_col) > 0).select(F.lit(0), text_col).mapInArrow(count, "word string, n long")
    counts = written(counts.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    return counts.filter((F.col("n") >= share * counts.agg(F.sum("n")).scalar()) & F.octet_length("word").between(1, LONGEST))


def publish_lexicon(words: DataFrame, tokenizer: str) -> str:
    """Compile the lexicon of ``words``, write it to the shared folder, and return its name on every worker."""
    spark, bpe = words.sparkSession, byte_bpe.load(tokenizer)
    entries = sorted(r["word"] for r in words.select("word").toLocalIterator())  # code points sort like UTF-8
    ids = bpe.ids(pa.array(entries, pa.string()))
    lexicon = compile_lexicon((word.encode(), ids.values[a:b].tolist()) for word, a, b in zip(entries, ids.starts, ids.starts[1:]))
    folder = fresh_dir(spark, "lexicon")
    # A string column keeps the bytes as they are; the line end after them is never read.
    spark.createDataFrame([(bytearray(lexicon),)], "lexicon binary").coalesce(1) \
        .select(F.col("lexicon").cast("string")).write.text(folder)
    path = spark.read.format("binaryFile").load(folder).select("path").first()["path"]
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encoded_pieces(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, bpe: byte_bpe.ByteBpe) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Batches of ids and texts as pairs of ids and token ids, a piece of each batch at a time."""
    for batch in byte_bpe.pieces_of(batches, PIECE):
        starts, numbers, distinct = byte_bpe.words(batch.column(1))
        place = lexicon.numbers(distinct)
        new = place < 0
        place[new] = len(lexicon.tokens.starts) - 1 + np.arange(new.sum())
        merged = bpe.ids(distinct.filter(pa.array(new)))
        tokens = byte_bpe.joined(lexicon.tokens, merged).take(place[numbers])
        yield batch.column(0), byte_bpe.binary(tokens.starts[starts], tokens.values)


def decoded_pieces(batches: Iterator[pa.Array], bpe: byte_bpe.ByteBpe) -> Iterator[pa.Array]:
    """The texts of batches of token ids, a piece of each batch at a time."""
    for batch in batches:
        for piece in byte_bpe.slices(batch, pc.binary_length(batch), 4 * PIECE):
            yield pa.array([bpe.decode(np.frombuffer(b.as_buffer(), np.uint32)) for b in piece], pa.string())


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           share: float = 1e-5) -> DataFrame:
    """``id_col`` and ``token_ids`` (little-endian unsigned 32-bit numbers) of each document.

    ``tokenizer`` is the file of a byte-level BPE vocabulary that every worker can read. A NULL or empty
    text has no tokens. Every input row gives a row, repeated and NULL ids too; other columns are ignored;
    an empty table gives no rows. Texts may be of any length; a piece's distinct words are held at once.
    """
    name = publish_lexicon(frequent_words(docs, text_col, share), tokenizer)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("token_ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens in encoded_pieces(batches, Lexicon(SparkFiles.get(name)), byte_bpe.load(tokenizer)):
            yield pa.RecordBatch.from_arrays([ids, tokens], names=schema.names)

    importable(docs.sparkSession)
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decoded(ids: Column | str, tokenizer: str) -> Column:
    """The text of a column of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decoded_pieces(batches, byte_bpe.load(tokenizer))

    return decode(ids)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, as their number and digests of the ids and of the text decoded from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode(read_table(spark, folder, "documents"), vocabulary)
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(decoded("token_ids", vocabulary), 256).alias("decoded_sha256"))
