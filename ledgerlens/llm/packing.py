"""Token sequences for training, packed in several context sizes.

Each task tokenizes its documents and routes each one to the smallest context size
that holds it. Documents longer than the largest size fill whole windows of that size,
and their rest is routed like a short document. Every size packs its own windows of
whole documents and fills the gaps behind long ones from the shorter sizes. What is
left at a task's end is cut into windows of powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import importable, read_table

PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
# Python splits words at these controls, the tokenizer's white space does not include them.
CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    White space never enters a token of this vocabulary and every word is merged by
    itself, so a word's ids can be remembered. Plain words run through the vocabulary's
    merges in tiktoken, which is several times faster than the full tokenizer and gives
    the same ids; any other text or word goes through the full tokenizer.
    """

    def __init__(self, path: str, remember: int = 300_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.remember = remember
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        special = {t.content for t in self.full.get_added_tokens_decoder().values()}
        # The vocabulary file writes each byte as a printable character: those of Latin-1
        # stand for themselves, the others follow from U+0100 on in the order of the bytes.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
        # A word's end is marked by byte 0xFF, which UTF-8 never uses.
        ranks = {bytes(byte_of[c] for c in t.removesuffix("</w>")) + b"\xff" * t.endswith("</w>"): i
                 for t, i in vocabulary.items() if t not in special}
        self.core = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe

    def _general(self, text: str) -> bytes:
        return _as_bytes(self.full.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if stem and not stem.isalpha():
            return self._general(word)
        parts = (x for x in (stem, word[len(stem):]) if x)
        return b"".join(_as_bytes(self.core.encode_single_piece(x.encode() + b"\xff")) for x in parts)

    def ids(self, text: str) -> bytes:
        import unicodedata

        if "Σ" in text or not unicodedata.is_normalized("NFC", text) or any(c in text for c in CONTROLS):
            return self._general(text)
        words, known = text.lower().split(), self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > self.remember:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])


def _as_bytes(ids: list[int]) -> bytes:
    import struct

    return struct.pack(f"<{len(ids)}I", *ids)


class Packer:
    """Packs documents into full windows of each context size, cutting few that fit one.

    A piece is (document id, start, ids as bytes, tokens of its document). A size makes a window once ``ahead``
    windows' worth of its documents wait: with that many lengths to choose from, one or two of them nearly always
    fill what is left of a window exactly. Memory doesn't grow with the number of documents.
    """

    def __init__(self, sizes: tuple[int, ...], ahead: int = 64):
        self.sizes, self.ahead = sorted(sizes), ahead
        self.waiting: dict[int, deque] = {}  # pieces by their length
        self.lengths: list[int] = []  # those lengths in order
        self.held = dict.fromkeys(self.sizes, 0)

    def _size_for(self, length: int) -> int:
        return next(s for s in self.sizes if length <= s)

    def _put(self, doc, start: int, ids: bytes, total: int) -> None:
        n = len(ids) // 4
        if n not in self.waiting:
            insort(self.lengths, n)
            self.waiting[n] = deque()
        self.waiting[n].append((doc, start, ids, total))
        self.held[self._size_for(n)] += n

    def _get(self, n: int) -> tuple:
        piece = self.waiting[n].popleft()
        if not self.waiting[n]:
            del self.waiting[n], self.lengths[bisect_left(self.lengths, n)]
        self.held[self._size_for(n)] -= n
        return piece

    def add(self, doc, ids: bytes) -> Iterator[tuple[int, list]]:
        """Take one document; yield (size, pieces) for each window that is now complete."""
        total, start, largest = len(ids) // 4, 0, self.sizes[-1]
        while total - start >= largest:
            yield largest, [(doc, start, ids[4 * start:4 * (start + largest)], total)]
            start += largest
        if start == total:
            return
        self._put(doc, start, ids[4 * start:], total)
        size = self._size_for(total - start)
        if self.held[size] >= self.ahead * size:
            yield self._window(size)

    def _fitting(self, room: int) -> tuple[int, ...]:
        """Lengths to take next: those that fill the room exactly if one or two do, else the longest that fits."""
        if room in self.waiting:
            return room,
        for i in range(bisect_left(self.lengths, room) - 1, -1, -1):
            n = self.lengths[i]
            if 2 * n < room:
                break
            if room - n in self.waiting and (2 * n != room or len(self.waiting[n]) > 1):
                return n, room - n
        at = bisect_left(self.lengths, room)
        return (self.lengths[at - 1],) if at else ()

    def _window(self, size: int) -> tuple[int, list]:
        """Pieces that fill a window; the gap behind long documents goes to those of shorter sizes.

        Where every document left is longer than the gap, the window takes the next size. Only the largest is
        filled by a cut.
        """
        pieces, room = [], size
        while room:
            for n in (fitting := self._fitting(room)):
                pieces.append(self._get(n))
                room -= n
            larger = next((s for s in self.sizes if s > size), None)
            if not fitting and larger and sum(self.held.values()) >= room + larger - size:
                size, room = larger, room + larger - size
            elif not fitting:
                doc, start, ids, total = self._get(self.lengths[0])
                pieces.append((doc, start, ids[:4 * room], total))
                self._put(doc, start + room, ids[4 * room:], total)
                room = 0
        return size, pieces

    def rest(self) -> Iterator[tuple[int, list]]:
        """The windows left at the end: the longest sizes first, then powers of two."""
        while left := sum(self.held.values()):
            size = next((s for s in reversed(self.sizes) if s <= left), 1 << (left.bit_length() - 1))
            yield self._window(size)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   sizes: tuple[int, ...] = (512, 1024, 2048, 4096), step_tokens: int = 65_536) -> DataFrame:
    """Pack every document's tokens, with ``end_id`` after each document, into full windows.

    ``sizes`` are powers of two; ``tokenizer`` is a vocabulary file with word ends that every
    executor can read. Returns one row per piece: ``id_col``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``sequence_length``, ``step_group`` and ``ids`` (the token ids). A step group holds
    windows of one size with ``step_tokens`` tokens in total, the last of each size in a task less.

    A NULL or empty text is the end token alone. Rows that repeat an id are separate documents;
    other columns are ignored; an empty table gives no rows. Ids of sequences and groups come from
    the input partition and a running number, so a task that runs again makes the same rows.
    """
    from pyspark.sql import types as T

    if any(s & (s - 1) for s in sizes):
        raise ValueError("context sizes must be powers of two")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type)] + [T.StructField(n, T.LongType()) for n in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")]
        + [T.StructField("ids", T.BinaryType())])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        words, packer, end = _tokenizer(tokenizer), Packer(sizes), _as_bytes([end_id])
        rows, n, groups, filled = [], 0, {}, {}

        def emit(size: int, pieces: list) -> None:
            nonlocal n
            if filled.get(size, step_tokens) + size > step_tokens:
                groups[size], filled[size] = first + n, 0
            filled[size] += size
            offset = 0
            for doc, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((doc, start, length, zlib.crc32(ids), total, first + n, offset, size, groups[size], ids))
                offset += length
            n += 1

        def out() -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=schema.names)
            rows.clear()
            return frame

        for frame in frames:
            for doc, text in zip(frame["id"].astype(object), frame["text"]):
                for window in packer.add(None if pd.isna(doc) else doc, words.ids(text) + end):
                    emit(*window)
                if len(rows) >= 2000:
                    yield out()
        for window in packer.rest():
            emit(*window)
        yield out()

    importable(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return source.mapInPandas(pack, schema)


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, with the words it remembers."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary, end_id=2).drop("ids")
