"""Byte-level BPE of many words at once, for texts held as Arrow arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The split pattern of byte-level BPE, as published with the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space next to other white space, in the syntax of Arrow's expressions.
_WIDE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_CUT = re.compile(r"(?<=\S)(?= )")
# One space before a visible character.
_WORD = r"^ [^\s\x0b\x1c-\x1f\x{85}\p{Z}]"


class Ragged(NamedTuple):
    """Rows of different lengths: row i is ``values[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: list, kind: type) -> Ragged:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(np.concatenate(([0], np.cumsum(sizes))), np.fromiter(chain.from_iterable(rows), kind, int(sizes.sum())))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """The bytes of a string or binary array without NULLs."""
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        return cls(starts - starts[0], np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]])

    def take(self, rows: np.ndarray) -> Ragged:
        """The given rows, one after another."""
        sizes = np.diff(self.starts)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return Ragged(np.concatenate(([0], ends)), self.values[at])


def joined(first: Ragged, second: Ragged) -> Ragged:
    """The rows of both."""
    return Ragged(np.concatenate((first.starts, second.starts[1:] + len(first.values))), np.concatenate((first.values, second.values)))


def binary(starts: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Rows of token ids as little-endian unsigned 32-bit numbers."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((4 * starts).astype(np.int32)),
                                                                pa.py_buffer(ids.astype(np.uint32))])


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts before each space that follows a visible character; no token crosses such a cut.

    Returns where each text's words start, the words' numbers, and the distinct words that these count.
    """
    texts = texts.fill_null("")
    marked = pc.replace_substring(texts.cast(pa.binary()), b" ", b"\xff ")  # UTF-8 has no byte 255
    wide = pc.match_substring_regex(texts, _WIDE)
    if pc.any(wide).as_py():
        cut = [b"\xff".join(w.encode() for w in _CUT.split(t)) for t in texts.filter(wide).to_pylist()]
        marked = pc.replace_with_mask(marked, wide, pa.array(cut, pa.binary()))
    split = pc.split_pattern(marked, b"\xff")
    coded = split.flatten().dictionary_encode()
    return split.offsets.to_numpy() - split.offsets[0].as_py(), coded.indices.to_numpy(), coded.dictionary.cast(pa.string())


def slices(rows: pa.RecordBatch | pa.Array, lengths: pa.Array, size: int) -> Iterator[pa.RecordBatch | pa.Array]:
    """Consecutive rows whose lengths add up to ``size`` at most, or one longer row."""
    ends, start = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield rows.slice(start, end - start)
        start = end


def pieces_of(batches: Iterable[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` characters at most in the second column, or of one longer text."""
    for batch in batches:
        yield from slices(batch, pc.utf8_length(batch.column(1)), size)


class ByteBpe:
    """The merges of a tokenizer file (byte-level BPE without normalizer or prefix space)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        model, split = config["model"], config["pre_tokenizer"]
        if config["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("the tokenizer is not plain byte-level BPE")
        added = config["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("special tokens may not take white space or depend on their neighbours")
        # The file writes each byte as a printable character: those of Latin-1 stand for
        # themselves, the others follow from U+0100 on in the order of the bytes.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
        special = {t["content"]: t["id"] for t in added}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in model["vocab"].items()} | {i: t.encode() for t, i in special.items()}
        self.path, self.special = path, special
        self.bytes = Ragged.of([tokens.get(i, b"") for i in range(max(tokens) + 1)], np.uint8)

    @cached_property
    def merges(self):
        import tiktoken

        text, starts, special = self.bytes.values.tobytes(), self.bytes.starts.tolist(), set(self.special.values())
        ranks = {text[a:b]: i for i, (a, b) in enumerate(zip(starts, starts[1:])) if a < b and i not in special}
        return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @lru_cache(maxsize=2)
    def tokenizer(self, special: bool):
        """The full tokenizer, with or without special tokens in texts."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def ids(self, distinct: pa.Array, special: bool = True) -> Ragged:
        """Token ids of each of the :func:`words`; without ``special``, special tokens' strings are plain text.

        Words with one space before them are merged as one text. All others go through the full tokenizer:
        those at the start of a text, with more white space or with a special token.
        """
        together = pc.match_substring_regex(distinct, _WORD)
        for token in self.special if special else ():
            together = pc.and_not(together, pc.match_substring(distinct, token))
        text = Ragged.of_bytes(distinct.filter(together))
        merged = self.merges.encode_to_numpy(text.values.tobytes().decode(), disallowed_special=()).astype(np.uint32)
        starts = np.searchsorted(np.cumsum(np.diff(self.bytes.starts)[merged]), text.starts, "right")
        starts[0] = 0
        full = self.tokenizer(special)
        rest = Ragged.of([full.encode(w, add_special_tokens=False).ids
                          for w in distinct.filter(pc.invert(together)).to_pylist()], np.uint32)
        together = together.to_numpy(zero_copy_only=False)
        order = np.where(together, np.cumsum(together) - 1, len(text.starts) - 1 + np.cumsum(~together) - 1)
        return joined(Ragged(starts, merged), rest).take(order)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return self.bytes.take(ids).values.tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """One vocabulary per worker process."""
    return ByteBpe(path)
