"""Find credentials in texts: by their form, and by how badly a token vocabulary fits them.

Three forms are found by pattern: a value assigned to a name like ``password``, access key
ids, and long hexadecimal strings. Other random strings show in the number of characters per
token: a vocabulary learnt from text covers words in few tokens and random characters in many.
Digests and identifiers of known forms are excluded from that test.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import importable, read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Strings without blanks, long enough for the ratio to mean something.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Known digests (MD5 to SHA-512 in hexadecimal), UUIDs, and identifiers made of words and numbers.
KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                   r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
                   r"|[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[+/_=-]+)*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[+/_=-]*)")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict = {}


def _encoding(path: str):
    """The byte-pair vocabulary of a rank file, loaded once per worker process."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _encodings[path] = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def secret_spans(text: str, encoding, chars_per_token: float = 2.0) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, in code points, by start and then kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    based, passed, reach = sorted(spans), 0, 0
    for m in STRING.finditer(text):
        while passed < len(based) and based[passed][0] < m.end():  # both lists ascend, so each is walked once
            reach = max(reach, based[passed][1])
            passed += 1
        s = m[0]
        if reach > m.start() or KNOWN.fullmatch(s):
            continue
        if len(s) / len(encoding.encode_ordinary(s)) < chars_per_token:
            spans.append((m.start(), m.end(), "random"))
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 chars_per_token: float = 2.0) -> DataFrame:
    """Scan whole texts for secrets; ``ranks`` is a tiktoken rank file that every executor can read.

    Returns one row per input row: ``id_col`` and ``spans``, an array of (start, end, kind) in code
    points, end exclusive. A string is random below ``chars_per_token``. A NULL text counts as empty;
    repeated rows are scanned each; other columns are ignored; an empty table gives no rows.
    """
    importable(docs.sparkSession)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                         T.StructField("kind", T.StringType())])

    @F.pandas_udf(T.ArrayType(span))
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t, encoding, chars_per_token)]
                             for t in texts], dtype=object)

    return docs.select(id_col, scan(F.coalesce(text_col, F.lit(""))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's secrets: counts by form, and the spans written as ``kind:start:end``."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(read_table(spark, folder, "documents"), ranks)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count("random"))
