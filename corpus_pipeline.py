"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder): the documents that the stage before kept, and the folder
with the tables ``labels`` and ``benchmark``. All but the last return documents with all columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import toxicity
from ledgerlens.llm.common import read_table, written
from ledgerlens.llm.decontamination import without_benchmark_passages
from ledgerlens.llm.exact_dedup import without_exact_duplicates
from ledgerlens.llm.near_dedup import without_near_duplicates
from ledgerlens.llm.packing import pack_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """Documents that score below the threshold."""
    examples = toxicity.labelled_texts(docs, read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, examples, threshold)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in full sequences of several sizes, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
