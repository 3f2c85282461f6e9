"""Exact duplicates of texts, with the most frequent texts settled before the shuffle.

A text copied into a large share of all rows would send that share to one task.
Misra-Gries counters (``DataFrame.stat.freqItems``) name the few digests that can
be that frequent; their exact counts are verified, and the verified ones are joined
to the rows by broadcast. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, written


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: Column | str = "text",
                     support: float = 0.001) -> DataFrame:
    """Group rows of equal text; of each group the largest id stays.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest of the text in UTF-8). A NULL text
    counts as empty. Rows that repeat an id with the same text are the same
    document and are kept or dropped together; a NULL id stays only where its
    group has no other. Other columns are ignored; an empty table gives no rows.

    At most ``1 / support`` digests are broadcast, whatever the size of the table.
    """
    text = F.col(text) if isinstance(text, str) else text
    digests = written(docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest")),
                      "text_digests")
    figures = (F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    candidates = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    frequent = written(digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*figures)
                       .filter("group_size > 1"), "frequent_digests")
    hot = digests.join(F.broadcast(frequent), "digest")
    rest = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    rest = rest.join(rest.groupBy("digest").agg(*figures), "digest")
    return hot.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows are told apart by id and text, so an id that is repeated with another text loses neither, and a row
    that was delivered twice stays once.
    """
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    dropped = exact_duplicates(docs, id_col, text).filter("not kept").select(
        F.col(id_col).alias("dropped_id"), F.col("text_sha256").alias("dropped_digest"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("dropped_id"), digest.alias("dropped_digest"))
    kept = rows.join(dropped, (rows["dropped_id"].eqNullSafe(dropped["dropped_id"]))
                     & (rows["dropped_digest"] == dropped["dropped_digest"]), "left_anti")
    return kept.dropDuplicates(["dropped_id", "dropped_digest"]).select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, over whole texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))
