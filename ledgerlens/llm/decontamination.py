"""Find documents that contain passages of benchmark items.

An item counts as windows of ten consecutive words (all its words, if it has fewer). A
document can contain a window only where it has the window's rarest word, so that one word
is the window's prefix in the join: words are ordered by how often the documents use them,
documents are joined on the rarest one alone, and the few places found are verified word by
word at the positions that the window's offset and length allow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import LOWER, UPPER, read_table, written

# All of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column | str) -> Column:
    """Words in lower case. Splitting between them is many times faster than extracting them."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct windows: ``window`` (words joined by a blank), its words and the items that have it."""
    words = items.select(F.col(item_id).cast("string").alias("item"), _words(text).alias("w")).filter(F.size("w") > 0)
    starts = words.select("item", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
                          .alias("s"))
    return starts.select("item", F.slice("w", F.col("s"), F.lit(size)).alias("words")) \
        .select("item", "words", F.array_join("words", " ").alias("window"))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = 10,
                   block_bytes: int = 64 << 20) -> tuple[DataFrame, DataFrame]:
    """Every place where a document has a window of an item (``doc``, ``text_hash``, ``start``, ``length``, ``window``),
    and which items have each window (``window``, ``item``).

    A document is told by its id, which may be NULL or repeated, and the hash of its text.

    Windows are broadcast in blocks of at most about ``block_bytes``; a larger benchmark takes more
    passes over the documents, not a larger broadcast. Hits are written once, so all passes are done
    when this returns.
    """
    windows = written(_windows(items, item_id, item_text, window), "benchmark_windows")
    total = windows.agg(F.sum(F.length("window") * 2 + 64)).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), _words(text_col).alias("w"))

    def block(df: DataFrame, key: str, i: int) -> DataFrame:
        return df if blocks == 1 else df.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == i)

    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    spoken = texts.select(F.explode("w").alias("word"))
    counts = reduce(DataFrame.unionByName, [
        spoken.join(F.broadcast(block(vocabulary, "word", i)), "word").groupBy("word").count() for i in range(blocks)])
    rarest = (windows.select("window", "words").dropDuplicates(["window"])
              .select("window", F.posexplode("words").alias("before", "word"))
              .join(counts, "word")
              .groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("count", "word", "before")).alias("r")))
    # A window with a word that no document has can't occur.
    anchors = written(rarest.filter(F.size(F.split("window", " ")) == F.col("n"))
                      .select("window", F.col("n").cast("int").alias("length"), F.col("r.word").alias("rarest"), "r.before"),
                      "rarest_words")

    places = texts.select("doc", "text_hash", "w", F.posexplode("w").alias("at", "word"))
    found = []
    for i in range(blocks):
        a = F.broadcast(block(anchors, "window", i))
        start = F.col("at") - F.col("before")
        found.append(places.join(a, (F.col("word") == F.col("rarest"))
                                 & (start >= 0) & (start + F.col("length") <= F.size("w"))
                                 & (F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
                                    == F.col("window")))
                     .select("doc", "text_hash", start.alias("start"), "length", "window"))
    hits = written(reduce(DataFrame.unionByName, found), "benchmark_hits")
    return hits, windows.select("window", "item").distinct()


def _same(a: DataFrame, b: DataFrame, id_col: str = "doc", text_hash: Column | None = None) -> Column:
    """Whether a row of ``a`` is the document of a row of ``b``."""
    return a[id_col].eqNullSafe(b["doc"]) & ((a["text_hash"] if text_hash is None else text_hash) == b["text_hash"])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Judge every document by the words that lie in a passage of an item.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``n_items``, ``items_sha256`` (hex digest of the items' ids, sorted as strings and joined
    by commas) and ``contaminated``. Words are runs of digits, letters and characters beyond ASCII, with
    A-Z in lower case. A NULL or empty text has no words; items without words or id match nothing.
    Every row is judged by its own text, also where ids are NULL or repeated. Empty tables on either side
    give no hits.
    """
    hits, window_items = benchmark_hits(docs, items, id_col, text_col, item_id, item_text, window)
    row = ["doc", "text_hash"]
    covered = (hits.select(*row, "start", "length").distinct()
               .select(*row, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
               .distinct().groupBy(*row).agg(F.count("*").alias("n_hit")))
    named = (hits.select(*row, "window").distinct().join(window_items, "window").select(*row, "item").distinct()
             .groupBy(*row).agg(F.count("item").alias("n_items"),
                                F.array_join(F.sort_array(F.collect_list("item")), ",").alias("ids")))
    sizes = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"),
                        F.size(_words(text_col)).cast(T.LongType()).alias("n_words"))
    found = covered.join(named, _same(covered, named)).select(covered["*"], "n_items", "ids")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sizes.join(found, _same(sizes, found), "left").select(
        sizes["doc"].alias(id_col), "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                               text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that have a passage of an item, all columns kept."""
    hits, _ = benchmark_hits(docs, items, id_col, text_col)
    found = hits.select("doc", "text_hash").distinct()
    return docs.join(found, _same(docs, found, id_col, F.xxhash64(docs[text_col])), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words in benchmark passages, over whole texts."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
