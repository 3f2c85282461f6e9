"""Near-duplicate documents by the similarity of their word shingles.

Each document's set of shingles gives MinHash samples. Bands of samples find candidates; the samples
of a second kind, folded into an odd sketch (a bitmap of parities), tell from the number of bits in which
two sketches differ whether a pair can be similar; and pairs that pass are confirmed on the full sets.

Documents with equal sets form one class. In each bucket of a band the members are first compared with
one of them alone, the one that meets most others in its buckets, and the links found are joined to
components. Only where a bucket then still holds several components are members of different ones
compared. That happens inside the join, by sketches and then on the full sets, so it returns links and
never the pairs that it looked at.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import importable, read_table, written
from ledgerlens.llm.components import components

BANDS, ROWS = 32, 5
# Ranges that give a sample each for the sketch, and 64-bit words of a sketch.
BINS, SKETCH_WORDS = 2048, 16
# Odd multipliers that spread 64-bit hashes.
SPREAD = np.random.default_rng(20).integers(1, 2 ** 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SAMPLES = np.random.default_rng(21).integers(1, 2 ** 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * SPREAD[0]
    x = (x ^ (x >> np.uint64(29))) * SPREAD[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words.

    Words are separated by ASCII white space; A-Z count as lower case. Fewer words are one shingle.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):  # the order of the words counts
        total = _mixed(total + hashes[i:len(words) - n + 1 + i])
    return np.unique(total)


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of samples for each non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    joined = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(joined * a, starts) for a in SAMPLES], axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS)).copy()
    for i in range(ROWS):
        keys = _mixed(keys + samples[:, i::ROWS])
    return keys.view(np.int64)


def odd_sketch(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of samples of a set and the bitmap in which each of them flips one bit.

    The smallest hash in each of ``BINS`` equal ranges is a sample (MinHash by one permutation), so a
    small set is sampled nearly whole and its estimates are close to exact.
    """
    ranges = hashes >> np.uint64(64 - BINS.bit_length() + 1)
    samples = hashes[np.concatenate(([True], ranges[1:] != ranges[:-1]))]
    bits = (_mixed(samples) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    return len(samples), np.packbits(np.bincount(bits, minlength=64 * SKETCH_WORDS) & 1).view(np.int64)


def room(n: int, samples: int, similarity: float, deviations: float = 4.5) -> float:
    """A set's share of the bits in which its sketch may differ from that of a set this similar.

    Two sets of n shingles have 2n / (1 + s) together at the similarity s. These fill a known number of
    ranges (fewer, if the set itself has filled fewer), and the samples agree in s of them. Every other
    sample flips a bit, some of them the same bit as another. Sets at least as similar differ in more
    bits only by a chance of that many standard deviations. Similar sets are close in size, so the
    shares of both add up to the bound for the pair.
    """
    union, bits = 2 * n / (1 + similarity), 64 * SKETCH_WORDS
    filled = min(BINS * (1 - math.exp(-union / BINS)), 2 * samples / (1 + similarity))
    spread = math.sqrt(filled * similarity * (1 - similarity) * max(0.0, 1 - filled / union) + 0.25)
    flips = 2 * samples - 2 * (filled * similarity - deviations * spread)
    odd = (1 - math.exp(-2 * flips / bits)) / 2
    met = math.sqrt(max(0.0, bits * odd * (1 - odd) - flips * math.exp(-4 * flips / bits)))
    return 1 + min(flips, bits * odd + deviations * met) / 2


def _may_be_similar(a: str, b: str) -> Column:
    differing = F.lit(0)
    for i in range(SKETCH_WORDS):
        differing = differing + F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
    return differing <= F.col(f"{a}.room") + F.col(f"{b}.room")


def _features(docs: DataFrame, id_col: str, text_col: str, size: int, similarity: float) -> DataFrame:
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
                           T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("room", T.DoubleType()),
                           T.StructField("sketch", T.ArrayType(T.LongType()))])

    def some(ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
        full = [i for i, s in enumerate(sets) if len(s)]
        bands = [None] * len(sets)
        if full:
            for i, keys in zip(full, band_keys(minhash([sets[i] for i in full]))):
                bands[i] = keys
        sketches = [odd_sketch(s) if len(s) else (0, None) for s in sets]
        rooms = [room(len(s), k, similarity) if k else 0.0 for s, (k, _) in zip(sets, sketches)]
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return pd.DataFrame({"id": pd.Series(ids, dtype=object), "n": [len(s) for s in sets], "set_key": keys,
                             "bands": bands, "room": rooms, "sketch": [x for _, x in sketches]})

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, sets, held = [], [], 0
            for doc, text in zip(frame["id"].astype(object), frame["text"]):
                ids.append(None if pd.isna(doc) else doc)
                sets.append(shingles(text, size))
                held += len(sets[-1]) + 1
                if held > 100_000:
                    yield some(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield some(ids, sets)

    importable(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(features, schema)


def _full_sets(docs: DataFrame, id_col: str, text_col: str, size: int, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids``."""
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, size).view(np.int64) for t in texts], dtype=object)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return written(texts.join(ids, "id", "left_semi").select("id", hashes("text").alias("shingles")), "shingles")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (the row is that document). A NULL or empty text has no shingles and is
    linked with nothing. A NULL id is linked with nothing. Rows that repeat an id should repeat its
    text; they share their component. Other columns are ignored; an empty table gives no rows.

    A pair at the threshold of 0.8 goes unseen by all bands in 3 of a million cases; every link that is
    returned is confirmed on the full sets. The bands would miss more at lower similarities, so ``percent``
    may not be below 80.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    features = written(_features(docs, id_col, text_col, shingle, percent / 100), "shingle_features")
    classes = written(features.filter("n > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("class")), "classes")
    members = (features.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])
               .select("id", "bands", "room", "sketch"))
    members = written(members, "class_features")
    in_bands = members.select("id", F.explode("bands").alias("bucket"))
    sizes = in_bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    sized = written(in_bands.join(sizes, "bucket"), "bucket_sizes")
    # The document that shares the most buckets leads those it is in: the others are most often similar to it.
    crowds = sized.groupBy("id").agg(F.sum("size").alias("crowd"))
    led = sized.join(crowds, "id").select("bucket", "id", F.struct(-F.col("crowd"), "id").alias("place"))
    led = written(led, "bucket_places")
    shared = led.join(led.groupBy("bucket").agg(F.min("place")["id"].alias("hub")), "bucket").select("bucket", "id", "hub")
    shared = written(shared, "bucket_members")
    sets = _full_sets(docs, id_col, text_col, shingle, shared.select("id").distinct()).dropDuplicates(["id"])
    sketches = written(members.join(shared.select("id").distinct(), "id", "left_semi")
                       .select("id", "room", "sketch"), "sketches")
    similar = _may_be_similar("x", "y")

    def alike(a: str, b: str) -> Column:
        common = F.size(F.array_intersect(a, b))
        return 100 * common >= percent * (F.size(a) + F.size(b) - common)

    to_hub = shared.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near_hub = written(to_hub.join(sketches.select(F.col("id").alias("a"), F.struct("room", "sketch").alias("x")), "a")
                       .join(sketches.select(F.col("id").alias("b"), F.struct("room", "sketch").alias("y")), "b")
                       .filter(similar).select("a", "b"), "hub_pairs")
    links = (near_hub.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
             .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").filter(alike("sa", "sb")))
    joined = written(components(links.select("a", "b")), "hub_components")

    placed = (shared.select("bucket", "id").join(joined, "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_members = placed.join(split.select("bucket"), "bucket")
    open_members = written(open_members.join(members, "id").join(sets, "id"), "open_buckets")
    x, y = open_members.alias("x"), open_members.alias("y")
    # A pair counts in the first of the buckets that both are in.
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket")
    across = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component"))
                     & F.when(similar & first, alike("x.shingles", "y.shingles")).otherwise(False))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    # The first components stand for the links within them.
    stars = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    found = written(components(stars.unionByName(across)), "components")

    whole = classes.join(found.select(F.col("id").alias("class"), "component"), "class", "left") \
        .select("set_key", F.coalesce("component", "class").alias("component"))
    whole = written(whole, "class_components")
    component = F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), F.col("id"))
    return features.select("id", "n", "set_key").join(whole, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                            percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    dropped = near_duplicates(docs, id_col, text_col, shingle, percent).filter("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of four words at a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4)
