"""Score texts for toxicity by their nearest labelled examples.

Words, and beginnings of words, whose use differs between toxic and other labelled texts form the
vocabulary. Texts are TF-IDF vectors over it, and a text's nearest examples by cosine vote on its
score, weighted by closeness. The examples lie in an inverted index whose postings are cut into
blocks: the largest weight of each term in a block bounds every cosine there, so most blocks need
no look and the nearest examples are still exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import importable, read_table, written

WORD = re.compile(r"[^\W\d_]+")
# Lengths of the beginnings of words that count as terms, which inflected forms share.
BEGINNINGS = range(3, 8)


def terms_of(word: str) -> tuple[str, ...]:
    """A word and, marked by a dash, its beginnings."""
    return word, *(word[:k] + "-" for k in BEGINNINGS if k < len(word))


class Remembered(dict):
    """Results of a function of a word; forgets them all when there are too many."""

    def __init__(self, of, most: int = 300_000):
        super().__init__()
        self.of, self.most = of, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        self[word] = result = self.of(word)
        return result


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse vectors of length 1."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int, block: int = 64):
        # Vectors with the same heaviest term stand together, which makes the bounds of blocks tight.
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get), i)), int)
        self.block = block
        blocks = -(-len(vectors) // block)
        # Each term's weights in a block's vectors, and the largest of them.
        self.postings = np.zeros((blocks, n_terms, block), np.float32)
        for at, i in enumerate(self.order):
            for t, w in vectors[i].items():
                self.postings[at // block, t, at % block] = w
        self.most = self.postings.max(axis=2).T if blocks else np.zeros((n_terms, 0), np.float32)

    def nearest(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest vectors with a cosine above 0, as (cosine, number); the first of equal ones."""
        terms, weights = np.fromiter(query, int), np.fromiter(query.values(), np.float32)
        bounds = weights @ self.most[terms]
        cosines, numbers = np.zeros(0, np.float32), np.zeros(0, int)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(cosines) == k and bounds[b] < cosines[-1] - 1e-5:
                break
            found = np.round(weights @ self.postings[b, terms], 5)
            near = np.flatnonzero(found > (0 if len(cosines) < k else cosines[-1] - 1e-5))
            if len(near):
                cosines = np.concatenate([cosines, found[near]])
                numbers = np.concatenate([numbers, self.order[b * self.block + near]])
                first = np.lexsort((numbers, -cosines))[:k]
                cosines, numbers = cosines[first], numbers[first]
        return list(zip(cosines.tolist(), numbers.tolist()))


def known_terms(vocabulary: dict[str, int]) -> Remembered:
    """The numbers of a word's terms in the vocabulary."""
    return Remembered(lambda word: tuple(vocabulary[t] for t in terms_of(word) if t in vocabulary))


def count_known(text: str, known: Remembered) -> dict[int, int]:
    """How often a text uses each known term."""
    return Counter([t for terms in map(known.__getitem__, WORD.findall(text.lower())) if terms for t in terms])


class Voters:
    """The fitted examples with their vocabulary; scores one text at a time."""

    def __init__(self, vocabulary: dict[str, int], idf: list[float], ids: list, labels: list[int],
                 counts: list[dict[int, int]], base: float, neighbours: int):
        self.vocabulary, self.idf, self.ids, self.labels, self.base = vocabulary, idf, ids, labels, base
        self.neighbours = neighbours
        self.index = BlockMaxIndex([self.vector(c) for c in counts], len(idf))
        self.known = known_terms(vocabulary)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, known=known_terms(state["vocabulary"]))

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def score(self, text: str) -> tuple[float, list[tuple[float, int]]]:
        """The chance of the toxic label, and the nearest examples. ``base``, the chance without any
        known term, has half an example's vote."""
        counts = count_known(text, self.known)
        near = self.index.nearest(self.vector(counts), self.neighbours) if counts else []
        votes = [(c * c, self.labels[i]) for c, i in near]
        return (0.5 * self.base + sum(w * y for w, y in votes)) / (0.5 + sum(w for w, _ in votes)), near


def fit_voters(examples: DataFrame, vocabulary_size: int = 1024, most_examples: int = 4096, neighbours: int = 15,
               least_association: float = 15.0) -> Voters:
    """Fit on ``examples`` (id, text, label 0 or 1).

    Term counts cover all of ``examples``. The ``vocabulary_size`` terms with the strongest association to a
    label (log-likelihood ratio) are kept, and of the examples that use them a sample of at most
    ``most_examples``, chosen by a hash of the id, becomes the index. Both bound what the driver
    program and every worker hold. Without examples every score is one half.
    """
    importable(examples.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Remembered(terms_of)
        for frame in frames:
            seen = (Counter(), Counter())
            for text, label in zip(frame["text"], frame["label"]):
                seen[int(label)].update({t for w in set(WORD.findall(text.lower())) for t in terms[w]})
            found = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": found, "clean": [seen[0][t] for t in found], "toxic": [seen[1][t] for t in found]})

    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    total = clean + toxic
    if not total:
        return Voters({}, [], [], [], [], 0.5, neighbours)
    df = F.col("clean") + F.col("toxic")

    def part(seen: str, size: int):
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) * total / (df * max(size, 1)))).otherwise(0.0)

    counted = (examples.select("text", "label").mapInPandas(count, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .withColumn("association", 2 * (part("clean", clean) + part("toxic", toxic)))
               .filter(F.col("association") >= least_association)
               .orderBy(F.desc("association"), "term").limit(vocabulary_size).collect())
    vocabulary = {r["term"]: i for i, r in enumerate(counted)}
    idf = [math.log(1 + total / (r["clean"] + r["toxic"])) for r in counted]

    @F.pandas_udf(T.MapType(T.IntegerType(), T.IntegerType()))
    def counted_terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = known_terms(vocabulary)
        for texts in batches:
            yield pd.Series([dict(count_known(t, known)) for t in texts], dtype=object)

    counts = written(examples.select("id", "label", counted_terms("text").alias("counts")), "labelled_examples")
    # Examples without any known term show how likely the label is for such texts.
    plain = {r["label"]: r["count"] for r in counts.filter(F.size("counts") == 0).groupBy("label").count().collect()}
    base = (plain.get(1, 0) + toxic / total) / (sum(plain.values()) + 1)
    rows = (counts.filter(F.size("counts") > 0).orderBy(F.xxhash64("id"), "id").limit(most_examples).collect())
    return Voters(vocabulary, idf, [r["id"] for r in rows], [r["label"] for r in rows], [r["counts"] for r in rows], base,
                  neighbours)


def toxicity(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit) -> DataFrame:
    """Score every row: ``id_col``, ``score`` (0 to 1, higher is likelier toxic) and ``evidence``, its nearest
    examples (id, label, cosine).

    ``examples`` has id, text and label; rows without a text or label are left out. A NULL or empty text, or
    one without known terms, gets the share of toxic labels among such examples. Only the text counts, so
    repeated rows get equal scores; other columns are ignored; an empty table gives no rows.
    """
    judge = _judge(docs.sparkSession, examples, **fit)
    return docs.select(id_col, judge(F.coalesce(text_col, F.lit(""))).alias("j")).select(id_col, "j.score", "j.evidence")


def without_toxic(docs: DataFrame, examples: DataFrame, threshold: float, text_col: str = "text", **fit) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns kept."""
    judge = _judge(docs.sparkSession, examples, **fit)
    return docs.filter(judge(F.coalesce(text_col, F.lit("")))["score"] < threshold)


def _judge(spark: SparkSession, examples: DataFrame, **fit):
    """The fitted score of a text column as (score, evidence)."""
    voters = spark.sparkContext.broadcast(fit_voters(examples.filter("text is not null and label in (0, 1)"), **fit))
    near = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.IntegerType()),
                         T.StructField("cosine", T.DoubleType())])
    judged = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(near))])

    @F.pandas_udf(judged)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        v = voters.value
        for texts in batches:
            scores, evidence = [], []
            for text in texts:
                score, found = v.score(text)
                scores.append(score)
                evidence.append([{"id": str(v.ids[i]), "label": v.labels[i], "cosine": c} for c, i in found[:3]])
            yield pd.DataFrame({"score": scores, "evidence": pd.Series(evidence, dtype=object)})

    return judge


def held_out(id_col: str):
    """A quarter of all ids, chosen by their checksum, whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """The examples to learn from: labelled documents that are not held out.

    ``most`` bounds the labels learnt from; of more, a sample by a hash of the id is taken. The bound
    lets the labels go to the documents by broadcast, so that no text is shuffled.
    """
    chosen = (labels.filter(~held_out("doc_id") & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return written(docs.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("id"), "text", "label"), "examples")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity(docs, labelled_texts(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
