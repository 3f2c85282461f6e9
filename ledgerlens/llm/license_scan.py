"""Find the licence of every file: by its own notice, or by the nearest directory that has one.

An SPDX tag is taken as it stands. Otherwise header blocks and whole licence files are compared with
full licence texts and standard headers, and single or wrapped lines with one-sentence notices, by the
cosine of their TF-IDF vectors, with word weights from all such passages of the corpus. A file without
a notice inherits from the licence file of its nearest ancestor directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import written

# SPDX identifiers with usual forms of their notices.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}
General Public License as published by the Free Software Foundation; either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public
License for more details. You should have received a copy of the GNU {0} General Public License along with this program.
If not, see <https://www.gnu.org/licenses/>."""
HEADERS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
    language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0", GNU_HEADER.format("", "2")),
    ("GPL-3.0", GNU_HEADER.format("", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero", "3")),
)
TEXTS = Path(__file__).with_name("licence_texts")
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|permission is hereby granted|redistribution and use|spdx|free and unencumbered"
LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)[^/]*$"
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
# Lines without a letter or digit, also inside a comment, end a paragraph.
PARAGRAPH_END = r"(?:(?>\R)[^\p{L}\p{N}\r\n]*+)+(?>\R)"
# Longer lines are not taken as parts of a wrapped sentence.
WRAPPED = 200


def _terms(text):
    """Words and numbers in lower case, and each pair of neighbours."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}.]*[\p{L}\p{N}]"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def _blocks(text: Column) -> Column:
    """Runs of paragraphs that speak of a licence, with at most one other paragraph between two of them."""
    def step(s: Column, p: Column) -> Column:
        speaks, is_open = p.rlike(SPEAKS_OF_LICENCE), s["open"] != ""
        ends = ~speaks & is_open & (s["gap"] != "")
        return F.struct(
            F.when(ends, F.concat(s["done"], F.array(s["open"]))).otherwise(s["done"]).alias("done"),
            F.when(speaks, F.concat_ws("\n", s["open"], s["gap"], p)).when(ends, "").otherwise(s["open"]).alias("open"),
            F.when(~speaks & is_open & ~ends, p).otherwise("").alias("gap"))

    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("open"), F.lit("").alias("gap"))
    return F.aggregate(F.split(text, PARAGRAPH_END), start, step, lambda s: F.concat(s["done"], F.array(s["open"])))


def _lines(text: Column) -> Column:
    """Lines that speak of a licence, each alone and with its neighbours, as a sentence may be wrapped."""
    lines = F.split(text, r"\R")

    def near(i: Column) -> Column:
        line = F.get(lines, i)
        return F.when(F.length(line) <= WRAPPED, line).otherwise("")

    def around(line: Column, i: Column) -> Column:
        before, after = near(i - 1), near(i + 1)
        alone = F.array(line)
        wrapped = F.array(F.concat_ws(" ", before, line), F.concat_ws(" ", line, after), F.concat_ws(" ", before, line, after))
        return F.when(~line.rlike(SPEAKS_OF_LICENCE), F.array().cast("array<string>")) \
            .when(F.length(line) <= WRAPPED, F.concat(alone, wrapped)).otherwise(alone)

    return F.flatten(F.transform(lines, around))


def _hashes(passage: str) -> Column:
    """The terms of a passage as 64-bit hashes, which take less room in shuffles."""
    return F.transform(_terms(passage), lambda t: F.xxhash64(t))


def _vectors(passages: DataFrame, key: list[str]) -> DataFrame:
    return passages.select(*key, F.explode(_hashes("passage")).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))


def _within_reach(passages: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The passages that can be as similar to a template, given the weights of all templates' terms.

    Only terms of templates add to the cosine, and any other term adds 1 at least to the squared norm.
    So most long texts that merely mention a licence are settled without the weights of all their words.
    """
    terms = passages.select("id", "long", "n", F.explode(_hashes("passage")).alias("term"))
    inside = terms.join(F.broadcast(known), "term").groupBy("id", "long", "n", "term", "idf").agg(F.count("*").alias("tf")) \
        .groupBy("id", "long", "n").agg(F.sum(F.pow(F.col("tf") * F.col("idf"), 2)).alias("squares"), F.sum("tf").alias("inside"))
    limit = similarity ** 2 * (1 - 1e-9)
    near = inside.filter(F.col("squares") >= limit * (F.col("squares") + F.col("n") - F.col("inside"))).select("id", "long")
    return passages.join(near, ["id", "long"], "left_semi")


def notices(files: DataFrame, path_col: str = "path", text_col: str = "text", similarity: float = 0.6) -> DataFrame:
    """``path``, ``licence`` and ``score`` of each file with an SPDX tag or a notice close to a template.

    A tag goes before a block or whole text, and these before a line, as licences share sentences; then
    the best score counts. Equal passages are compared once, however many files have them.
    """
    spark = files.sparkSession
    speaking = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).filter(F.col("text").rlike(SPEAKS_OF_LICENCE))
    text = F.col("text")
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    passages = F.concat(F.transform(F.concat(_blocks(text), whole), lambda p: F.struct(F.lit(True).alias("long"), p.alias("passage"))),
                        F.transform(_lines(text), lambda p: F.struct(F.lit(False).alias("long"), p.alias("passage"))))
    found = written(speaking.select("path", F.inline(F.array_distinct(passages))).filter("passage != ''")
                    .withColumn("id", F.xxhash64("passage")), "licence_passages")
    distinct = written(found.groupBy("id", "long").agg(F.count("*").alias("files"), F.first("passage").alias("passage"))
                       .withColumn("n", F.size(_hashes("passage"))), "distinct_passages")
    full = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    known = [(False, *t) for t in TEMPLATES] + [(True, *t) for t in (*HEADERS, *full)]
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(known)],
                                      "template int, long boolean, licence string, passage string")

    template_terms = _vectors(templates, ["template", "long", "licence"])
    total = (distinct.agg(F.sum("files")).first()[0] or 0) + len(known)
    seen = distinct.select("files", F.explode(F.array_distinct(_hashes("passage"))).alias("term")) \
        .unionByName(template_terms.select(F.lit(1).cast("long").alias("files"), "term"))

    def weights_of(terms: DataFrame) -> DataFrame:
        return terms.groupBy("term").agg((F.log(total / F.sum("files")) + 1).alias("idf"))

    known_weights = weights_of(seen.join(F.broadcast(template_terms.select("term").distinct()), "term", "left_semi"))
    near = written(_within_reach(distinct, known_weights, similarity), "near_passages")
    passage_terms = _vectors(near, ["id", "long"])

    def weighted(vectors: DataFrame, weights: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
        w = vectors.join(weights, "term").withColumn("w", F.col("tf") * F.col("idf"))
        return w, w.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))

    passage_weights, passage_norms = weighted(passage_terms, weights_of(seen), "id", "long")
    template_weights, template_norms = weighted(template_terms, known_weights, "template")
    unit = template_weights.join(template_norms, "template").select("template", "long", "licence", "term",
                                                                    (F.col("w") / F.col("norm")).alias("t"))
    cosine = (passage_weights.join(F.broadcast(unit), ["term", "long"]).groupBy("id", "long", "template", "licence")
              .agg(F.sum(F.col("w") * F.col("t")).alias("dot")).join(passage_norms, ["id", "long"])
              .select("id", "long", "licence", (F.col("dot") / F.col("norm")).alias("score")).filter(F.col("score") >= similarity)
              .groupBy("id", "long").agg(F.max(F.struct("score", "licence")).alias("best")))
    compared = found.join(cosine, ["id", "long"]).select("path", F.col("long").cast("int").alias("rank"), "best.score", "best.licence")
    tagged = speaking.select("path", F.lit(2).alias("rank"), F.lit(1.0).alias("score"),
                             F.regexp_extract("text", SPDX_TAG, 1).alias("licence")).filter("licence != ''")
    return compared.unionByName(tagged).groupBy("path").agg(F.max(F.struct("rank", "score", "licence")).alias("best")) \
        .select("path", "best.licence", "best.score")


def licences(files: DataFrame, path_col: str = "path", text_col: str = "text", similarity: float = 0.6) -> DataFrame:
    """The licence of every file.

    Returns one row per input row: ``path``, ``licence`` (an SPDX identifier, a tag's expression, or NULL), ``score``,
    ``origin`` (``notice``, ``directory`` or NULL) and ``licence_path``, the file that states it. A
    directory's licence comes from its file named like ``LICENSE`` or ``COPYING``; of several, the one
    with the best score and then the first path. NULL or empty texts have no notice; a NULL path gets
    no licence; rows that repeat a path are one file and their notices are pooled. Other columns are
    ignored, and an empty table gives no rows.
    """
    own = written(notices(files, path_col, text_col, similarity), "notices")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    stated = (own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("directory"))
              .agg(F.min(F.struct((-F.col("score")).alias("rank"), "path", "licence")).alias("d")))
    paths = files.select(F.col(path_col).alias("path")).withColumn("home", directory)
    parts = F.split("home", "/")
    ancestors = (paths.select("home").filter("home is not null").distinct()
                 .select("home", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
                 .select("home", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("directory")))
    nearest = ancestors.join(stated, "directory").groupBy("home").agg(F.max(F.struct("depth", "d")).alias("n")) \
        .select("home", "n.d")
    inherited = written(nearest, "directory_licences")
    found = paths.join(own, "path", "left").join(inherited, "home", "left")
    notice = F.col("licence").isNotNull()
    return found.select(
        "path", F.coalesce("licence", "d.licence").alias("licence"), F.coalesce("score", -F.col("d.rank")).alias("score"),
        F.when(notice, "notice").when(F.col("d").isNotNull(), "directory").alias("origin"),
        F.when(notice, F.col("path")).otherwise(F.col("d.path")).alias("licence_path"))
