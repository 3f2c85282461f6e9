"""A Merkle manifest of a dataset: one digest for all records, and proof for each of them.

Records are the leaves of one tree for each group (a source), and the groups' roots are the leaves of a tree
of their own. Trees are built in aligned blocks of ``WIDTH ** LEVELS`` nodes: one task raises a block to a
single node, and these nodes form the next round's blocks, so no task sees more than one block of a tree.

A record that was received differs or not from the one in the manifest. It gives a version of the tree: the
version has new ancestors of that leaf, and shares every other node with the tree. In the leaf's own block the
ancestors are copied from the block's nodes; above it, the siblings on the way to the root, found once for each
block, come down to the block, and each version goes on with them where it began.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import importable, read_table, written

WIDTH, LEVELS = 3, 7
BLOCK = WIDTH ** LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class BlockTree:
    """The nodes of one block, from its leaves up to ``height`` levels above them."""

    def __init__(self, leaves: list[str], height: int):
        self.levels = [leaves]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])

    def way(self, leaf: int) -> list[str]:
        """For each level above a leaf, the siblings around its ancestor, whose own place is a ``|``."""
        steps = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % WIDTH
            steps.append("".join(nodes[first:leaf]) + "|" + "".join(nodes[leaf + 1:first + WIDTH]))
            leaf //= WIDTH
        return steps


def version(leaf: str, way: list[str]) -> list[str]:
    """The new ancestors of a leaf, up to the root of its version; all other nodes are shared."""
    copied = [leaf]
    for siblings in way:
        copied.append(digest(siblings.replace("|", copied[-1])))
    return copied[1:]


def record_digest(columns: list[Column]) -> Column:
    """Digest of a record: each value with its length in bytes before it, NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, in ``order``) within their ``tree``, and the tree's ``height``.

    The rows are dealt out in ranges, so a tree with most of them is spread over all tasks; only the number
    of rows of each tree in each range is then added up in windows.
    """
    dealt = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("at", 33).alias("part")
    spans = dealt.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    powers = F.array(*[F.lit(WIDTH ** i).cast("long") for i in range(39)])
    return (dealt.withColumn("part", part).join(spans, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift"))
            .withColumn("height", F.size(F.filter(powers, lambda p: p < F.col("size"))))
            .drop("at", "part", "shift", "size"))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, place, height, node), then each round's block roots, down to one row for each tree."""
    def raised(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        left = int(block["height"].iloc[0])
        tree = BlockTree(block["node"].tolist(), min(left, LEVELS))
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "height": [max(left - LEVELS, 0)], "node": tree.levels[-1]})

    rounds = [nodes.select("tree", "place", "height", "node")]
    highest = rounds[0].agg(F.max("height")).first()[0] or 0
    for _ in range(max(1, -(-highest // LEVELS))):
        blocks = rounds[-1].groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        rounds.append(written(blocks.applyInPandas(raised, "tree string, place long, height int, node string"), "manifest_nodes"))
    return rounds


def _in_blocks(nodes: DataFrame, above: DataFrame, visit: Callable[[pd.DataFrame, BlockTree, pd.Series], pd.DataFrame],
               schema: str) -> DataFrame:
    """Apply ``visit`` to each block of ``nodes``, its tree, and its root's row of ``above`` (tree, place, way, ...)."""
    def both(block: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return visit(block, BlockTree(block["node"].tolist(), min(int(block["height"].iloc[0]), LEVELS)), root.iloc[0])

    return (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .cogroup(above.groupBy("tree", "place")).applyInPandas(both, schema))


def _ways(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``way`` to the root, for the roots of the lowest blocks; ``above`` has those of the trees."""
    def way(block: pd.DataFrame, tree: BlockTree, root: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "way": [tree.way(i) + list(root["way"]) for i in range(len(block))]})

    for nodes in reversed(rounds[1:-1]):
        above = written(_in_blocks(nodes, above, way, "tree string, place long, way array<string>"), "manifest_ways")
    return above


def verified_manifest(docs: DataFrame, received: dict[str, Column], columns: list[str], group_col: str = "source",
                      id_col: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` and check the records as received against its root.

    ``columns`` make up a record; ``received`` gives those that may differ, as columns over ``docs``. Within a
    group the leaves ascend by ``id_col``, groups by their name; NULL comes first in both.

    Returns one row per input row: ``id_col``, ``leaf``, ``subroot`` (the group's root), ``root``,
    ``proof_sha256`` (digest of the leaf's siblings from the bottom to the root), ``copied`` (the new nodes of
    the version that the received record gives, from the leaf's parent to the version's root), ``folded_root``
    (that root) and ``verified`` (it equals the manifest's). Rows that repeat an id are leaves of their own, in the
    order of their digests. NULL, empty and very long values are values like others; other columns are
    ignored; an empty table gives no rows.
    """
    importable(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("tree")
    leaves = docs.select(F.col(id_col).alias("id"), tree, record_digest([F.col(c) for c in columns]).alias("node"),
                         record_digest([received.get(c, F.col(c)) for c in columns]).alias("received"))
    leaves = written(_placed(leaves, ["id", "node"]), "manifest_places")
    lower = _rounds(leaves)
    subroots = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = written(_placed(subroots, ["name"]), "manifest_groups")
    upper = _rounds(subroots)
    top = upper[-1].select("tree", "place", F.expr("cast(array() as array<string>)").alias("way"))

    def to_root(block: pd.DataFrame, tree: BlockTree, root: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["name"], "place": 0, "subroot": block["node"],
                             "way": [tree.way(i) + list(root["way"]) for i in range(len(block))]})

    groups = written(_in_blocks(subroots, _ways(upper, top), to_root, "tree string, place long, subroot string, way array<string>"),
                     "manifest_group_ways")

    def proofs(block: pd.DataFrame, tree: BlockTree, root: pd.Series) -> pd.DataFrame:
        above, rows = list(root["way"]), []
        for i, leaf in enumerate(block["received"]):
            way = tree.way(i) + above
            copied = version(leaf, way)
            rows.append((digest("".join(way).replace("|", "")), copied, copied[-1] if copied else leaf))
        return pd.concat([block[["id", "tree", "node"]].reset_index(drop=True),
                          pd.DataFrame(rows, columns=["proof", "copied", "folded"])], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    checked = _in_blocks(leaves, _ways(lower, groups), proofs,
                         f"id {id_type}, tree string, node string, proof string, copied array<string>, folded string")
    root = upper[-1].select(F.col("node").alias("root"))
    return (checked.join(groups.select("tree", "subroot"), "tree").withColumn("root", root.scalar())
            .select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
                    "copied", F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified")))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' manifest, checked against copies of which every other one has lost its line ends."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verified_manifest(read_table(spark, folder, "documents"), {"text": text},
                             ["doc_id", "source", "lang", "n_chars", "text"]).drop("copied")
