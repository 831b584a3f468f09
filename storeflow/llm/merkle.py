"""Prove that single documents belong to a dataset, with a tree of digests.

Every document is a leaf. The leaves of each group, such as a language, are
hashed in pairs until one digest is left, and the digests of the groups are
hashed in pairs to the root, which stands for the whole dataset. The digests
beside the way from a leaf to the root prove that the document is part of it,
without any other document at hand.

The tree is stored as records of up to 1,024 consecutive nodes under one
digest, which hold the next ten levels. Proofs are found from the root down:
the position of a leaf, taken as digits, says which node of each record the
way leads through, and the nodes that are not taken are its proof. All leaves
of a record ask for it together, so only one way per record is passed down,
and no task sees more than one record's nodes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.functions.ordering import with_position
from storeflow.session import checkpointed

#: Levels of the tree in one stored record.
LEVELS = 10

BEFORE, AFTER = "<", ">"
Batches = Iterator[pa.RecordBatch]


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def up(node: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        pair = F.when(beside.startswith(BEFORE), F.concat(other, node)).otherwise(F.concat(node, other))
        return F.sha2(pair, 256)

    return F.aggregate(proof, leaf, up)


def tree_levels(digests: list[str], whole: bool, height: int) -> list[list[str]]:
    """The levels above consecutive nodes: up to a single node, or ``height`` where more records follow."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return levels


def way_up(levels: list[list[str]], at: int) -> list[str]:
    """What stands beside the way from node ``at`` upwards: its side and digest, nothing where there is no such node."""
    way = []
    for level in levels[:-1]:
        other = at ^ 1
        way.append((BEFORE if other < at else AFTER) + level[other] if other < len(level) else "")
        at >>= 1
    return way


def _rows_of(batch: pa.RecordBatch, height: int) -> Iterator[tuple[int, list[list[str]]]]:
    """Row numbers of records with the tree levels above their nodes."""
    nodes, size = batch.column("nodes"), batch.column("size").to_pylist()
    for i, n in enumerate(size):
        yield i, tree_levels(nodes[i].values.field("digest").to_pylist(), n <= 1 << height, height)


def _records(nodes: DataFrame, height: int) -> DataFrame:
    """Records of consecutive nodes with their ``digest``, given ``tree``, ``at``, ``size`` (of the tree) and ``digest``."""
    rest = [c for c in nodes.columns if c not in ("tree", "size", "at")]
    grouped = nodes.groupBy("tree", F.shiftright("at", height).alias("page")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", *rest))).alias("nodes")
    )

    def run(batches: Batches) -> Batches:
        for batch in batches:
            digests = pa.array([levels[-1][0] for _, levels in _rows_of(batch, height)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], [*batch.schema.names, "digest"])

    return grouped.mapInArrow(run, T.StructType([*grouped.schema.fields, T.StructField("digest", T.StringType())]))


def _grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Stored records from the lowest up to those that hold a whole tree; ``nodes`` may form many trees."""
    levels = []
    while True:
        level = checkpointed(_records(nodes, height), "digest-records")
        levels.append(level)
        if level.where(F.col("page") > 0).isEmpty():
            return levels
        pages = F.shiftright(F.col("size") + (1 << height) - 1, height)
        nodes = level.select("tree", F.col("page").alias("at"), pages.alias("size"), "digest")


def _descended(levels: list[DataFrame], ways: DataFrame, height: int) -> DataFrame:
    """``tree``, ``node`` and ``way`` to the top of every lowest node, given the ``way`` above each tree's last record."""
    for level in reversed(levels):
        asked = level.join(ways.withColumnRenamed("way", "above"), ["tree", "page"])
        node = asked.schema["nodes"].dataType.elementType

        def run(batches: Batches) -> Batches:
            for batch in batches:
                above = batch.column("above").to_pylist()
                for i, levels in _rows_of(batch, height):
                    found = batch.column("nodes")[i].values
                    way = [way_up(levels, k) + above[i] for k in range(len(found))]
                    tree = pa.repeat(batch.column("tree")[i], len(found))
                    yield pa.RecordBatch.from_arrays([tree, found, pa.array(way, pa.list_(pa.string()))], ["tree", "node", "way"])

        answers = asked.select("tree", "size", "nodes", "above").mapInArrow(
            run, T.StructType([asked.schema["tree"], T.StructField("node", node), T.StructField("way", T.ArrayType(T.StringType()))])
        )
        ways = answers.select("tree", F.col("node.at").alias("page"), "way")
    return answers


def prove(docs: DataFrame, values: list[str], group: str = "lang", key: str = "doc_id", found: Column | None = None, height: int = LEVELS) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified`` for every row.

    ``leaf`` is the digest of the columns ``values``. The leaves of each
    ``group`` value are ordered by ``key``, nulls first and equal keys by
    digest; ``subroot`` is their tree's digest. Groups are ordered by value,
    null first. ``proof`` holds what stands beside the way to the root, from
    the leaf up: the side, ``<`` or ``>``, and the digest, or an empty text
    where a node is hashed alone.

    ``found`` is the digest of the row as it is found today, by default that
    of the row itself. It is folded with the proof, and the row is verified if
    that gives the root. Repeated rows are leaves of their own. An empty table
    has no root and gives no rows. ``height`` is the number of levels in a
    record. Other columns do not matter.
    """
    leaf = leaf_digest(*(F.col(c) for c in values))
    leaves = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"), (leaf if found is None else found).alias("found"))
    placed = with_position(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.col("digest"), F.col("found")], "_place")
    # A tree is named by the place of its first leaf, which also gives the order of the trees.
    trees = checkpointed(placed.groupBy("group").agg(F.min("_place").alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    nodes = placed.join(trees.withColumnRenamed("group", "_of"), F.col("group").eqNullSafe(F.col("_of")))
    grown = _grown(nodes.select("tree", (F.col("_place") - F.col("tree")).alias("at"), "size", "digest", "key", "found"), height)
    tops = with_position(grown[-1].select("tree", "digest"), [F.col("tree")], "_place")
    upper = _grown(
        tops.select(F.lit(0).cast("bigint").alias("tree"), (F.col("_place") - 1).alias("at"), F.lit(trees.count()).alias("size"), "digest", F.col("tree").alias("of")),
        height,
    )
    root = upper[-1].select("digest").first()  # a single record
    start = upper[-1].select("tree", "page", F.array().cast("array<string>").alias("way"))
    ways = _descended(upper, start, height).select(F.col("node.of").alias("tree"), F.lit(0).cast("bigint").alias("page"), "way")
    proofs = _descended(grown, ways, height)
    subroots = grown[-1].select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    proofs = proofs.join(subroots, F.col("tree") == F.col("_tree"))
    proofs = proofs.select(
        F.col("node.key").alias(key),
        F.col("node.digest").alias("leaf"),
        "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"),
        F.col("way").alias("proof"),
        fold(F.col("node.found"), F.col("way")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
