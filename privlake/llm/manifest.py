"""A Merkle manifest: one digest that stands for a whole table, and for every
row the witness that ties it to that digest.

Each group of rows has a binary hash tree over its rows in order; the groups'
roots are the leaves of one more tree.  Nodes are appended from left to right.
What has been appended forms open subtrees, and each row keeps a partial witness
up to the top of its own.  When a subtree's sibling is complete, the witnesses
of both are extended and the two become one.  Tasks build aligned blocks of a
tree this way; the blocks' roots are then appended in the same manner, and their
witnesses extend those of the rows below them.

Defined results: a node without a sibling is hashed alone; a group of one row has
that row's digest as its root; rows without a group form one, before all others;
rows without an id come first in their group; repeated rows are separate leaves;
an empty table gives an empty manifest."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlake.llm.joins import join_groups
from privlake.session import checkpointed, new_work_dir

#: Levels of a tree that one task builds: blocks of 1,024 nodes.
LEVELS = 10

WITNESS = "array<struct<left: boolean, digest: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its
    text; a null is a minus sign."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a row's digest leads to by its witness."""
    def above(node: Column, step: Column) -> Column:
        other = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, above)


def witness_digest(witness: Column | str) -> Column:
    """One digest of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: step["digest"]), ""), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def append_nodes(digests: list[str], height: int) -> tuple[np.ndarray, str]:
    """Append nodes one by one, then close the tree at ``height`` levels above
    them.  Returns each node's siblings from the lowest level up (None where it
    has none) and the root."""
    siblings = np.full((len(digests), height), None, object)
    subtrees: list[tuple[int, int, str]] = []

    def append(level: int, first: int, end: int, digest: str) -> None:
        """Add the subtree over nodes ``first`` to ``end``.  If that completes
        a sibling pair, extend both sides' witnesses and add their parent."""
        while subtrees and subtrees[-1][0] == level:
            _, start, left = subtrees.pop()
            siblings[start:first, level], siblings[first:end, level] = digest, left
            level, first, digest = level + 1, start, _joined(left, digest)
        subtrees.append((level, first, digest))

    for node, digest in enumerate(digests):
        append(0, node, node + 1, digest)
    while subtrees[-1][0] < height:
        level, first, digest = subtrees.pop()
        append(level + 1, first, len(digests), _joined(digest))
    return siblings, subtrees[0][2]


def _block_appender(levels: int):
    """A function of one block's nodes that adds ``witness`` and ``top``."""

    def append_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        nodes, size = rows.num_rows, rows["size"][0].as_py()
        height = levels if size > 1 << levels else (size - 1).bit_length()
        siblings, top = append_nodes(rows["digest"].to_pylist(), height)
        left = (np.arange(nodes)[:, None] >> np.arange(height)) & 1
        steps = pa.StructArray.from_arrays([pa.array(left.ravel().astype(np.bool_)),
                                            pa.array(siblings.ravel().tolist(), pa.string())], ["left", "digest"])
        witness = pa.ListArray.from_arrays(pa.array(np.arange(nodes + 1) * height, pa.int32()), steps)
        return rows.append_column("witness", witness).append_column("top", pa.array([top] * nodes, pa.string()))

    return append_block


def grow_trees(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``nodes`` has ``tree``, ``position`` in the tree (from 0), ``digest`` and
    ``size`` (nodes in the tree); other columns are kept.  Adds the ``witness``
    of each node and the ``top`` of its tree."""
    block = F.shiftright("position", levels)
    schema = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"witness {WITNESS}, top string").fields])
    grown = checkpointed(nodes.groupBy("tree", block).applyInArrow(_block_appender(levels), schema))
    if (grown.agg(F.max("size")).first()[0] or 0) <= 1 << levels:
        return grown
    tops = (grown.where(F.col("position") % (1 << levels) == 0)
            .select("tree", block.alias("position"), F.col("top").alias("digest"),
                    (F.shiftright(F.col("size") - 1, levels) + 1).alias("size")))
    above = grow_trees(tops, levels).select("tree", F.col("position").alias("block"),
                                            F.col("witness").alias("more"), F.col("top").alias("last"))
    return (grown.withColumn("block", block).join(above, ["tree", "block"])
            .withColumn("witness", F.concat("witness", "more")).withColumn("top", F.col("last"))
            .drop("block", "more", "last"))


def numbered(rows: DataFrame, *order: str, number: str = "position") -> DataFrame:
    """The rows with their places in the order, from 0.  The table is sorted in
    ranges and written; a place is the rows of earlier ranges plus those before
    it in its own.  Equal rows are spread over ranges too."""
    path = new_work_dir(rows.sparkSession, "numbered") + "/rows"
    (rows.withColumn("tie", F.monotonically_increasing_id()).orderBy(*order, "tie").drop("tie")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    # The upper bits of a place are the range's number, the lower 33 count its rows.
    rows = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(ranges), "range")
            .withColumn(number, F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("range", "place", "before"))


def manifest(rows: DataFrame, group: str, order: str, keep: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """``group``, ``order``, ``digest`` and the columns to ``keep`` of each row,
    with its ``subroot`` (the group's root), the table's ``root`` and the
    ``witness`` that leads from its digest to that root."""
    placed = checkpointed(numbered(rows.select(group, order, "digest", *keep), group, order, "digest"))
    groups = placed.groupBy(group).agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = checkpointed(numbered(groups, group, number="tree"))
    leaves = (join_groups(placed, groups, group).withColumn("position", F.col("position") - F.col("first")).drop("first"))
    grown = checkpointed(grow_trees(leaves, levels))
    subroots = (grown.where("position = 0")
                .select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("top").alias("digest"),
                        F.lit(groups.count()).cast("long").alias("size")))
    above = (grow_trees(subroots, levels)
             .select(F.col("position").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"),
                     F.col("witness").alias("more")).join(groups.select("tree", "size"), "tree"))
    return (join_groups(grown.drop("size", "position", "top"), above, "tree")
            .withColumn("witness", F.concat("witness", "more")).drop("tree", "size", "more"))


def check_rows(rows: DataFrame, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of rows with a ``digest`` and check the digests that
    were ``received`` for them against it: ``folded_root`` is the root that a
    received digest leads to, ``verified`` whether it is the true one."""
    return (manifest(rows, group, order, ["received"], levels).withColumn("folded_root", fold("received", "witness"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
