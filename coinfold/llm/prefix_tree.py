"""Prefix tree of conversations, summed up by centroid decomposition.

Conversations that begin with the same turns share the nodes of those turns, so the
tree tells how much of a chat corpus has to be processed only once.  Sums over all
subtrees come from splitting the tree.  The centroid of a component is the lowest node
that still has more than half of its weight below it.  It is taken out, the parts under
it become components of their own, and their total is added to every node on the path
from the centroid to the top of the component.  A long chain thus takes as few steps as
a bushy tree.  Large components are split by Spark, small ones inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.llm.common import stored

#: Turns of one conversation, and ids of one node, that are handled as a block.
TURN_BLOCK, ID_BLOCK = 1024, 1000


def numbered(turns: DataFrame, *columns: Column) -> DataFrame:
    """These columns of every turn, with conv_id and its position (from 1) in the conversation.

    Turns are ordered by turn (null first), role and text.  A conversation may lie in
    many partitions.  Rows without a conv_id are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in order[2:]])
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", *columns, F.monotonically_increasing_id().alias("at"))).withColumn("piece", F.shiftright("at", 33))
    pieces = rows.groupBy("conv_id", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1)
    return rows.join(pieces.select("conv_id", "piece", "shift"), ["conv_id", "piece"]) \
        .withColumn("position", F.col("at") + F.col("shift")).drop("at", "piece", "shift")


def root_key() -> Column:
    return F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))


def member_rows(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row for every conversation and depth: conv_id, depth, key, parent, chars, length.

    ``key`` is a 128-bit identifier of the turns up to that depth and ``parent`` of those
    before the last.  Depth 0 is the root, which also has the conversations of ``ids``.
    """
    a, b = F.xxhash64("role", "text"), F.xxhash64("text", "role")
    steps = numbered(turns, a.alias("a"), b.alias("b"), F.length("text").alias("chars")).select(
        "conv_id", "position", "chars", F.xxhash64("position", "a", "b").alias("x"), F.xxhash64("b", "a", "position").alias("y"),
        F.floor((F.col("position") - 1) / TURN_BLOCK).alias("block"))
    within = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count("*").alias("n")).select(
        "conv_id", "block", F.sum("n").over(whole).alias("length"),
        *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "xy"])
    steps = steps.withColumns({f"{c}_here": F.bit_xor(c).over(within) for c in "xy"}).join(blocks, ["conv_id", "block"])
    keys = {c: F.col(f"{c}_here").bitwiseXOR(F.col(f"{c}_before")) for c in "xy"}
    rows = steps.select("conv_id", F.col("position").alias("depth"), F.struct(*[k.alias(c) for c, k in keys.items()]).alias("key"),
                        F.struct(*[k.bitwiseXOR(F.col(c)).alias(c) for c, k in keys.items()]).alias("parent"), "chars", "length")
    rows = stored(rows)
    members = rows.where("depth = 1").select("conv_id", "length")
    if ids is not None:
        silent = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        members = members.union(silent.join(members, "conv_id", "left_anti").select("conv_id", F.lit(0)))
    return rows.union(members.select("conv_id", F.lit(0), root_key(), F.lit(None).cast("struct<x:long,y:long>"), F.lit(0), "length"))


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of each node's subtree for every column of ``values``.

    ``parent`` has the index of each node's parent, or -1, and ``weight`` is a positive
    number for each subtree that is larger than those of its children together.
    """
    everyone, weight, sums = np.arange(len(parent)), weight.copy(), np.zeros_like(values)
    up = np.where(parent < 0, everyone, parent)
    left, part, first = everyone, None, True
    while len(left):
        if first:
            part, first = tops(up), False
        path = left[2 * weight[left] > weight[part[left]]]
        path = path[np.lexsort((weight[path], part[path]))]
        centre = path[np.concatenate(([True], part[path][1:] != part[path][:-1]))]
        centre_of = np.full(len(parent), -1)
        centre_of[part[centre]] = centre
        # Nodes right under a centroid become tops.
        cut = np.zeros(len(parent), bool)
        cut[left] = parent[left] == centre_of[part[left]]
        cut[parent < 0] = False
        up[cut] = everyone[cut]
        new = tops(up)
        under = left[cut[new[left]] | (left == centre_of[part[left]])]
        total = np.zeros_like(values)
        np.add.at(total, part[under], values[under])
        sums[path] += total[part[path]]
        above = path[path != centre_of[part[path]]]
        weight[above] -= weight[centre_of[part[above]]]
        taken = np.zeros(len(parent), bool)
        taken[centre] = True
        left, part = left[~taken[left]], new
    return sums


def tops(up: np.ndarray) -> np.ndarray:
    """The node that each node reaches by going up as far as it can."""
    while True:
        further = up[up]
        if (further == up).all():
            return further
        up = further


def rolled_up(nodes: DataFrame, members: DataFrame, values: list[str], task_nodes: int) -> DataFrame:
    """Sums over the subtree of each node: key and ``values``.

    ``nodes`` has key, parent, conv_id (of a member), depth, weight and part, the key of
    the top of its tree.  Components of more than ``task_nodes`` nodes are split by
    joins, so no task gets more of one.
    """
    state = nodes.select("key", "parent", "conv_id", "depth", "weight", *values, "part",
                         *[F.lit(0).cast("long").alias(f"{v}_sum") for v in values])
    done, small = [], []
    while True:
        large = stored(state.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("whole"))
                       .where(F.col("n") > task_nodes).drop("n"))
        if large.isEmpty():
            small.append(state)
            break
        small.append(state.join(large, "part", "left_anti").select(state.columns))
        state = state.join(large, "part").withColumn("path", 2 * F.col("weight") > F.col("whole"))
        centre = state.where("path").groupBy("part").agg(F.min_by(F.struct("key", "depth", "weight"), "weight").alias("centre"))
        under = members.select("conv_id", F.col("key").alias("child"), "parent").join(
            centre.select("part", F.col("centre.key").alias("parent")), "parent").drop("parent")
        state = state.join(centre, "part").join(under, ["part", "conv_id"], "left") \
            .withColumn("child", F.when(F.col("depth") > F.col("centre.depth"), F.col("child"))) \
            .withColumn("is_centre", F.col("key") == F.col("centre.key"))
        state = stored(state)
        total = state.where("is_centre or child is not null").groupBy("part").agg(*[F.sum(v).alias(f"{v}_total") for v in values])
        state = state.join(total, "part").withColumns(
            {f"{v}_sum": F.col(f"{v}_sum") + F.when(F.col("path"), F.col(f"{v}_total")).otherwise(0) for v in values})
        done.append(state.where("is_centre").select("key", *[F.col(f"{v}_sum").alias(v) for v in values]))
        above = F.col("path") & ~F.col("is_centre")
        state = stored(state.where("not is_centre").select(
            "key", "parent", "conv_id", "depth", (F.col("weight") - F.when(above, F.col("centre.weight")).otherwise(0)).alias("weight"),
            *values, F.coalesce("child", "part").alias("part"), *[f"{v}_sum" for v in values]))

    def summed(part: pd.DataFrame) -> pd.DataFrame:
        at = pd.MultiIndex.from_arrays([part["x"], part["y"]])
        # A parent that was taken out before isn't there, and null stands for none.
        parent = at.get_indexer(pd.MultiIndex.from_arrays([part["px"], part["py"]]))
        parent[part["is_top"].to_numpy()] = -1
        sums = subtree_sums(parent, part["weight"].to_numpy(np.int64), part[values].to_numpy(np.int64))
        return pd.concat([part[["x", "y"]], part[[f"{v}_sum" for v in values]] + sums], axis=1)

    rest = small[0]
    for more in small[1:]:
        rest = rest.unionByName(more)
    tasks = max(8, 4 * rest.count() // task_nodes)
    found = rest.select("key.x", "key.y", F.coalesce("parent.x", F.lit(0)).alias("px"), F.coalesce("parent.y", F.lit(0)).alias("py"),
                        F.col("key").eqNullSafe(F.col("part")).alias("is_top"), "weight", *values, *[f"{v}_sum" for v in values],
                        F.pmod(F.xxhash64("part"), F.lit(tasks)).alias("task")) \
        .groupBy("task").applyInPandas(summed, "x long, y long, " + ", ".join(f"{v}_sum long" for v in values)) \
        .select(F.struct("x", "y").alias("key"), *[F.col(f"{v}_sum").alias(v) for v in values])
    for more in done:
        found = found.unionByName(more)
    return found


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-separated ascending conv_ids of each key: key, digest.

    Ids are joined in blocks, and a digest reads its blocks one after another.
    """
    blocks = ends.groupBy("key", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for part in batches:
            out = []
            for x, y, ids in zip(part["x"], part["y"], part["ids"]):
                if (x, y) == last:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    out.append((*last, state.hexdigest()))
                last, state = (x, y), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["x", "y", "digest"])
        if state is not None:
            yield pd.DataFrame([(*last, state.hexdigest())], columns=["x", "y", "digest"])

    return blocks.select("key.x", "key.y", "block", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "block") \
        .mapInPandas(digests, "x long, y long, digest string").select(F.struct("x", "y").alias("key"), "digest")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, task_nodes: int = 20_000) -> DataFrame:
    """One row for every distinct beginning of a conversation.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty, turns
    are ordered by turn (null first), then role and text, and a repeated row is a turn of
    its own.  Conversations of ``ids`` without turns belong to the root only, and rows
    without a conv_id to nothing.  An empty table gives no node.  Columns: conv_id (the
    smallest one that begins so), depth (turns), parent_conv_id, n_convs, n_children,
    n_leaves (in the subtree), saved_tokens (code points of repeated turns in the
    subtree, all but the first time) and ends_sha256 (digest of the ids that end here).
    """
    members = member_rows(turns, ids)
    n = F.col("n_convs")
    nodes = stored(members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").cast("long").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.max("length").alias("longest"),
        F.sum("length").alias("lengths"))
        .select("key", "parent", "conv_id", "depth", "n_convs", (F.col("lengths") - n * (F.col("depth") - 1)).alias("weight"),
                (F.col("longest") == F.col("depth")).cast("long").alias("n_leaves"), ((n - 1) * F.col("chars")).alias("saved_tokens"),
                root_key().alias("part")))
    sums = rolled_up(nodes, members, ["n_leaves", "saved_tokens"], task_nodes)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_digests(members.where(F.col("depth") == F.col("length")).select("key", "conv_id"))
    return nodes.select("key", "parent", "conv_id", "depth", "n_convs").join(parents, "parent", "left") \
        .join(sums, "key").join(children, "key", "left").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
