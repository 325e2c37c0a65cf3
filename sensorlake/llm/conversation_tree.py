"""The tree of shared beginnings of conversations, with totals of all subtrees.

Conversations that begin with the same turns share a path from the root. Every prefix
gets a 128-bit key from the running exclusive-or of its turns' hashes, so texts are
read once and never shuffled. Subtree totals come from parallel tree contraction: each
round of joins rakes all leaves into their parents and splices out part of every unary
chain, so a very long conversation takes no more rounds than the logarithm of its
length. Re-expanding the rounds in reverse gives the nodes spliced out their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.numbering import number_rows
from sensorlake.workspace import saved

BLOCK_TURNS = 4096
BLOCK_IDS = 12  # bits: that many neighbouring conv_ids are joined into one string at a time
KEY = ["depth", "key1", "key2"]


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``(node, *values)``: for each node the sum of ``values`` over it and all nodes below it.

    ``tree`` has one row per node with its ``parent`` (null for a root) and long
    ``values``. Any number of roots, children and levels will do.
    """
    above = [f"above_{v}" for v in values]  # what was spliced out between a node and its present parent
    over = [f"over_{v}" for v in values]
    inner = tree.select(F.col("parent").alias("node")).distinct().withColumn("inner", F.lit(True))
    live = saved(
        tree.join(inner, "node", "left").select(
            "node", "parent", F.col("inner").isNull().alias("leaf"), *values, *[F.lit(0).cast("long").alias(a) for a in above]
        ),
        "tree",
    )
    rounds = [live]
    while not live.where(~F.col("leaf")).isEmpty():
        live = saved(_contracted(live, values, above, over, len(rounds)), "tree")
        rounds.append(live)

    totals = live.select("node", *values)
    for before, after in zip(rounds[-2::-1], rounds[:0:-1], strict=True):
        below = totals.select("node", *[F.col(v).alias(f"below_{v}") for v in values])
        spliced = after.where(F.col("over").isNotNull()).join(below, "node").select(
            F.col("over").alias("node"), *[(F.col(o) + F.col(f"below_{v}")).alias(v) for v, o in zip(values, over, strict=True)]
        )
        totals = saved(before.where("leaf").select("node", *values).unionByName(totals).unionByName(spliced), "totals")
    return totals


def _contracted(live: DataFrame, values: Sequence[str], above: Sequence[str], over: Sequence[str], number: int) -> DataFrame:
    """One round: the nodes left after raking all leaves and splicing out some nodes with one child.

    A node spliced out is named in ``over`` of its child, with its own sum down to there.
    """
    leaf = F.col("leaf")
    children = live.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        *[F.sum(F.when(leaf, F.col(v) + F.col(a)).otherwise(0)).alias(f"raked_{v}") for v, a in zip(values, above, strict=True)],
        F.count_if(~leaf).alias("rest"),
        F.min(F.when(~leaf, F.col("node"))).alias("child"),
    )

    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(number), node)

    # A node goes if it ranks below both neighbours on its chain, so never next to another that goes.
    goes = (
        (F.col("rest") == 1) & F.col("parent").isNotNull()
        & (rank("node") < rank("child")) & (rank("node") < rank("parent"))
    )
    raked = live.where(~leaf).join(children, "node").select(
        "node", "parent", (F.col("rest") == 0).alias("leaf"), *[(F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values],
        *above, "child", F.coalesce(goes, F.lit(False)).alias("goes"),
    )
    gone = raked.where("goes").select(
        F.col("child").alias("node"), F.col("node").alias("over"), F.col("parent").alias("grandparent"),
        *[F.col(v).alias(o) for v, o in zip(values, over, strict=True)],
        *[F.col(a).alias(f"further_{a}") for a in above],
    )
    joined = raked.where(~F.col("goes")).drop("child", "goes").join(gone, "node", "left")
    zero = F.lit(0)
    return joined.select(
        "node", F.when(F.col("over").isNull(), F.col("parent")).otherwise(F.col("grandparent")).alias("parent"), "leaf", *values,
        *[(F.col(a) + F.coalesce(o, zero) + F.coalesce(f"further_{a}", zero)).alias(a) for a, o in zip(above, over, strict=True)],
        "over", *[(F.col(o) + F.col(a)).alias(o) for a, o in zip(above, over, strict=True)],
    )


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and each number of first turns, with the key of that prefix and of the one before."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(F.lit(1), role, text).alias("hash2"), F.length(text).alias("n_chars"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("hash1"), F.col("hash2")]
    placed = number_rows(hashed, ["conv_id"], order).select(
        "conv_id", (F.col("place") + 1).alias("depth"), "n_chars", F.floor(F.col("place") / BLOCK_TURNS).alias("block"),
        F.xxhash64("place", "hash1").alias("turn1"), F.xxhash64("place", "hash2").alias("turn2"),
    )
    # Running exclusive-ors within blocks of turns; long conversations carry theirs over from earlier blocks.
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    carried = placed.groupBy("conv_id", "block").agg(F.bit_xor("turn1").alias("c1"), F.bit_xor("turn2").alias("c2")).select(
        "conv_id", (F.col("block") + 1).alias("block"), F.bit_xor("c1").over(earlier).alias("c1"), F.bit_xor("c2").over(earlier).alias("c2")
    )
    nothing = F.lit(0).cast("long")
    running = placed.select("*", F.bit_xor("turn1").over(so_far).alias("r1"), F.bit_xor("turn2").over(so_far).alias("r2"))
    keyed = running.join(carried, ["conv_id", "block"], "left").select(
        "conv_id", "depth", "n_chars", "turn1", "turn2",
        F.col("r1").bitwiseXOR(F.coalesce("c1", nothing)).alias("key1"), F.col("r2").bitwiseXOR(F.coalesce("c2", nothing)).alias("key2"),
    )
    keyed = keyed.select(
        "conv_id", *KEY, "n_chars", F.col("key1").bitwiseXOR(F.col("turn1")).alias("parent1"),
        F.col("key2").bitwiseXOR(F.col("turn2")).alias("parent2"),
    )
    roots = conversations.select("conv_id").where("conv_id is not null").distinct().select(
        "conv_id", nothing.alias("depth"), nothing.alias("key1"), nothing.alias("key2"), F.lit(0).alias("n_chars"),
        F.lit(None).cast("long").alias("parent1"), F.lit(None).cast("long").alias("parent2"),
    )
    return keyed.unionByName(roots)


def parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent``, the ``node`` of the prefix one turn shorter.

    Along the path of the conversation that names a node, only the first node so named
    has a parent of another name. So one lookup per conversation will do. Prefixes that
    many conversations branch off from, a thousand at most, are looked up apart.
    """
    first = nodes.where("depth > 0").groupBy("node.conv_id").agg(F.min(F.struct("depth", "parent1", "parent2")).alias("first"))
    wanted = saved(
        first.select("conv_id", (F.col("first.depth") - 1).alias("depth"), F.col("first.parent1").alias("key1"), F.col("first.parent2").alias("key2")),
        "branches",
    )
    many = wanted.count() // 1000 + 1
    busy = saved(wanted.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > many).drop("n"), "busy-prefixes")
    names = nodes.select(*KEY, F.col("node.conv_id").alias("above"))
    found = wanted.join(F.broadcast(names.join(F.broadcast(busy), KEY)), KEY).unionByName(
        wanted.join(F.broadcast(busy), KEY, "left_anti").join(names, KEY)
    )
    turns_off = found.select(F.col("conv_id"), (F.col("depth") + 1).alias("at"), "above")
    own = nodes.withColumn("conv_id", F.col("node.conv_id")).join(turns_off, "conv_id", "left")
    above = F.when(F.col("depth") == F.col("at"), F.col("above")).otherwise(F.col("conv_id"))
    parent = F.when(F.col("depth") > 0, F.struct(above.alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    return own.select(*nodes.columns, parent.alias("parent"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(depth, key1, key2, ends_sha256)``: a digest of the sorted, comma-joined conv_ids that end at each prefix.

    Neighbouring ids are joined into strings first. Those of one prefix are then read in
    order and never held together, however many conversations are the same.
    """
    chunks = ends.groupBy(*KEY, F.shiftright("conv_id", BLOCK_IDS).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids")), strict=True):
                if key == last:
                    state.update(b",")
                elif last is not None:
                    done.append((*last, state.hexdigest()))
                    state = hashlib.sha256()
                state.update(ids.encode())
                last = key
            if done:
                yield rows(done)
        if last is not None:
            yield rows([(*last, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=[*KEY, "ends_sha256"])

    in_order = chunks.repartition(*KEY).sortWithinPartitions(*KEY, "chunk")
    return in_order.mapInArrow(digest, "depth long, key1 long, key2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns to whole conversations.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn (null first), then
    by role and a hash of the text; a null role or text is an empty one; repeated turns
    count each; turns without a conv_id are left out. ``conversations`` may name further
    conv_ids, which have no turns. Without any conversation the result is empty.

    A node is named by its smallest member, ``conv_id``, and its ``depth``, the number of
    turns. n_convs counts the members, n_children the nodes one turn longer, n_leaves the
    childless nodes in its subtree. saved_tokens sums over the subtree what sharing saves:
    characters of a node's last text times its members but one. ends_sha256 is a digest of
    the members that end there.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = saved(prefixes(turns, ids), "prefixes")
    members = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_chars").alias("n_chars"),
        F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2"),
    )
    named = saved(members.withColumn("node", F.struct("conv_id", "depth")).drop("conv_id"), "nodes")
    nodes = saved(parents(named), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = saved(
        nodes.join(children, "node", "left").select(
            "node", "parent", *KEY, "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("n_chars")).cast("long").alias("saved_tokens"),
        ),
        "tree",
    )
    totals = subtree_totals(tree.select("node", "parent", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("end.*", "conv_id")
    return (
        tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends_digests(ends), KEY, "left")
        .select(
            "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
