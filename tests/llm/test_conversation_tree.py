"""The prefix tree of made-up conversations against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.conversation_tree import ends_digests, prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node string, parent string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(turns, ids):
    talks = {c: [] for c in ids if c is not None}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks.setdefault(conv, []).append(((turn is not None, turn or 0, role or ""), (role or "", text or "")))
    talks = {c: tuple(said for _, said in sorted(x, key=lambda y: y[0])) for c, x in talks.items()}
    members = defaultdict(list)
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    below = defaultdict(list)
    for prefix in members:
        if prefix:
            below[prefix[:-1]].append(prefix)
    rows = {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(talks[c]) == len(prefix))
        rows[prefix] = (
            min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below[prefix]),
            sum(rows[p][5] for p in below[prefix]) or 1, own + sum(rows[p][6] for p in below[prefix]),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def found(tree):
    return sorted((tuple(r) for r in tree.select(*COLUMNS).collect()), key=str)


def test_tree_of_odd_conversations(spark):
    """Made-up turns: copies, shared beginnings, nulls, a repeated turn, a very long talk and one without turns."""
    said = {1: "abc", 2: "abd", 3: "abc", 4: "ab", 5: "x", 6: "aab", 7: "ba", 40: "abc", 9: "a" * 60 + "b", 10: "a" * 60}
    turns = [(c, i, "user" if i % 2 else None, t * 3, "n", "p") for c, x in said.items() for i, t in enumerate(x)]
    turns += [(11, None, None, "abc", "", ""), (11, 0, "user", None, "", ""), (None, 0, "user", "lost", "", "")]
    turns += [(12, 5, "user", "twice", "", "")] * 2 + [(13, 0, None, "été 😀", "", ""), (14, 0, "", "été 😀", "", "")]
    table = spark.createDataFrame(turns, SCHEMA).repartition(3)
    others = spark.createDataFrame([(12,), (99,), (None,)], "conv_id long")
    assert found(prefix_tree(table, others)) == by_hand(turns, [12, 99, None])


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_long_conversation_crosses_blocks(spark):
    """One conversation of 5,000 turns and one that leaves it near the end."""
    one = spark.range(5000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.concat(F.lit("t"), "id").alias("text"))
    other = one.withColumn("conv_id", F.lit(2)).withColumn("text", F.when(F.col("turn") == 4500, "else").otherwise(F.col("text")))
    tree = prefix_tree(one.unionByName(other)).cache()
    assert tree.count() == 1 + 5000 + 500
    split = tree.where("n_children = 2").first()
    assert (split.depth, split.n_convs, split.n_leaves, split.saved_tokens) == (4500, 2, 2, 5)
    root = tree.where("depth = 0").first()
    assert root.n_leaves == 2 and root.saved_tokens == sum(len(f"t{k}") for k in range(4500))


@pytest.mark.parametrize("shape", ["chain", "star", "comb", "nothing"])
def test_totals_of_any_tree(spark, shape):
    up = {
        "chain": {k: k - 1 if k else None for k in range(200)},
        "star": {k: 0 if k else None for k in range(200)},
        "comb": {k: (k - 2 if k % 2 == 0 else k - 1) if k else None for k in range(100)},
        "nothing": {},
    }[shape]
    want = {k: k + 1 for k in up}
    for k in sorted(up, reverse=True):
        if up[k] is not None:
            want[up[k]] += want[k]
    tree = spark.createDataFrame([(k, p, k + 1) for k, p in up.items()], "node long, parent long, value long")
    assert {r.node: r.value for r in subtree_totals(tree, ["value"]).collect()} == want


def test_digest_of_many_equal_conversations(spark):
    ends = spark.range(20_000).select(F.lit(3).cast("long").alias("depth"), F.lit(1).cast("long").alias("key1"), F.lit(2).cast("long").alias("key2"), F.col("id").alias("conv_id"))
    want = hashlib.sha256(",".join(map(str, range(20_000))).encode()).hexdigest()
    assert [r.ends_sha256 for r in ends_digests(ends).collect()] == [want]
