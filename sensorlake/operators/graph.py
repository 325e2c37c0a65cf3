"""Connected components by alternating large-star and small-star steps.

Every step hangs the neighbours of a node on the smallest of them, which halves
long chains, so the number of passes grows with the logarithm of the longest
path. A pass is grouped ``min`` aggregates (combined before the shuffle) joined
back to the links; the links are written once per pass, so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.workspace import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of a link between two different nodes.

    ``component`` is the smallest node of the component. Links with a null end or
    with twice the same node add nothing.
    """
    u, v = F.col("u"), F.col("v")

    def marks(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    now = saved(
        links.select(F.col(left).alias("u"), F.col(right).alias("v"))
        .where(u != v)
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
        "links",
    )
    before, after = None, marks(now)
    while after != before:
        both = now.unionByName(now.select(v.alias("u"), u.alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (
            both.join(lowest, "u")
            .where(v > u)
            .select(v.alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(
                F.array(
                    F.struct(u.alias("u"), F.col("low").alias("v")),
                    F.struct(v.alias("u"), F.col("low").alias("v")),
                )
            ).alias("link")
        )
        now = saved(small.select("link.*").where(u != v).distinct(), "links")
        before, after = after, marks(now)
    roots = now.select(v.alias("node"), v.alias("component")).distinct()
    return now.select(u.alias("node"), v.alias("component")).unionByName(roots)


def serial_email_components(
    links: DataFrame, serial: str = "serialnumber", email: str = "email"
) -> DataFrame:
    """``(serialnumber, cluster_id, cluster_size)`` for each distinct non-null serial.

    Nodes are the distinct non-null serials and emails; each row with both links
    its serial and its email. cluster_id is the smallest serial of the component.
    """
    s, e = F.concat(F.lit("s"), F.col(serial)), F.concat(F.lit("e"), F.col(email))
    found = connected_components(links.select(s.alias("a"), e.alias("b")), "a", "b")
    named = found.where(F.col("node").startswith("s")).select(
        F.expr("substring(node, 2)").alias("s"), "component"
    )
    serials = links.select(F.col(serial).alias("s")).where(F.col("s").isNotNull()).distinct()
    tagged = serials.join(named, "s", "left").withColumn(
        "component", F.coalesce("component", F.concat(F.lit("s"), F.col("s")))
    )
    clusters = tagged.groupBy("component").agg(
        F.min("s").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return tagged.join(clusters, "component").select(
        F.col("s").alias(serial), "cluster_id", "cluster_size"
    )
