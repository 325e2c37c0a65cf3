"""A customer release in which nobody can be picked out.

Customers are divided into groups by recursive cuts near the median of one date, as long
as both sides keep at least k people. Only the ranges of a group's dates are released.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.zones import zone_tables
from sensorlake.schemas import CUSTOMER_DATE_COLUMNS
from sensorlake.workspace import saved

NULL = -(1 << 63)  # stands for a null date, the lowest value
WHOLE_GROUP = 20_000  # groups up to this size are finished in one task each
BLOCK = 1000
LATEST = ["lastupdatedate", "sharewithresearchasofdate", "registrationdate", "sharewithpublicasofdate", "sharewithfriendsasofdate"]


def best_cut(values: np.ndarray, k: int) -> tuple[int, int] | None:
    """``(column, value)`` of the most even cut into rows up to ``value`` and rows above it, ``k`` or more each."""
    best = None
    for column in range(values.shape[1]):
        found, counts = np.unique(values[:, column], return_counts=True)
        below = np.cumsum(counts)[:-1]
        smaller = np.minimum(below, len(values) - below)
        if len(smaller) and smaller.max() >= k and (best is None or smaller.max() > best[0]):
            best = (smaller.max(), column, found[smaller.argmax()])
    return best and best[1:]


def divided(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """A group with the path of its cuts added to the name of each row's part."""
    values = rows[CUSTOMER_DATE_COLUMNS].to_numpy()
    names = rows["part"].to_numpy().astype(object)
    waiting = [np.arange(len(rows))]
    while waiting:
        part = waiting.pop()
        if cut := best_cut(values[part], k):
            low = values[part, cut[0]] <= cut[1]
            names[part] += np.where(low, "0", "1").astype(object)
            waiting += [part[low], part[~low]]
    return rows.assign(part=names)


def halved(large: DataFrame, k: int) -> DataFrame:
    """Large groups after one cut each; ``final`` marks rows of groups that no date can cut.

    If neither side of a median has k people beyond it, no other value of that date has.
    An approximate median will do, as it is far nearer to the middle than to k.
    """
    middle = large.groupBy("part").agg(*[F.percentile_approx(c, 0.5, 10_000).alias(f"m_{c}") for c in CUSTOMER_DATE_COLUMNS])
    sides = large.join(middle, "part").groupBy("part").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(f"m_{c}").alias(f"m_{c}") for c in CUSTOMER_DATE_COLUMNS],
        *[F.count_if(F.col(c) < F.col(f"m_{c}")).alias(f"less_{c}") for c in CUSTOMER_DATE_COLUMNS],
        *[F.count_if(F.col(c) > F.col(f"m_{c}")).alias(f"more_{c}") for c in CUSTOMER_DATE_COLUMNS],
    )
    cuts = []
    for i, c in enumerate(CUSTOMER_DATE_COLUMNS):
        for beyond, highest in ((F.col(f"more_{c}"), F.col(f"m_{c}")), (F.col(f"less_{c}"), F.when(F.col(f"less_{c}") > 0, F.col(f"m_{c}") - 1))):
            cuts.append(F.when(beyond >= k, F.struct(F.least(beyond, F.col("n") - beyond).alias("evenness"), F.lit(i).alias("date"), highest.alias("highest"))))
    cut = sides.select("part", F.array_max(F.array(*cuts)).alias("cut"))
    value = F.element_at(F.array(*CUSTOMER_DATE_COLUMNS), F.col("cut.date") + 1)
    side = F.when(F.col("cut").isNull(), "").when(value <= F.col("cut.highest"), "0").otherwise("1")
    return large.join(cut, "part").select(
        *CUSTOMER_DATE_COLUMNS, F.concat("part", side).alias("part"), F.col("cut").isNull().alias("final")
    )


def anonymous_ranges(customers: DataFrame, k: int = 5, whole_group: int = WHOLE_GROUP) -> DataFrame:
    """For each person the smallest and greatest value of every date in their group of ``k`` or more.

    One record counts per email, the latest. No group could be cut further along a single
    date. With fewer than ``k`` people nothing is released.
    """
    latest = customers.where("email is not null").groupBy("email").agg(F.max(F.struct(*LATEST)).alias("dates"))
    rows = latest.select(*[F.coalesce(f"dates.{c}", F.lit(NULL)).alias(c) for c in CUSTOMER_DATE_COLUMNS], F.lit("g").alias("part"), F.lit(False).alias("final"))
    rows = saved(rows, "people")
    finished = []
    while True:
        sizes = rows.where("not final").groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        small, large = (rows.where("not final").join(sizes.where(w).select("part"), "part", "left_semi") for w in (f"n <= {whole_group}", f"n > {whole_group}"))
        parts = small.drop("final").groupBy("part").applyInPandas(lambda group: divided(group, k), small.drop("final").schema)
        finished += [rows.where("final").drop("final"), parts]
        if large.isEmpty():
            break
        rows = saved(halved(large, k), "people")
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)
    ranges = groups.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{end}") for c in CUSTOMER_DATE_COLUMNS for f, end in ((F.min, "from"), (F.max, "to"))]
    ).where(F.col("n") >= k)
    block = ranges.withColumn("block", F.explode(F.expr(f"sequence(0, (n - 1) div {BLOCK})")))
    people = block.withColumn("person", F.explode(F.expr(f"sequence(1, least({BLOCK}, n - block * {BLOCK}))")))
    return people.select(*[F.nullif(F.col(f"{c}_{end}"), F.lit(NULL)).alias(f"{c}_{end}") for c in CUSTOMER_DATE_COLUMNS for end in ("from", "to")])


def assert_anonymous(released: DataFrame, k: int = 5) -> None:
    """Raise if any combination of released values stands in fewer than ``k`` rows."""
    rare = released.groupBy(*released.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < k).count()
    if rare:
        raise ValueError(f"release refused, {rare} combinations of values stand in fewer than {k} rows")


def anonymous_customer_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The curated customers' dates as ranges that at least ``k`` people share; refused if any range were not."""
    released = saved(anonymous_ranges(zone_tables(spark, folder)["customer_curated"], k), "anonymous-customers")
    assert_anonymous(released, k)
    return released
