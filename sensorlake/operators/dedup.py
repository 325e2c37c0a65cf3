"""Exact and keyed deduplication.

Keyed deduplication picks the latest version with a ``max`` over a struct whose
leading fields are the ordering columns. That is an ordinary aggregate, so Spark
combines it map-side before the shuffle and a key with very many versions never
has to be sorted in one task, as a ranking window would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row; null equals null and NaN equals NaN."""
    return df.dropDuplicates()


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """One row per non-null key: the row greatest in ``order_by`` (nulls lowest).

    Remaining ties are settled by the other columns in table order, so the
    choice is deterministic. Rows with a null key part are dropped; see
    :func:`dedup_by_key` to pass them through.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest]).alias("_v")
    not_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        not_null = term if not_null is None else not_null & term
    best = df.where(not_null).groupBy(*keys).agg(F.max(packed).alias("_v"))
    return best.select(*[F.col(k) if k in keys else F.col("_v." + k).alias(k) for k in df.columns])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """:func:`latest_by_key`, with rows whose key has a null part kept unchanged."""
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    return latest_by_key(df, keys, order_by).unionByName(df.where(any_null))


def latest_customer_versions(customers: DataFrame) -> DataFrame:
    """Latest record per serial: greatest lastupdatedate, then greatest consent date."""
    return latest_by_key(customers, ["serialnumber"], ["lastupdatedate", "sharewithresearchasofdate"])


def dedup_customers(customers: DataFrame) -> DataFrame:
    """One record per serial number (its latest version); null serials pass through."""
    return dedup_by_key(customers, ["serialnumber"], ["lastupdatedate", "sharewithresearchasofdate"])


def dedup_device_readings(step: DataFrame) -> DataFrame:
    """One reading per (serialnumber, sensorreadingtime), with the smallest distance.

    Rows with a null serial or time pass through unchanged.
    """
    keyed = (
        step.where(F.col("serialnumber").isNotNull() & F.col("sensorreadingtime").isNotNull())
        .groupBy("sensorreadingtime", "serialnumber")
        .agg(F.min("distancefromobject").alias("distancefromobject"))
    )
    loose = step.where(F.col("serialnumber").isNull() | F.col("sensorreadingtime").isNull())
    return keyed.select(*step.columns).unionByName(loose)
