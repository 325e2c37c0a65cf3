"""What landed files really hold: fields, types and when each first came."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import epoch_ms_date, landed_ms
from sensorlake.sources import tables


class Members(list):
    """The keys and values of a JSON object."""


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are not converted, only told apart, so their size doesn't matter.
READER = json.JSONDecoder(
    object_pairs_hook=Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=refuse
)


def kind(value: Any) -> str | None:
    kinds = {bool: "boolean", int: "integer", float: "fraction", str: "string", Members: "object", list: "array"}
    return kinds.get(type(value))


def fields_of(line: str | None) -> set[tuple[str, str]] | None:
    """The lower-case keys of a JSON object with the types of their values; None if ``line`` isn't one object."""
    try:
        value = READER.decode((line or "").strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    return {(k.lower(), t) for k, v in value if (t := kind(v))} if isinstance(value, Members) else None


def schema_history(lines: DataFrame) -> DataFrame:
    """For each source, field and type: the lines that hold it, the first and last day, and what was new about it.

    Lines that are no valid JSON object are left out, and null values don't count.
    """

    def found(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, day, line in zip(batch["source"], batch["day"], batch["line"], strict=True):
                fields = fields_of(line)
                if fields is not None:
                    rows += [(source, day, None, None), *((source, day, *f) for f in fields)]
            yield pd.DataFrame(rows, columns=["source", "day", "field", "json_type"])

    dated = lines.select("source", epoch_ms_date(landed_ms(F.col("landed_at"))).alias("day"), "line")
    seen = dated.mapInPandas(found, "source string, day date, field string, json_type string").groupBy("source", "field", "json_type").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    starts, earlier = (F.min("first_day").over(Window.partitionBy(*keys)) for keys in (["source"], ["source", "field"]))
    change = F.when(F.col("first_day") == starts, "start").when(earlier < F.col("first_day"), "new_type").otherwise("new_field")
    return seen.withColumn("change", change).where("field is not null")


def landing_schema_history(spark: SparkSession, folder: str) -> DataFrame:
    return schema_history(tables.landing_lines(spark, folder))
