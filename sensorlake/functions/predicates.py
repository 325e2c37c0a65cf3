"""Row filters given as Python functions of a record.

Jobs that already hold a Spark ``Column`` predicate should use it directly; the
Python path exists for predicates written against a dict-like record and costs a
round trip through a Python worker for every batch of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def case_insensitive_record_type() -> type:
    """A read-only record type whose keys match whatever their case.

    Null fields are absent, so ``record.get(key, default)`` returns the default
    for them, as a record parsed from JSON without the key would. The class is
    built inside a function so that it travels with the UDF to Python workers
    that do not have this package installed.
    """

    class CaseInsensitiveRecord(Mapping):
        def __init__(self, values: dict[str, Any]):
            self._values = {k.lower(): v for k, v in values.items() if v is not None}

        def __getitem__(self, key: str) -> Any:
            return self._values[key.lower()]

        def __iter__(self):
            return iter(self._values)

        def __len__(self) -> int:
            return len(self._values)

    return CaseInsensitiveRecord


def filter_python_predicate(
    df: DataFrame, predicate: Callable[[Mapping], bool] | Column
) -> DataFrame:
    """Keep the rows for which ``predicate(record)`` is true.

    A ``Column`` predicate is applied natively. A Python function runs in an
    Arrow UDF over the whole row; it sees each row as a read-only mapping whose
    keys match whatever their case. Integers stay exact and NaN is a value.
    """
    if isinstance(predicate, Column):
        return df.filter(predicate)
    record = case_insensitive_record_type()

    @F.arrow_udf(T.BooleanType())
    def keep(rows: pa.Array) -> pa.Array:
        return pa.array([bool(predicate(record(r))) for r in rows.to_pylist()], pa.bool_())

    return df.filter(keep(F.struct(*[df[c] for c in df.columns])))
