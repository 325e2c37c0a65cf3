"""Strict, case-insensitive parsing of landed JSON lines.

Landing files are JSON lines written by several writers that spell keys in
different cases (``timeStamp``, ``TIMESTAMP``, ``Timestamp``). Spark's JSON
reader matches keys by exact case and, when it cannot convert a value, quietly
yields null. Here each line is parsed into a ``VARIANT`` (strict JSON grammar),
its keys are lower-cased, and every column checks the JSON kind of its value
before extracting it. All of it is built-in SQL, evaluated on the executors.

A line is *blank* when it is empty or white space only; blank lines are skipped.
A line is *bad* when it is not one JSON object, has two keys equal ignoring case,
or gives a column a non-null value of the wrong kind: a string for a number, a
number for a string, a fraction for an integer, or an integer outside the
column's range. Unknown keys are ignored; absent keys and JSON null give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.schemas import SOURCE_COLUMNS, SOURCE_EVENT_TIME
from sensorlake.workspace import saved

_INT_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_NUMBER_KINDS = f"{{kind}} IN {_INT_KINDS} OR {{kind}} IN ('FLOAT', 'DOUBLE') OR {{kind}} LIKE 'DECIMAL%'"

# SQL condition on a field value {val} and its JSON kind {kind} that a column of
# the given type accepts. Integers must be written without a fraction or
# exponent (those parse as DECIMAL or DOUBLE) and fit the column's range.
_KIND_CHECK = {
    "string": "{kind} = 'STRING'",
    "bigint": f"{{kind}} IN {_INT_KINDS}",
    "int": f"{{kind}} IN {_INT_KINDS} AND try_variant_get({{val}}, '$', 'int') IS NOT NULL",
    "float": _NUMBER_KINDS,
    "double": _NUMBER_KINDS,
}

STATUS_BLANK = "blank"
STATUS_GOOD = "good"
STATUS_NOT_OBJECT = "not_a_json_object"
STATUS_DUPLICATE_KEY = "duplicate_key"

_LOWER_KEYS = "transform(map_keys(_object), x -> lower(x))"


def parse_expressions(
    columns: Sequence[tuple[str, str]], line: str = "line"
) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """SQL expressions for the parse, as two lists of ``(alias, expression)``.

    The first list is evaluated in order, each expression seeing the aliases
    before it; it ends with ``status``. The second gives one typed column per
    entry of ``columns`` (null unless the status is good).
    """
    first = [
        ("_blank", f"coalesce(regexp_like({line}, '^(?U)\\\\s*$'), true)"),
        # The variant parser stops after the first complete value and ignores what
        # follows, so the line is parsed inside two wrappers: `[line]` must hold
        # exactly one value and `[line,1]` exactly two ending in 1. Text after the
        # object (a second object, a comma, junk) breaks one of the two.
        ("_one", f"try_variant_get(try_parse_json(concat('[', {line}, ']')), '$', 'array<variant>')"),
        ("_two", f"try_variant_get(try_parse_json(concat('[', {line}, ',1]')), '$', 'array<variant>')"),
        (
            "_object",
            "CASE WHEN array_size(_one) = 1 AND array_size(_two) = 2 "
            "AND try_variant_get(_two[1], '$', 'int') = 1 "
            "THEN try_variant_get(_one[0], '$', 'map<string,variant>') END",
        ),
        (
            "_shape",
            f"CASE WHEN _blank THEN '{STATUS_BLANK}' WHEN _object IS NULL THEN '{STATUS_NOT_OBJECT}' "
            f"WHEN size(array_distinct({_LOWER_KEYS})) < size({_LOWER_KEYS}) THEN '{STATUS_DUPLICATE_KEY}' "
            "ELSE 'object' END",
        ),
        (
            "_fields",
            f"CASE WHEN _shape = 'object' THEN map_from_arrays({_LOWER_KEYS}, map_values(_object)) END",
        ),
    ]
    checks = []
    typed = []
    for name, kind in columns:
        val = f"try_element_at(_fields, '{name.lower()}')"
        accepted = _KIND_CHECK[kind].format(val=val, kind=f"schema_of_variant({val})")
        checks.append(
            f"WHEN NOT ({val} IS NULL OR is_variant_null({val}) OR ({accepted})) THEN 'wrong_type:{name}'"
        )
        typed.append((name, f"CASE WHEN status = '{STATUS_GOOD}' THEN try_variant_get({val}, '$', '{kind}') END"))
    status = f"CASE WHEN _shape <> 'object' THEN _shape {' '.join(checks)} ELSE '{STATUS_GOOD}' END"
    return first + [("status", status)], typed


def parse_landed_lines(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]],
    line: str = "line",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The ``keep`` columns of every input row, with ``status`` and the typed ``columns``.

    ``keep`` defaults to all input columns and must include ``line``.
    """
    first, typed = parse_expressions(columns, line)
    keep = list(lines.columns if keep is None else keep)
    if line not in keep:
        raise ValueError(f"the kept columns must include {line!r}")
    return _evaluated(lines.select(*keep), first, typed)


def _evaluated(lines: DataFrame, first: list[tuple[str, str]], typed: list[tuple[str, str]]) -> DataFrame:
    """``lines`` with ``status`` and the typed columns of :func:`parse_expressions`."""
    keep, staged = lines.columns, lines
    for alias, expr in first:
        staged = staged.withColumn(alias, F.expr(expr))
    staged = staged.select(*keep, "status", *[F.expr(e).alias(a) for a, e in typed])
    # Emit the results through a one-row generator. A later filter on the status
    # then stays above it; pushed below, Spark would substitute the parse into
    # the filter once per use and parse every line many times.
    results = ["status", *[a for a, _ in typed]]
    return staged.select(*keep, F.inline(F.array(F.struct(*results))))


def parse_source(
    lines: DataFrame, source: str, extra_columns: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """The landed lines of ``source`` with ``status`` and the source's typed columns."""
    columns = list(SOURCE_COLUMNS[source]) + list(extra_columns)
    return parse_landed_lines(
        lines.where(F.col("source") == source),
        columns,
        keep=["line_id", "source", "path", "line_number", "landed_at", "line"],
    )


def split_parsed(
    parsed: DataFrame, source: str, extra_columns: Sequence[tuple[str, str]] = ()
) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` from :func:`parse_source` output; blank lines are in neither."""
    names = [n for n, _ in list(SOURCE_COLUMNS[source]) + list(extra_columns)]
    good = parsed.where(F.col("status") == STATUS_GOOD).select("line_id", *names)
    bad = parsed.where(~F.col("status").isin(STATUS_GOOD, STATUS_BLANK)).select(
        "line_id", "source", "path", "line_number", F.col("status").alias("reason")
    )
    return good, bad


def ingest(
    lines: DataFrame, source: str, extra_columns: Sequence[tuple[str, str]] = ()
) -> tuple[DataFrame, DataFrame]:
    """Good and bad lines of one source from a DataFrame of landed lines.

    ``lines`` has the landed-line columns (line_id, source, path, line_number,
    landed_at, line). Returns ``(good, bad)``: good is ``line_id`` plus the typed
    columns of the source (and ``extra_columns``); bad is ``line_id, source, path,
    line_number, reason``. Blank lines are in neither.
    """
    return split_parsed(parse_source(lines, source, extra_columns), source, extra_columns)


def parse_all_sources(lines: DataFrame) -> DataFrame:
    """Every landed line of every source with ``status`` and its event time.

    ``event_time`` is the good line's timestamp, sensorreadingtime or
    lastupdatedate by source (null for bad or blank lines).
    """
    statuses, times = [], []
    for source, columns in SOURCE_COLUMNS.items():
        (*shape, (_, status)), typed = parse_expressions(columns)
        statuses.append(f"WHEN '{source}' THEN {status}")
        times.append(f"WHEN '{source}' THEN CAST({dict(typed)[SOURCE_EVENT_TIME[source]]} AS BIGINT)")
    known = lines.where(F.col("source").isin(*SOURCE_COLUMNS))
    return _evaluated(
        known.select("line_id", "source", "path", "line_number", "landed_at", "line"),
        [*shape, ("status", f"CASE source {' '.join(statuses)} END")],
        [("event_time", f"CASE source {' '.join(times)} END")],
    )


def strict_load(lines: DataFrame, source: str) -> DataFrame:
    """The good rows of ``source``, or an error naming a bad line if there is one."""
    good, bad = ingest(lines, source)
    first = bad.select("path", "line_number", "reason").limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(
            f"strict load of {source} refused: {row['path']} line {row['line_number']}: {row['reason']}"
        )
    return good


def read_landed_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Landed-line rows from the JSON-lines files under ``folder`` and its subfolders.

    Large files are split over tasks. Each stretch of a file numbers its own lines;
    the stretches' line counts, summed up, then give the numbers within the file.
    ``landed_at`` is the file's modification time and ``line_id`` a 64-bit hash of
    path and line number.
    """
    lines = saved(
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("_stretch"),
            F.monotonically_increasing_id().alias("_at"),  # lines of a stretch follow each other in one task
            F.regexp_replace("value", "\r$", "").alias("line"),
        ),
        "landed-lines",
    )
    in_file = Window.partitionBy("path").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = lines.groupBy("path", "_stretch").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "path", "_stretch", (F.coalesce(F.sum("_n").over(in_file), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    number = F.col("_at") + F.col("_shift")
    return lines.join(stretches, ["path", "_stretch"]).select(
        F.xxhash64("path", number).alias("line_id"),
        F.lit(source).alias("source"),
        "path",
        (number + 1).cast("int").alias("line_number"),
        "landed_at",
        "line",
    )


def register_landed_table(
    spark: SparkSession, database: str, table: str, folder: str, source: str
) -> str:
    """Register ``database.table`` as a typed view over the JSON files in ``folder``.

    The raw lines are a ``USING text`` table (``<table>_lines``) over the folder
    and its subfolders; the view applies the case-insensitive parse and keeps the
    good lines. Re-registering replaces the view and keeps the raw table.
    """
    columns = SOURCE_COLUMNS[source]
    first, typed = parse_expressions(columns, "line")
    raw = f"{database}.{table}_lines"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {raw} USING text "
        f"OPTIONS (path '{folder}', recursiveFileLookup 'true')"
    )
    inner = "SELECT value AS line FROM " + raw
    for alias, expr in first:
        inner = f"SELECT *, {expr} AS {alias} FROM ({inner})"
    select = ", ".join(f"{expr} AS `{alias}`" for alias, expr in typed)
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{table} AS "
        f"SELECT {select} FROM ({inner}) WHERE status = 'good'"
    )
    return f"{database}.{table}"
