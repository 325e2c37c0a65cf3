"""Merging landed customer records into the customer table by serial number.

Merge-on-read: each micro-batch appends only its good customer lines, as an
idempotent delta folder ``deltas/batch_id=<n>``. The state's base holds the
latest version of every serial (consenting or not) as of some batch ``m``
(``base=<m>``). The current table is the latest version per serial over the
base and the deltas newer than ``m``; at the end of every run the deltas are
folded into a new base, so a micro-batch costs the size of the batch and the
full table is rewritten once per run. ``customer_trusted`` is the consenting
part, so an update that withdraws consent deletes the customer and a later
consent re-inserts it. Latest-version merging is order-free, so replays and
any split of files into runs give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents
from sensorlake.operators.dedup import latest_customer_versions
from sensorlake.schemas import CONSENT, CUSTOMER_COLUMNS, names
from sensorlake.sources.catalog import BATCH_COLUMN, DEFAULT_DATABASE, publish_rows, write_batch
from sensorlake.sources.landed_json import STATUS_BLANK, STATUS_GOOD, parse_landed_lines
from sensorlake.streaming.feeds import each_batch_once, landed_line_stream, run_available

LINE_KEEP = ["line_id", "source", "path", "line_number", "landed_at", "line"]
INITIAL_BASE = -1


def _base(state: str, n: int) -> str:
    return f"{state.rstrip('/')}/base={n}"


def _deltas(state: str) -> str:
    return f"{state.rstrip('/')}/deltas"


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest version per non-null serial over the current state and new records."""
    cols = names(CUSTOMER_COLUMNS)
    return latest_customer_versions(current.select(*cols).unionByName(incoming.select(*cols)))


def upsert_customers(
    spark: SparkSession,
    customers: DataFrame,
    feed: str,
    root: str,
    state: str,
    bad: str,
    checkpoint: str,
    max_files_per_trigger: int = 16,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Apply landed customer lines to the customer state and save the consenting customers.

    They become the lake's ``customer_trusted`` table, which is returned.
    """
    if not _complete(spark, state, "base="):
        latest_customer_versions(customers.select(*names(CUSTOMER_COLUMNS))).write.mode("overwrite").parquet(
            _base(state, INITIAL_BASE)
        )

    lines = landed_line_stream(spark, feed, max_files_per_trigger).where(F.col("source") == "customer")
    parsed = parse_landed_lines(lines, CUSTOMER_COLUMNS, keep=LINE_KEEP)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("status") == STATUS_GOOD).select(*names(CUSTOMER_COLUMNS))
        write_batch(good, _deltas(state), batch_id)
        rejected = batch.where(~F.col("status").isin(STATUS_GOOD, STATUS_BLANK)).select(
            "line_id", "source", "path", "line_number", F.col("status").alias("reason")
        )
        write_batch(rejected, bad, batch_id)

    run_available(parsed, each_batch_once(handle), checkpoint)
    compact(spark, state)
    return publish_rows(trusted_customers(spark, state), root, "customer_trusted", database)


def current_versions(spark: SparkSession, state: str) -> DataFrame:
    """Latest version per serial over the newest base and the deltas after it."""
    base_n = max(_complete(spark, state, "base="), default=INITIAL_BASE)
    base = spark.read.parquet(_base(state, base_n))
    if not _complete(spark, _deltas(state), f"{BATCH_COLUMN}="):
        return base.select(*names(CUSTOMER_COLUMNS))
    newer = spark.read.parquet(_deltas(state)).where(F.col(BATCH_COLUMN) > base_n)
    return merge_latest(base, newer)


def compact(spark: SparkSession, state: str) -> None:
    """Fold the deltas into a new base ``base=<newest batch>`` if there are newer ones."""
    base_n = max(_complete(spark, state, "base="), default=INITIAL_BASE)
    newest = max(_complete(spark, _deltas(state), f"{BATCH_COLUMN}="), default=INITIAL_BASE)
    if newest > base_n:
        current_versions(spark, state).write.mode("overwrite").parquet(_base(state, newest))


def trusted_customers(spark: SparkSession, state: str) -> DataFrame:
    """The consenting latest versions: the customer_trusted table."""
    latest = current_versions(spark, state)
    return latest.where(consents(F.col(CONSENT))).select(*names(CUSTOMER_COLUMNS))


def _complete(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the ``<prefix><n>`` subfolders of ``folder`` that finished writing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(prefix):]))
    return sorted(found)
