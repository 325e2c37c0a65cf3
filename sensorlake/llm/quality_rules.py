"""Quality rules for documents, with the record of their host taken into account.

Measures and rules are built-in functions over one document. Failures are then
summed by host (the ``source`` column), each host's rate is shrunk towards the
rate of all hosts by a beta prior fitted to the hosts, and the verdict joins back: the worse the
record, the less a document may exceed the strict limits. Clear failures go on any host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WORD = "([^\\x20\\x09-\\x0D]+)"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; windows start at each word."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(rows: Column) -> Column:
        same = lambda row, other: F.coalesce(row["h"] == F.get(rows, other)["h"], F.lit(False))
        return F.filter(rows, lambda row, k: same(row, k - 1) | same(row, k + 1))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    starts = F.array_sort(F.transform(let(ordered, twice), lambda row: row["i"]))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(starts, covered))


def measures(text: Column) -> Column:
    """A struct of the MEASURES of a text; a null text has no words.

    word_chars: characters in words. n_dup_lines: lines with a word that equal an
    earlier line. n_repeat_words: words in five-word windows found twice or more.
    """
    text = F.coalesce(text, F.lit(""))

    def from_words(words: Column) -> Column:
        n = F.size(words)
        windows = F.when(
            n > WINDOW,
            F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
        ).otherwise(F.array().cast("array<bigint>"))
        return F.struct(n.alias("n"), let(windows, repeated_words).alias("repeat"))

    def from_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    counted = let(F.regexp_extract_all(text, F.lit(WORD)), from_words)
    return let(
        counted,
        lambda c: F.struct(
            c["n"].cast("long").alias("n_words"),
            F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, from_lines).cast("long").alias("n_dup_lines"),
            c["repeat"].cast("long").alias("n_repeat_words"),
        ),
    )


def excess(m: Column) -> Column:
    """How far measures exceed the strict limits: over 0 a rule fails, from 1 the failure is clear on any host.

    Strict and clear limits: mean word length 20 and 40, or 2 and 1.5; symbols a word
    0.1 and 0.3; repeated lines 9 and 29. The worst rule counts.
    """
    words = F.greatest(m["n_words"], F.lit(1))
    mean = m["word_chars"] / words
    return F.greatest(
        (mean - 20) / 20, (2 - mean) / 0.5, (m["n_symbols"] * 10 - m["n_words"]) / (words * 2), (m["n_dup_lines"] - 9) / 20
    )


def failed(m: Column) -> Column:
    """The rules that hold on every host: ten words at least, a fifth of them repeated at most."""
    return (m["n_words"] < 10) | (m["n_repeat_words"] * 100 > m["n_words"] * 20)


def host_verdicts(rated: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """``(host, rate, bad_host, leeway)`` from rows of ``host`` and ``fails``.

    The prior is a beta distribution with the mean of all documents and the variance of the
    hosts' rates beyond what chance adds to them, so hosts with few documents stay near the
    mean. Hosts with one document tell nothing about that variance.
    A null host counts as a host of its own. ``leeway`` is the excess that documents of
    the host may have: near 1 without failures, less with each, and 0 from ``worst_rate``.
    """
    hosts = rated.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("fails").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    noise = F.try_divide(rate * (1 - rate), F.col("n") - 1)  # what chance alone adds to a host's rate
    whole = hosts.agg(F.try_divide(F.sum("bad"), F.sum("n")).alias("mean")).first()
    mean = whole.mean or 0.0
    several = F.when(F.col("n") > 1, F.lit(1))
    seen = hosts.agg(F.avg(several * (rate - mean) * (rate - mean)).alias("var"), F.avg(several * noise).alias("noise")).first()
    between = max((seen.var or 0.0) - (seen.noise or 0.0), 1e-9)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("bad") + mean * weight) / (F.col("n") + weight)
    leeway = F.when(F.col("bad_host"), 0.0).otherwise(1 - F.col("rate") / max(worst_rate, 1e-9))
    rated_hosts = hosts.select("host", shrunk.alias("rate"), (shrunk > worst_rate).alias("bad_host"))
    return rated_hosts.withColumn("leeway", leeway)


def too_far(beyond: Column, leeway: Column) -> Column:
    """Whether a document with this excess goes; one within the strict limits never does."""
    return (beyond > 0) & ((beyond >= 1) | (beyond > leeway))


def rate_documents(documents: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, the host's ``rate`` and ``kept`` of each row.

    Kept: documents that pass the common rules and exceed the strict limits by no more
    than the leeway of their host, which is none where its shrunk rate of failures is
    over ``worst_rate``. Repeated rows are judged each; an empty table gives an empty result.
    """
    m = F.col("m")
    measured = documents.select("doc_id", F.col("source").alias("host"), measures(F.col("text")).alias("m"))
    rated = saved(
        measured.select("doc_id", "host", "m.*", failed(m).alias("base_failed"), excess(m).alias("excess")), "rated"
    )
    hosts = host_verdicts(rated.select("host", (F.col("base_failed") | (F.col("excess") > 0)).alias("fails")), worst_rate)
    joined = rated.join(hosts.withColumnRenamed("host", "of_host"), F.col("host").eqNullSafe(F.col("of_host")), "left")
    kept = ~F.col("base_failed") & ~too_far(F.col("excess"), F.col("leeway"))
    return joined.select("doc_id", *MEASURES, "base_failed", kept.alias("kept"), F.col("rate").alias("host_fail_rate"))


def keep_good_documents(documents: DataFrame, worst_rate: float = 0.5, broadcast_hosts: int = 100_000) -> DataFrame:
    """The rows of ``documents`` that ``rate_documents`` keeps, with all their columns.

    The hosts' leeways go to every task if there are at most ``broadcast_hosts`` of them;
    more are joined by shuffling.
    """
    rated = saved(
        documents.select(
            F.struct(*documents.columns).alias("row"), F.col("source").alias("host"), measures(F.col("text")).alias("m")
        ).select("row", F.struct("host", failed(F.col("m")).alias("base"), excess(F.col("m")).alias("excess")).alias("rating")),
        "rated-documents",
    )
    fails = F.col("rating.base") | (F.col("rating.excess") > 0)
    hosts = host_verdicts(rated.select("rating.host", fails.alias("fails")), worst_rate)
    leeways = saved(hosts.select(F.col("host").alias("of_host"), "leeway"), "host-leeways")
    good = rated.where(~F.col("rating.base"))
    if leeways.limit(broadcast_hosts + 1).count() <= broadcast_hosts:
        leeways = F.broadcast(leeways)
    goes = F.col("rating.host").eqNullSafe(F.col("of_host")) & too_far(F.col("rating.excess"), F.col("leeway"))
    return good.join(leeways, goes, "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return rate_documents(read_table(spark, folder, "documents"))
