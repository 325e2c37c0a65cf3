"""Scalar column helpers.

Every helper returns a built-in Spark expression, so it stays inside whole-stage
code generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
FIRST_DAY, LAST_DAY = -719_162, 2_932_896  # 0001-01-01 and 9999-12-31, from 1970-01-01


def consents(consent: Column) -> Column:
    """True when a research consent date is set: not null and not 0.

    Negative dates count as consent. Written as a plain comparison so the
    predicate is pushed into the Parquet scan (``!=`` drops nulls by itself).
    """
    return consent != F.lit(0)


def withholds(consent: Column) -> Column:
    """True when consent is null or 0 (the complement of :func:`consents`)."""
    return consent.isNull() | (consent == F.lit(0))


def epoch_ms_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; null for null and for times outside the years 1 to 9999."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).cast("int"))


def floor_to(value: Column, width: int) -> Column:
    """``value`` minus its non-negative remainder modulo ``width``."""
    return value - F.pmod(value, F.lit(width).cast("bigint"))


def magnitude(x: Column, y: Column, z: Column) -> Column:
    """Length of an acceleration vector, in double."""
    xd, yd, zd = (c.cast("double") for c in (x, y, z))
    return F.sqrt(xd * xd + yd * yd + zd * zd)


def finite_axes(x: Column, y: Column, z: Column) -> Column:
    """All three axes non-null and not NaN."""
    return F.coalesce(~(F.isnan(x) | F.isnan(y) | F.isnan(z)), F.lit(False)) & (
        x.isNotNull() & y.isNotNull() & z.isNotNull()
    )


def keyed_token(secret: str, value: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of ``secret`` followed by ``value``.

    Null values give null. The secret is a literal in the plan, so plans and
    event logs of release jobs are as sensitive as the secret itself.
    """
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(secret), value), 256))


def landed_ms(landed_at: Column) -> Column:
    """Epoch milliseconds of a landing timestamp."""
    return F.unix_millis(landed_at.cast("timestamp"))
