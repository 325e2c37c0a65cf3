"""Removing personal data and replacing identifiers by keyed tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sensorlake.functions.columns import keyed_token


def drop_fields(df: DataFrame, fields: Sequence[str], strict: bool = True) -> DataFrame:
    """Remove the named columns, keeping every row.

    Names compare exactly. With ``strict`` a name that is not a column raises,
    because Spark's own ``drop`` ignores unknown names (a typo would silently
    keep a column) and resolves names without regard to case.
    """
    missing = [f for f in fields if f not in df.columns]
    if strict and missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    drop = set(fields)
    return df.select(*[df[c] for c in df.columns if c not in drop])


def deidentify(
    df: DataFrame,
    drop: Sequence[str],
    tokenize: Mapping[str, str] | None = None,
    secret: str | None = None,
) -> DataFrame:
    """A release copy: ``drop`` removed and each ``tokenize`` column replaced in place.

    ``tokenize`` maps a column to the name of its token column; the token is the
    hex SHA-256 of ``secret`` followed by the value (see ``keyed_token``). Every
    listed column must exist, or the copy is refused. Tokens are pseudonyms: the
    same value always gives the same token, so they do not make data anonymous.
    """
    tokenize = dict(tokenize or {})
    missing = [c for c in list(drop) + list(tokenize) if c not in df.columns]
    if missing:
        raise ValueError(f"refusing to release: personal columns missing from input: {missing}")
    if tokenize and not secret:
        raise ValueError("a secret is needed to tokenize columns")
    out = []
    for c in df.columns:
        if c in tokenize:
            out.append(keyed_token(secret, df[c]).alias(tokenize[c]))
        elif c not in drop:
            out.append(df[c])
    return df.select(*out)
