"""Brute-force version of the landed-line rules, written with Python's json module."""

from __future__ import annotations

import json
import math

_INT_RANGE = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def _reject_constant(name):
    raise ValueError(name)


def classify(line: str | None, columns: list[tuple[str, str]]):
    """``("blank"|"bad"|"good", values)`` for one line under the landed-line rules."""
    if line is None or line.strip() == "" and all(ch.isspace() for ch in line):
        return "blank", None
    try:
        pairs = json.loads(line, object_pairs_hook=lambda p: p, parse_constant=_reject_constant)
    except ValueError:
        return "bad", None
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return "bad", None
    lowered = [k.lower() for k, _ in pairs]
    if len(set(lowered)) != len(lowered):
        return "bad", None
    fields = {k.lower(): v for k, v in pairs}
    out = {}
    for name, kind in columns:
        v = fields.get(name.lower())
        if v is None:
            out[name] = None
            continue
        if isinstance(v, list) and v and isinstance(v[0], tuple):
            return "bad", None
        if kind == "string":
            if not isinstance(v, str):
                return "bad", None
        elif kind in ("bigint", "int"):
            if isinstance(v, bool) or not isinstance(v, int):
                return "bad", None
            lo, hi = _INT_RANGE[kind]
            if not lo <= v <= hi:
                return "bad", None
        elif kind in ("float", "double"):
            if isinstance(v, bool) or not isinstance(v, (int, float)) or (
                isinstance(v, float) and math.isnan(v)
            ):
                return "bad", None
            v = float(v)
        out[name] = v
    return "good", out
