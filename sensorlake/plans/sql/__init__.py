"""Oracle SQL for jobs whose result plain SQL can state, one file per job.

Each ``<job>.sql`` reads views named after the landing tables (customer_landing,
accelerometer_landing, step_trainer_landing, landing_lines) and is written for
DuckDB, so tests can compare a Spark job with an independent engine.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
