"""The library and its tests stand alone: they import neither the entry module nor _checks."""

import re
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)


def test_no_imports_of_entry_or_checks():
    for folder in ("sensorlake", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not FORBIDDEN.search(path.read_text()), path
