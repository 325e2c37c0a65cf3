"""Fields and types of made-up landed lines, some of them deliberately broken."""

import datetime as dt

from sensorlake.plans import discovery
from sensorlake.schemas import LANDED_LINE_COLUMNS, ddl


def test_fields_of_one_line():
    fields = discovery.fields_of
    assert fields('{"A": 1, "a": 2, "b": 1.0, "c": 1e3, "d": "x", "e": null, "f": {"g": 1}, "h": [1], "i": true}') == {
        ("a", "integer"), ("b", "fraction"), ("c", "fraction"), ("d", "string"), ("f", "object"), ("h", "array"), ("i", "boolean"),
    }
    assert fields(' {"n": -123456789012345678901234567890}\r\n') == {("n", "integer")} and fields("{}") == set()
    for bad in (None, "", " ", "[]", "1", "null", '{"a": NaN}', '{"a": 1', '{"a": 1} {"b": 2}', "{'a': 1}", '{"a": 01}', "[" * 100_000):
        assert fields(bad) is None, bad


def test_history(spark):
    at = lambda day: dt.datetime(2025, 1, day, 23, 59, tzinfo=dt.timezone.utc)
    lines = [(1, '{"X": 1}'), (1, '{"x": 2, "X": 3, "y": null}'), (2, '{"x": "n/a", "y": 1}'), (3, '{"x": 1, "y": 1.5}'), (3, "broken"), (1, "{")]
    rows = [(k, "customer", "f", k, at(day), line) for k, (day, line) in enumerate(lines)] + [(9, "step_trainer", "g", 1, at(5), '{"x": 1}')]
    found = {tuple(r) for r in discovery.schema_history(spark.createDataFrame(rows, ddl(LANDED_LINE_COLUMNS))).collect()}
    day = lambda d: dt.date(2025, 1, d)
    assert found == {
        ("customer", "x", "integer", 3, day(1), day(3), "start"), ("customer", "x", "string", 1, day(2), day(2), "new_type"),
        ("customer", "y", "integer", 1, day(2), day(2), "new_field"), ("customer", "y", "fraction", 1, day(3), day(3), "new_type"),
        ("step_trainer", "x", "integer", 1, day(5), day(5), "start"),
    }
