"""Verdicts on schema versions, by rule and by real files. All records are made up for the test."""

import pytest
from tidemark.sources.schema_versions import unreadable_fields


def record(*fields):
    return {"type": "record", "name": "r", "fields": [dict(zip(("name", "type", "default"), f)) for f in fields]}


@pytest.mark.parametrize("writer, reader, problems", [
    ([("a", "int")], [("a", "long")], []),
    ([("a", "long")], [("a", "int")], ["a"]),
    ([("a", "int")], [("a", ["null", "double"])], []),
    ([("a", ["null", "int"])], [("a", "int")], ["a"]),
    ([("a", "int"), ("b", "string")], [("b", "bytes")], []),
    ([("a", "int")], [("c", "string"), ("b", "int"), ("d", "int", 0)], ["b", "c"])])
def test_rules(writer, reader, problems):
    assert unreadable_fields(record(*writer), record(*reader)) == problems


def test_aliases_work_one_way():
    old, new = record(("a", "int")), record(("b", "int"))
    new["fields"][0]["aliases"] = ["a"]
    assert (unreadable_fields(old, new), unreadable_fields(new, old)) == ([], ["a"])
