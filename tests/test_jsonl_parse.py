"""Typed parsing of export lines against Python's json module."""

from __future__ import annotations

import collections
import json

import pytest
from postlens.plans import reports
from postlens.sources.schema import POST_SCHEMA
from pyspark.sql import types as T


def _reject_constant(name):
    raise ValueError(name)


def _expected(line: str):
    text = line.strip()
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return True, {}
    if not isinstance(obj, dict):
        return True, {}
    out = {}
    for field in POST_SCHEMA.fields:
        v = obj.get(field.name)
        if isinstance(field.dataType, T.StringType):
            out[field.name] = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
        elif isinstance(field.dataType, T.ArrayType):
            ok = isinstance(v, list) and all(x is None or (isinstance(x, int) and not isinstance(x, bool)) for x in v)
            out[field.name] = v if ok else None
        else:
            out[field.name] = v if isinstance(v, int) and not isinstance(v, bool) else None
    return False, out


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_typed_scan_matches_python_json(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    lines = {r.line_id: r.line for r in reports.read_table_file(spark, base_dir, "post_lines").collect()}
    got = {r.line_id: r for r in reports.jsonl_typed_scan(spark, base_dir).collect()}
    assert set(got) == {k for k, v in lines.items() if v.strip()}
    for line_id, row in got.items():
        malformed, fields = _expected(lines[line_id])
        assert row.malformed == malformed, lines[line_id][:200]
        for name in POST_SCHEMA.fieldNames():
            assert row[name] == fields.get(name), (name, lines[line_id][:200])
