"""Readers and the period filter on files and tables the tests write."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from postlens.plans import reports, warehouse
from postlens.plans.workspace import fresh_path
from postlens.sources import table, text


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def test_text_reader_strips_line_endings_and_names_files(spark):
    folder = fresh_path(spark, "texts").removeprefix("file:")
    os.makedirs(os.path.join(folder, "a"), exist_ok=True)
    with open(os.path.join(folder, "a", "one.txt"), "wb") as fh:
        fh.write(b"first\r\nsecond\rthird\n\nlast")
    got = sorted(tuple(r) for r in text.read_text_files(spark, folder).collect())
    assert got == sorted([("a/one.txt", v) for v in ["first", "second", "third", "", "last"]])


def test_period_across_new_year_reads_both_years_only(spark, small):
    name = reports.load_table(spark, small)
    loaded = table.read_table(spark, name)
    df = warehouse.in_period(loaded, dt.date(2011, 12, 15), dt.date(2012, 1, 15))
    years = {f.split("year=")[1].split("/")[0] for f in df.inputFiles()}
    assert years <= {"2011", "2012"} and years
    clean = reports.cleaned(spark, small)
    want = clean.where("date_gmt BETWEEN DATE'2011-12-15' AND DATE'2012-01-15'").count()
    assert df.count() == want
