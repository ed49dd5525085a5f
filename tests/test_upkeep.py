"""Upkeep of the posts table: erasures, merged files and stops in between."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from postlens.plans import jobs, reports
from postlens.plans.workspace import fresh_path, fresh_table_name
from postlens.sources import table
from postlens.sources.schema import TABLE_COLUMNS
from tests.rows import assert_rows_equal


def _rows(spark, name):
    return [tuple(r) for r in spark.table(name).select(*TABLE_COLUMNS).collect()]


def _by_path(spark, name):
    """The table's rows found by reading its folder, not by asking the table."""
    return [tuple(r) for r in spark.read.schema(spark.table(name).schema).parquet(jobs.table_folder(spark, name)).select(*TABLE_COLUMNS).collect()]


def _files(spark, name):
    """Data files in the table's folder by their partition, wherever they lie."""
    root = jobs.table_folder(spark, name).removeprefix("file:")
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet"))


def _stop(monkeypatch, spark, text):
    """Make the run stop at the first SQL statement that holds ``text``."""
    real = type(spark).sql

    def stopping(self, query, *args, **kwargs):
        if text in query:
            raise KeyboardInterrupt(text)
        return real(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)


def _fragmented(spark, base_dir):
    name, path = fresh_table_name("posts"), fresh_path(spark, "posts")
    rows = table.table_rows_from_raw(reports.raw_posts(spark, base_dir))
    for k in range(3):
        table.write_posts_table(rows.where(F.abs("post_id") % 3 == k), name, mode="append", path=path)
    return name


def test_a_merge_leaves_only_current_files(spark, small):
    name = reports.load_table(spark, small)
    deliveries = reports.read_table_file(spark, small, "post_updates")
    merged = [tuple(r) for r in jobs.upsert_deliveries(spark, name, deliveries.where("batch_id <= 12")).select(*TABLE_COLUMNS).collect()]
    assert_rows_equal(_by_path(spark, name), merged)
    assert not any(f.startswith("_merged") for f in _files(spark, name))
