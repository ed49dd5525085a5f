"""Reloading the posts table, exports with further fields, and the search index."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from postlens.operators import undated
from postlens.operators.keys import DuplicateKeyError
from postlens.plans import reports, search
from postlens.plans.workspace import fresh_path, fresh_table_name
from postlens.sources.schema import POST_SCHEMA


def test_search_reads_only_the_slots_of_its_words(spark, small):
    index, folder = fresh_table_name("index"), fresh_path(spark, "index")
    search.write_index(reports.raw_posts(spark, small), index, folder)
    found = search.search_posts(spark, index, ["the", "the", "no-such-word-anywhere", " "])
    assert {r.search for r in found.collect()} <= {"the"}
    scans = [s for s in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in s and "word#" in s]
    assert scans and all("PartitionFilters: [slot#" in s for s in scans)
    assert search.search_posts(spark, index, [" "]).count() == 0
    assert glob.glob(f"{folder.removeprefix('file:')}/words/slot=*")


def test_undated_posts_of_a_blog_in_many_parts(spark):
    """One blog, spread over several tasks, with long runs of undated posts."""
    posts = spark.range(4000).select(
        F.lit(1).cast("bigint").alias("blog_id"), F.col("id").alias("post_id"),
        F.when(F.col("id") % 1500 == 700, F.concat(F.lit("20"), F.lpad((F.col("id") / 1500).cast("int") + 10, 2, "0"), F.lit("-01-01"))).alias("date_gmt"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.post_id: (r.after_ts and r.after_ts.year, r.before_ts and r.before_ts.year, r.year) for r in undated.undated_post_years(posts).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 3997
    assert got[0] == (None, 2010, None) and got[701] == got[2199] == (2010, 2011, None) and got[3999] == (2012, None, None)


def test_no_posts(spark):
    none = spark.createDataFrame([], POST_SCHEMA)
    assert undated.undated_post_years(none).count() == 0
    index = fresh_table_name("index")
    search.write_index(none, index, fresh_path(spark, "index"))
    assert search.search_posts(spark, index, ["night bus"]).count() == 0
