"""Physical plans: folders pruned, columns pruned, no Python in the hot path."""

from __future__ import annotations

import pytest

from postlens.operators import approx, engagement
from postlens.plans import reports, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "mean_posts_per_blog_per_year",
        "non_author_like_share",
        "non_author_like_share_by_lang",
        "blog_like_summary",
        "word_counts",
        "top_words_per_year",
        "latest_post_versions",
        "received_per_batch",
        "clean_posts",
        "jsonl_typed_scan",
    ],
)
def test_reports_stay_in_the_jvm(spark, small, name):
    plan = executed_plan(getattr(reports, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_yearly_mean_reads_only_two_columns(spark, small):
    plan = executed_plan(reports.mean_posts_per_blog_per_year(spark, small))
    assert "ReadSchema: struct<blog_id:bigint,date_gmt:string>" in plan


def test_like_share_needs_a_single_shuffle_on_the_user(spark, small):
    plan = executed_plan(reports.non_author_like_share(spark, small))
    assert "Join" not in plan
    assert "partial_sum" in plan


def test_table_queries_read_only_matching_folders(spark, small):
    name = reports.load_table(spark, small)
    total = spark.table(name).inputFiles()
    results = warehouse.sample_query_results(spark, name)
    for query, years in (("posts_by_language_2010", {"2010"}), ("comments_en_january_2012", {"2012"})):
        files = results[query].inputFiles()
        assert files and len(files) < len(total)
        assert {f.split("year=")[1].split("/")[0] for f in files} == years
    assert all("lang=en/" in f for f in results["comments_en_january_2012"].inputFiles())


def test_period_filter_pushes_the_date_into_the_scan(spark, small):
    name = reports.load_table(spark, small)
    df = warehouse.posts_in_period(spark.table(name), "2012-01-01", "2012-01-31", ["en", "es"])
    plan = executed_plan(df)
    assert "PushedFilters: [IsNotNull(date_gmt), GreaterThanOrEqual(date_gmt,2012-01-01)" in plan


def test_approximate_likers_keep_their_error_bound(spark, small):
    posts = reports.raw_posts(spark, small)
    exact = {r.blog_id: r.distinct_likers for r in engagement.blog_like_summary(posts).collect()}
    got = {r.blog_id: r.likers for r in approx.approx_distinct_likers_per_blog(posts).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[b] - n) <= max(2, 0.05 * n) for b, n in exact.items())
