"""Approximate figures within their bounds, and ad-hoc SQL with parameters."""

from __future__ import annotations

import collections
import datetime as dt

from postlens.plans import reports, warehouse


def within_bounds(values, q, found, slack=0.01):
    """Whether ``found`` is one of ``values`` whose rank is ``q`` but for ``slack``."""
    n = len(values)
    return found in values and sum(v <= found for v in values) >= (q - slack) * n and sum(v < found for v in values) <= (q + slack) * n


def test_quantiles_are_values_of_about_the_right_rank(spark, medium):
    posts = reports.raw_posts(spark, medium).select("blog_id", "lang", "content").collect()
    per_blog = list(collections.Counter(r.blog_id for r in posts).values())
    got = {r.q: r.posts for r in reports.approx_posts_per_blog_quantiles(spark, medium).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999} and all(within_bounds(per_blog, q, v) for q, v in got.items())

    lengths = collections.defaultdict(list)
    for r in posts:
        if r.content is not None:
            lengths[r.lang or None].append(len(r.content))
    rows = reports.approx_content_length_quantiles(spark, medium).collect()
    assert {r.lang for r in rows} == set(lengths) and len(rows) == 2 * len(lengths)
    assert all(within_bounds(lengths[r.lang], r.q, r.chars) for r in rows)


def test_approximate_top_words_are_the_top_words(spark, medium):
    exact = [(r["word"], r["count"]) for r in reports.top_words(spark, medium).collect()]
    assert [(r["word"], r["count"]) for r in reports.approx_top_words(spark, medium).collect()] == exact


def test_several_statements_share_their_parameters(spark, small):
    name = reports.load_table(spark, small)
    count = "SELECT count(*) AS n FROM IDENTIFIER(:table) WHERE year = :year"
    latest = "SELECT max(date_gmt) AS d FROM IDENTIFIER(:table) WHERE date_gmt < :before"
    results = warehouse.run_sql(spark, [count, latest], {"table": name, "year": 2012, "before": dt.date(2012, 1, 1)})
    dates = [r.date_gmt for r in spark.table(name).collect() if r.date_gmt]
    assert list(results) == [count, latest]
    assert results[count].collect()[0].n == sum(d.year == 2012 for d in dates)
    assert results[latest].collect()[0].d == max(d for d in dates if d < dt.date(2012, 1, 1))
