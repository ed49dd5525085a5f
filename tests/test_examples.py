"""Small hand-built inputs with known answers, including NULLs, repeats, empty
input and dirty text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions import coerce_int, join_ids, parse_publish_time
from postlens.operators import activity, engagement, keys, prepare, sampling, words
from postlens.plans import warehouse
from tests.rows import assert_rows_equal


def test_group_size_distribution_example(spark):
    df = spark.createDataFrame([(1, "A"), (1, "B"), (1, "C"), (2, "A"), (2, "B"), (3, "C")], "id int, letter string")
    row = activity.group_size_distribution(df, "id").collect()[0]
    assert (row.n_groups, row.mean, row.stddev, row["min"], row["max"]) == (3, 2.0, 1.0, 1, 3)


def test_describe_distribution_text_form(spark):
    df = spark.createDataFrame([(1, "A"), (1, "B"), (1, "C"), (2, "A"), (2, "B"), (3, "C")], "id int, letter string")
    out = activity.describe_distribution(activity.group_size_distribution(df, "id"), "sizes").collect()
    assert [(r.summary, r.sizes) for r in out] == [("count", "3"), ("mean", "2.0"), ("stddev", "1.0"), ("min", "1"), ("max", "3")]


def test_distribution_of_one_group_and_of_nothing(spark):
    one = spark.createDataFrame([(1,), (1,)], "id int")
    row = activity.group_size_distribution(one, "id").collect()[0]
    assert row.n_groups == 1 and row.stddev is None
    empty = spark.createDataFrame([], "id int")
    row = activity.group_size_distribution(empty, "id").collect()[0]
    assert tuple(row) == (0, None, None, None, None)


def test_null_key_is_a_group(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "id int")
    row = activity.group_size_distribution(df, "id").collect()[0]
    assert row.n_groups == 2 and row["max"] == 2


def test_mean_posts_per_blog_per_year_example(spark):
    df = spark.createDataFrame([(1, 2020), (1, 2020), (1, 2021), (2, 2021), (2, 2021), (3, 2022)], "blog_id int, year int")
    rows = activity.mean_posts_per_blog_per_year(df).collect()
    assert [(r.year, r.mean_posts_per_blog_per_year) for r in rows] == [(2022, 1.0), (2021, 1.5), (2020, 2.0)]


def test_latest_years_keeps_largest_years_and_puts_null_last(spark):
    data = [(b, y) for b, y in enumerate(range(2008, 2020))] + [(99, None)]
    df = spark.createDataFrame(data, "blog_id int, year int")
    rows = activity.latest_years(activity.mean_posts_per_blog_per_year(df), 10).collect()
    assert [r.year for r in rows] == list(range(2019, 2009, -1))
    few = spark.createDataFrame([(1, 2010), (2, None)], "blog_id int, year int")
    assert [r.year for r in activity.latest_years(activity.mean_posts_per_blog_per_year(few), 10).collect()] == [2010, None]


def test_keys_same_post_in_two_blogs_is_fine(spark):
    df = spark.createDataFrame([(7, 42, "4"), (9, 42, "15")], "blog_id bigint, post_id bigint, comment_count string")
    out = prepare.clean_posts(df).collect()
    assert sorted(r.comment_count for r in out) == [4, 15]
    assert dict(prepare.clean_posts(df).dtypes)["comment_count"] == "int"


def test_duplicate_keys_raise_naming_the_key(spark):
    df = spark.createDataFrame(
        [(5, 8, 0), (6, 8, 2), (5, 8, 7)], "blog_id bigint, post_id bigint, comment_count int"
    )
    with pytest.raises(keys.DuplicateKeyError, match="blog_id, post_id"):
        prepare.clean_posts(df)


def test_null_keys_are_duplicates(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "blog_id bigint, post_id bigint")
    assert keys.duplicate_keys(df).collect()[0].rows == 2
    summary = keys.key_summary(df).collect()[0]
    assert (summary.rows, summary["keys"], summary.repeated_keys, summary.extra_rows) == (2, 1, 1, 1)


def test_like_share_example(spark):
    df = spark.createDataFrame([(1, [2, 3]), (2, [3, 4])], "author_id bigint, liker_ids array<bigint>")
    row = engagement.non_author_like_share(df).collect()[0]
    assert (row.total_likes, row.non_author_likes, row.ratio, row.pct) == (4, 3, 0.75, 75.0)


def test_like_share_counts_likes_not_people_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, [1, 9, 9, None]), (None, None)], "author_id bigint, liker_ids array<bigint>")
    row = engagement.non_author_like_share(df).collect()[0]
    assert (row.total_likes, row.non_author_likes) == (3, 2)


def test_like_share_without_likes_is_null_not_error(spark):
    df = spark.createDataFrame([(1, []), (2, None)], "author_id bigint, liker_ids array<bigint>")
    row = engagement.non_author_like_share(df).collect()[0]
    assert (row.total_likes, row.non_author_likes, row.ratio, row.pct) == (0, 0, None, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_counter_coercion(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = [" 7 ", "1.9", "3.0", "abc", "n/a", "1e2", "-", "3000000000", "", None, "+5", ".5", "5."]
        df = spark.createDataFrame([(v,) for v in values], "c string")
        got = [r[0] for r in df.select(coerce_int("c")).collect()]
        assert got == [7, 1, 3, None, None, None, None, None, None, None, 5, None, 5]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_publish_time_parsing(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = [
            "2012-01-31 10:00:00",
            "0000-00-00 00:00:00",
            "2012-02-30 08:15:00",
            None,
            "2012-03-11 02:30:00",
            " 2014-02-08 ",
            "2017-05-09T05:23:26",
            "2035-01-01 00:00:00",
            "2012-1-31",
            "2012-01-31 24:00:00",
            "2012-01-31 10:00:00.5",
        ]
        df = spark.createDataFrame([(v,) for v in values], "date_gmt string")
        out = prepare.with_publish_time(df).collect()
        assert [r.ts_gmt for r in out] == [
            dt.datetime(2012, 1, 31, 10),
            None,
            None,
            None,
            dt.datetime(2012, 3, 11, 2, 30),
            dt.datetime(2014, 2, 8),
            dt.datetime(2017, 5, 9, 5, 23, 26),
            dt.datetime(2035, 1, 1),
            None,
            None,
            None,
        ]
        assert out[0].date_gmt == dt.date(2012, 1, 31) and out[0].year == 2012
        assert out[1].year is None and out[1].date_gmt is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_time_late_on_the_last_day_is_inside_the_period(spark):
    df = spark.createDataFrame([("2012-01-31 10:00:00", "en", 1, 1)], "date_gmt string, lang string, blog_id bigint, post_id bigint")
    assert warehouse.posts_in_period(prepare.with_publish_time(df), "2012-01-01", "2012-01-31", ["en"]).count() == 1


def test_flattening(spark):
    df = spark.createDataFrame([([1, None, 3],), ([],), (None,), ([None],), ([5, 5],)], "a array<bigint>")
    assert [r[0] for r in df.select(join_ids("a")).collect()] == ["1,3", "", None, "", "5,5"]


def test_word_counts_examples(spark):
    df = spark.createDataFrame([("Hello world",), ("Goodbye, world.",)], "value string")
    assert [tuple(r) for r in words.word_counts(df, "value", 1).collect()] == [("world", 2), ("goodbye", 1), ("hello", 1)]
    df2 = spark.createDataFrame([("hello world",), ("goodbye world",)], "value string")
    assert [tuple(r) for r in words.word_counts(df2, "value", 2).collect()] == [("world", 2)]


def test_token_punctuation_and_separators(spark):
    df = spark.createDataFrame([(1, "A., a,. a.. a,, ., x\ty  double  spaces\r\nnext")], "line_id bigint, value string")
    got = [(r.pos, r.word) for r in words.tokens(df, "value", ("line_id",)).collect()]
    assert got == [(1, "a"), (2, "a,"), (3, "a."), (4, "a,"), (5, "x\ty"), (6, "double"), (7, "spaces"), (8, "next")]


def test_tokens_use_full_unicode_lowercase(spark):
    df = spark.createDataFrame([(1, "İSTANBUL ΟΔΟΣ ΣΑ STRASSE ß")], "line_id bigint, value string")
    got = [r.word for r in words.tokens(df, "value", ("line_id",)).collect()]
    assert got == ["i̇stanbul", "οδος", "σα", "strasse", "ß"]


def test_top_k_per_group_matches_a_plain_ranking(spark):
    rows = [(g, f"w{i:03d}", (i * 37 + g) % 11) for g in range(3) for i in range(200)]
    counts = spark.createDataFrame(rows, "g int, word string, count bigint")
    top = words.top_k_per_group(counts, ["g"], [F.desc("count"), F.asc("word")], 5, buckets=7)
    want = []
    for g in range(3):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, w, c, i + 1) for i, (_, w, c) in enumerate(ranked)]
    assert_rows_equal(top.select("g", "word", "count", "rank").collect(), want)


def test_exact_sample_independent_of_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id").alias("blog_id"), (F.col("id") % 7).alias("post_id"))
    a = sampling.sample_exact(df.repartition(1), 20).collect()
    b = sampling.sample_exact(df.repartition(13), 20).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and len(a) == 20
    assert sampling.sample_exact(df, 10_000).count() == 500
    assert sampling.sample_exact(df.limit(0), 5).count() == 0


def test_bernoulli_sample_sizes(spark):
    df = spark.range(0, 2000)
    assert sampling.sample_bernoulli(df, 5000).count() == 2000
    assert sampling.sample_bernoulli(df.limit(0), 10).count() == 0
    n = sampling.sample_bernoulli(df, 100).count()
    assert abs(n - 100) <= 4 * (2000 * 0.05 * 0.95) ** 0.5 + 1


def test_publish_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = spark.createDataFrame([("2012-03-11 02:30:00",)], "d string")
    assert df.select(parse_publish_time("d").cast("string")).collect()[0][0] == "2012-03-11 02:30:00"


def test_blog_size_skew_edges(spark):
    empty = spark.createDataFrame([], "blog_id bigint")
    assert tuple(activity.blog_size_skew(empty).collect()[0]) == (0, 0, None, None, None)
    one = spark.createDataFrame([(7,), (7,)], "blog_id bigint")
    assert tuple(activity.blog_size_skew(one).collect()[0]) == (1, 2, 2, 1.0, 1.0)
    # 30 blogs: sizes 5, 5 (a tie across the cut-off for the top 3), then 28 of size 1.
    rows = [(1,)] * 5 + [(2,)] * 5 + [(b,) for b in range(3, 31)]
    row = activity.blog_size_skew(spark.createDataFrame(rows, "blog_id bigint")).collect()[0]
    assert (row.blogs, row.posts, row.largest_blog_posts) == (30, 38, 5)
    assert row.top_1pct_share == pytest.approx(5 / 38) and row.top_10pct_share == pytest.approx(11 / 38)
