"""Likes and authors: like edges, the author set and the non-author like share.

A like is one non-NULL element of ``liker_ids`` (repeats kept). An author is any
non-NULL ``author_id`` of any post, liked or not. Nothing is collected to the
driver: authorship is attached to likes by grouping on the user id, after likes
have been pre-aggregated per user so that heavy likers shrink to one row per
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import coerce_int, count_non_null, null_if_empty
from postlens.functions.columns import DUCKDB_CLEAN_POSTS, DUCKDB_LIKES
from postlens.operators.words import top_k_per_group


def like_edges(df: DataFrame) -> DataFrame:
    """One row per like: ``blog_id``, ``post_id``, ``author_id`` and ``liker_id``.

    NULL arrays and NULL elements give no row; a user listed twice gives two rows.
    """
    return (
        df.select("blog_id", "post_id", "author_id", F.explode("liker_ids").alias("liker_id"))
        .where(F.col("liker_id").isNotNull())
    )


def distinct_authors(df: DataFrame) -> DataFrame:
    """Distinct non-NULL ``author_id`` over all posts (0 is an ordinary id)."""
    return df.select("author_id").where(F.col("author_id").isNotNull()).distinct()


def _likes_per_user(df: DataFrame, by: list[Column]) -> DataFrame:
    """Like counts per (liker, *by); posts with no likes give a row with NULL liker."""
    exploded = df.select(*by, F.explode_outer("liker_ids").alias("uid"))
    return exploded.groupBy("uid", *[c for c in exploded.columns if c != "uid"]).agg(
        F.count("uid").alias("likes")
    )


def _with_authorship(likes: DataFrame, df: DataFrame) -> DataFrame:
    """Attach ``is_author`` to per-user like counts.

    Joins on the user id; both sides are already aggregated by that id, so the
    join moves one row per (user, group) rather than one per like.
    """
    authors = distinct_authors(df).select(F.col("author_id").alias("uid"), F.lit(True).alias("is_author"))
    return likes.join(authors, on="uid", how="left").withColumn("is_author", F.coalesce("is_author", F.lit(False)))


def _share_columns(total: Column, non_author: Column) -> list[Column]:
    total = F.coalesce(total, F.lit(0)).cast("bigint")
    non_author = F.coalesce(non_author, F.lit(0)).cast("bigint")
    return [total.alias("total_likes"), non_author.alias("non_author_likes"), F.try_divide(non_author, total).cast("double").alias("ratio")]


def non_author_like_share(df: DataFrame) -> DataFrame:
    """One row: ``total_likes``, ``non_author_likes``, ``ratio`` and ``pct``.

    Likes and authors meet in a single aggregation keyed by user id: each side
    contributes (user, likes, is_author) rows, partially aggregated before the one
    shuffle. ``like_count`` is ignored; no likes give zero counts and NULL ratio.
    Only ``author_id`` and ``liker_ids`` are read.
    """
    likes = (
        df.select(F.explode("liker_ids").alias("uid"))
        .where(F.col("uid").isNotNull())
        .select("uid", F.lit(1).alias("likes"), F.lit(0).alias("author"))
    )
    authors = distinct_authors(df).select(F.col("author_id").alias("uid"), F.lit(0).alias("likes"), F.lit(1).alias("author"))
    per_user = likes.unionByName(authors).groupBy("uid").agg(F.sum("likes").alias("likes"), F.max("author").alias("author"))
    share = per_user.agg(
        *_share_columns(F.sum("likes"), F.sum(F.when(F.col("author") == 0, F.col("likes"))))
    )
    return share.withColumn("pct", F.round(F.col("ratio") * 100, 2))


def non_author_like_share_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Non-author like share per value of ``key`` (the liked post's group).

    Every group with at least one post appears, with zero counts if it has no
    likes. The author set is global.
    """
    likes = _with_authorship(_likes_per_user(df, [key.alias(name)]), df)
    return likes.groupBy(name).agg(
        *_share_columns(F.sum("likes"), F.sum(F.when(~F.col("is_author"), F.col("likes"))))
    )


def non_author_like_share_by_lang(df: DataFrame) -> DataFrame:
    """Share per language of the liked post (``''`` counts as NULL)."""
    return non_author_like_share_by(df, null_if_empty("lang"), "lang")


def non_author_like_share_by_year(df: DataFrame) -> DataFrame:
    """Share per publish year of the liked post (needs ``year``)."""
    return non_author_like_share_by(df, F.col("year"), "year")


def non_author_like_edges(df: DataFrame) -> DataFrame:
    """Likes whose liker wrote no post: ``blog_id``, ``post_id``, ``liker_id``.

    A like-level anti join. Author ids are not made distinct first: an aggregation
    by the join key would keep adaptive execution from splitting the likes of a
    heavy liker across tasks.
    """
    authors = df.select(F.col("author_id").alias("liker_id")).where(F.col("liker_id").isNotNull())
    return like_edges(df).join(authors, on="liker_id", how="left_anti").select("blog_id", "post_id", "liker_id")


def blog_like_summary(df: DataFrame) -> DataFrame:
    """Per blog: posts, likes, likes by non-authors, distinct likers and the sum
    of the stated ``like_count``."""
    # Posts without likes give a NULL user, which would gather under one join key.
    per_liker = _with_authorship(_likes_per_user(df, [F.col("blog_id")]).where(F.col("uid").isNotNull()), df)
    likes = per_liker.groupBy("blog_id").agg(
        F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes"),
        F.coalesce(F.sum(F.when(~F.col("is_author"), F.col("likes"))), F.lit(0)).cast("bigint").alias("non_author_likes"),
        F.count("uid").alias("distinct_likers"),
    )
    posts = df.groupBy("blog_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("like_count").cast("bigint").alias("like_count_sum")
    )
    return posts.join(likes, on="blog_id", how="left").select(
        "blog_id",
        "posts",
        F.coalesce("likes", F.lit(0)).alias("likes"),
        F.coalesce("non_author_likes", F.lit(0)).alias("non_author_likes"),
        F.coalesce("distinct_likers", F.lit(0)).alias("distinct_likers"),
        "like_count_sum",
    )


def top_likers(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users who gave the most likes (ties: smaller id first).

    ``rank``, ``liker_id``, ``likes``, ``posts_liked`` (distinct posts) and
    ``is_author``. The top ``k`` are chosen before authorship is looked up, so
    only ``k`` ids are broadcast into that join.
    """
    per_post = like_edges(df).groupBy("liker_id", "blog_id", "post_id").agg(F.count(F.lit(1)).alias("n"))
    per_liker = per_post.groupBy("liker_id").agg(F.sum("n").alias("likes"), F.count(F.lit(1)).alias("posts_liked"))
    top = per_liker.orderBy(F.desc("likes"), F.asc("liker_id")).limit(k)
    authors = distinct_authors(df).select(F.col("author_id").alias("liker_id"))
    flagged = authors.join(F.broadcast(top.select("liker_id")), on="liker_id", how="inner").select(
        "liker_id", F.lit(True).alias("is_author")
    )
    ranked = top.join(flagged, on="liker_id", how="left").withColumn("is_author", F.coalesce("is_author", F.lit(False)))
    # A window without a partition key moves its rows to one task; here it only
    # ever ranks the k rows left after the limit.
    order = Window.orderBy(F.desc("likes"), F.asc("liker_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "liker_id", "likes", "posts_liked", "is_author"
    )


def top_posts_per_year(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the highest ``like_count`` per language and ``year``.

    Ties go to the smaller ``blog_id``, then ``post_id``. Posts without a year or a
    counter are left out; those without a language (``''`` or NULL) form a group.
    """
    posts = df.where("year IS NOT NULL AND like_count IS NOT NULL")
    posts = posts.select(null_if_empty("lang").alias("lang"), "year", "blog_id", "post_id", "title", "like_count")
    top = top_k_per_group(posts, ["lang", "year"], [F.desc("like_count"), F.asc("blog_id"), F.asc("post_id")], k)
    return top.select("lang", "year", "rank", "blog_id", "post_id", "title", "like_count")


def self_likes(df: DataFrame) -> DataFrame:
    """Authors who liked their own posts: ``self_likes`` (repeats kept) and the
    distinct ``posts`` they fall on."""
    own = like_edges(df).where(F.col("liker_id") == F.col("author_id"))
    per_post = own.groupBy("author_id", "blog_id", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("author_id").agg(F.sum("n").alias("self_likes"), F.count(F.lit(1)).alias("posts"))


def likes_per_post_histogram(df: DataFrame) -> DataFrame:
    """Posts per number of likes; a NULL ``liker_ids`` gives ``n_likes`` NULL."""
    n = F.when(F.col("liker_ids").isNotNull(), count_non_null("liker_ids")).cast("int")
    return df.groupBy(n.alias("n_likes")).agg(F.count(F.lit(1)).alias("posts"))


def user_profiles(posts: DataFrame) -> DataFrame:
    """One row per user with what they wrote, liked and commented on.

    ``posts`` and ``blogs`` written, ``likes_given`` and ``comments_given`` (repeats and
    own posts included) and ``likes_received`` on own posts. Every role adds its counts
    to one aggregation by user, combined within each task, so there is no join and no
    user however active gathers in one place.
    """
    zero = F.lit(0).cast("bigint")
    counts = ["posts", "blogs", "likes_given", "comments_given", "likes_received"]
    role = lambda user, **known: [user.alias("user_id"), *[known.get(c, zero).alias(c) for c in counts]]
    written = posts.where("author_id IS NOT NULL").groupBy("author_id", "blog_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(count_non_null("liker_ids").cast("bigint")).alias("received")
    )
    one = F.lit(1).cast("bigint")
    authors = written.select(*role(F.col("author_id"), posts=F.col("n"), blogs=F.col("blog_id").isNotNull().cast("bigint"), likes_received=F.col("received")))
    lists = F.array(*[F.struct(F.lit(c).alias("list"), F.col(c).alias("ids")) for c in ("liker_ids", "commenter_ids")])
    listed = posts.select(F.inline(lists)).select("list", F.explode("ids").alias("user")).where("user IS NOT NULL")
    readers = listed.select(*role(F.col("user"), likes_given=(F.col("list") == "liker_ids").cast("bigint"), comments_given=(F.col("list") == "commenter_ids").cast("bigint")))
    return authors.unionByName(readers).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counts])


def comment_like_correlation_by_lang(posts: DataFrame) -> DataFrame:
    """Per language, ``posts`` with both counters and the ``correlation`` of the two.

    NULL where fewer than two posts have both, or where one counter is constant. An
    empty language counts as NULL.
    """
    likes, comments = F.col("like_count").cast("double"), coerce_int("comment_count").cast("double")
    both = likes.isNotNull() & comments.isNotNull()
    pairs = posts.select(null_if_empty("lang").alias("lang"), F.when(both, likes).alias("x"), F.when(both, comments).alias("y"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("x", "y")))  # rounding may pass 1
    return pairs.groupBy("lang").agg(F.count("x").alias("posts"), F.when(varied, bounded).alias("correlation"))


# Reference SQL (DuckDB, over the raw ``posts`` table) for the reports above.
_LIKES = (
    f"WITH l AS ({DUCKDB_LIKES}), "
    "a AS (SELECT DISTINCT author_id FROM posts WHERE author_id IS NOT NULL)"
)

LIKE_EDGES_SQL = f"{_LIKES} SELECT blog_id, post_id, author_id, liker_id FROM l"

DISTINCT_AUTHORS_SQL = "SELECT DISTINCT author_id FROM posts WHERE author_id IS NOT NULL"

NON_AUTHOR_LIKE_EDGES_SQL = (
    f"{_LIKES} SELECT blog_id, post_id, liker_id FROM l WHERE liker_id NOT IN (SELECT author_id FROM a)"
)

NON_AUTHOR_LIKE_SHARE_SQL = (
    f"{_LIKES}, s AS (SELECT count(*)::BIGINT AS total_likes, "
    "count(*) FILTER (WHERE liker_id NOT IN (SELECT author_id FROM a))::BIGINT AS non_author_likes FROM l) "
    "SELECT total_likes, non_author_likes, non_author_likes::DOUBLE / nullif(total_likes, 0) AS ratio, "
    "round(non_author_likes::DOUBLE / nullif(total_likes, 0) * 100, 2) AS pct FROM s"
)

NON_AUTHOR_LIKE_SHARE_BY_LANG_SQL = (
    f"{_LIKES}, g AS (SELECT DISTINCT CASE WHEN lang <> '' THEN lang END AS lang FROM posts), "
    "lg AS (SELECT CASE WHEN lang <> '' THEN lang END AS lang, liker_id FROM l) "
    "SELECT g.lang, count(lg.liker_id)::BIGINT AS total_likes, "
    "count(lg.liker_id) FILTER (WHERE a.author_id IS NULL)::BIGINT AS non_author_likes, "
    "(count(lg.liker_id) FILTER (WHERE a.author_id IS NULL))::DOUBLE / nullif(count(lg.liker_id), 0) AS ratio "
    "FROM g LEFT JOIN lg ON g.lang IS NOT DISTINCT FROM lg.lang LEFT JOIN a ON lg.liker_id = a.author_id GROUP BY g.lang"
)

NON_AUTHOR_LIKE_SHARE_BY_YEAR_SQL = (
    f"WITH c AS ({DUCKDB_CLEAN_POSTS}), "
    "a AS (SELECT DISTINCT author_id FROM posts WHERE author_id IS NOT NULL), "
    "g AS (SELECT DISTINCT yr FROM c), "
    "ly AS (SELECT yr, liker_id FROM (SELECT yr, unnest(liker_ids) AS liker_id FROM c WHERE liker_ids IS NOT NULL) "
    "WHERE liker_id IS NOT NULL) "
    "SELECT g.yr AS year, count(ly.liker_id)::BIGINT AS total_likes, "
    "count(ly.liker_id) FILTER (WHERE a.author_id IS NULL)::BIGINT AS non_author_likes, "
    "(count(ly.liker_id) FILTER (WHERE a.author_id IS NULL))::DOUBLE / nullif(count(ly.liker_id), 0) AS ratio "
    "FROM g LEFT JOIN ly ON g.yr IS NOT DISTINCT FROM ly.yr LEFT JOIN a ON ly.liker_id = a.author_id GROUP BY g.yr"
)

BLOG_LIKE_SUMMARY_SQL = (
    f"{_LIKES}, lk AS (SELECT blog_id, count(*) AS likes, "
    "count(*) FILTER (WHERE liker_id NOT IN (SELECT author_id FROM a)) AS non_author_likes, "
    "count(DISTINCT liker_id) AS distinct_likers FROM l GROUP BY blog_id), "
    "p AS (SELECT blog_id, count(*) AS posts, sum(like_count)::BIGINT AS like_count_sum FROM posts GROUP BY blog_id) "
    "SELECT p.blog_id, p.posts, coalesce(lk.likes, 0)::BIGINT AS likes, "
    "coalesce(lk.non_author_likes, 0)::BIGINT AS non_author_likes, "
    "coalesce(lk.distinct_likers, 0)::BIGINT AS distinct_likers, p.like_count_sum FROM p LEFT JOIN lk USING (blog_id)"
)

TOP_LIKERS_SQL = (
    f"{_LIKES}, per AS (SELECT liker_id, count(*) AS likes, count(DISTINCT (blog_id, post_id)) AS posts_liked "
    "FROM l GROUP BY liker_id) "
    "SELECT (row_number() OVER (ORDER BY likes DESC, liker_id))::INTEGER AS rank, liker_id, likes, posts_liked, "
    "liker_id IN (SELECT author_id FROM a) AS is_author FROM per ORDER BY likes DESC, liker_id LIMIT 100"
)

TOP_POSTS_PER_YEAR_SQL = (
    f"SELECT lang_n AS lang, yr AS year, rank, blog_id, post_id, title, like_count FROM (SELECT *, (row_number() OVER "
    f"(PARTITION BY lang_n, yr ORDER BY like_count DESC, blog_id, post_id))::INTEGER AS rank FROM ({DUCKDB_CLEAN_POSTS}) "
    "WHERE yr IS NOT NULL AND like_count IS NOT NULL) WHERE rank <= 10"
)

SELF_LIKES_SQL = (
    f"{_LIKES} SELECT author_id, count(*) AS self_likes, count(DISTINCT (blog_id, post_id)) AS posts "
    "FROM l WHERE liker_id = author_id GROUP BY author_id"
)

LIKES_PER_POST_HISTOGRAM_SQL = (
    "SELECT (CASE WHEN liker_ids IS NOT NULL THEN len(list_filter(liker_ids, lambda x: x IS NOT NULL)) END)::INTEGER "
    "AS n_likes, count(*) AS posts FROM posts GROUP BY 1"
)

_ROLES = (
    "SELECT author_id AS user_id, blog_id, 1 AS posts, 0 AS given, 0 AS comments, "
    "coalesce(len(list_filter(liker_ids, lambda x: x IS NOT NULL)), 0) AS received FROM posts UNION ALL "
    "SELECT unnest(liker_ids), NULL, 0, 1, 0, 0 FROM posts UNION ALL SELECT unnest(commenter_ids), NULL, 0, 0, 1, 0 FROM posts"
)
USER_PROFILES_SQL = (
    "SELECT user_id, sum(posts)::BIGINT AS posts, count(DISTINCT blog_id) AS blogs, sum(given)::BIGINT AS likes_given, "
    f"sum(comments)::BIGINT AS comments_given, sum(received)::BIGINT AS likes_received FROM ({_ROLES}) WHERE user_id IS NOT NULL GROUP BY user_id"
)

COMMENT_LIKE_CORRELATION_BY_LANG_SQL = (
    "SELECT lang_n AS lang, count(*) FILTER (both_known) AS posts, CASE WHEN min(like_count) FILTER (both_known) < max(like_count) FILTER (both_known) "
    "AND min(cc) FILTER (both_known) < max(cc) FILTER (both_known) THEN corr(like_count, cc) FILTER (both_known) END AS correlation "
    f"FROM (SELECT *, like_count IS NOT NULL AND cc IS NOT NULL AS both_known FROM ({DUCKDB_CLEAN_POSTS})) GROUP BY lang_n"
)
