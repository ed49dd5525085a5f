"""Deliveries of new and edited posts: latest versions, lateness and batch health.

A delivered record carries a post's full state. The latest version of a post is
the one with the greatest ``received_at``, ties broken by the greatest
``update_id``; choosing it is a ``max`` over a struct that starts with those two
fields, an aggregate Spark combines map-side, so a post delivered many times
costs one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import count_non_null, parse_publish_time
from postlens.functions.columns import DUCKDB_PUBLISH_TS
from postlens.operators.joins import broadcast_if_small, keys_in
from postlens.sources.schema import KEY_COLUMNS, POST_COLUMNS

# Batch b covers the day starting at DELIVERY_EPOCH + (b - 1) days.
DELIVERY_EPOCH = "2020-01-01 00:00:00"

VERSION_COLUMNS = ["received_at", "update_id"]


def latest_versions(updates: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """One row per key: its latest delivered version, all columns unchanged."""
    rest = [c for c in updates.columns if c not in VERSION_COLUMNS and c not in keys]
    latest = updates.groupBy(*keys).agg(F.max(F.struct(*VERSION_COLUMNS, *rest)).alias("__v"))
    return latest.select(*[F.col(f"__v.{c}").alias(c) if c not in keys else F.col(c) for c in updates.columns])


def latest_post_versions(updates: DataFrame) -> DataFrame:
    """Latest version of every delivered post, in the delivery column order."""
    cols = ["update_id", "received_at", *POST_COLUMNS]
    return latest_versions(updates.select(*cols)).select(*cols)


def batch_day_end(batch_id: str = "batch_id"):
    """End of batch ``b``'s day: the epoch plus ``b`` days (``TIMESTAMP_NTZ``)."""
    return F.lit(DELIVERY_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.col(batch_id).cast("int"))


def late_arrivals(updates: DataFrame) -> DataFrame:
    """Records received at or after the end of their batch's day, with the delay
    in whole seconds."""
    end = batch_day_end()
    return updates.where(F.col("received_at") >= end).select(
        "update_id",
        "batch_id",
        "received_at",
        F.timestamp_diff("SECOND", end, F.col("received_at")).cast("bigint").alias("delay_seconds"),
    )


def backdated_posts(updates: DataFrame, posts: DataFrame, min_days: int = 30) -> DataFrame:
    """Newly delivered posts (key not in ``posts``) published more than
    ``min_days`` before they arrived, with ``lag_days`` rounded down.

    Only the deliveries' keys are broadcast (after a size check), so the main
    table is scanned for its key columns and never shuffled.
    """
    ts = parse_publish_time("date_gmt")
    candidates = updates.select("update_id", *KEY_COLUMNS, ts.alias("ts_gmt"), "received_at").where(
        F.col("ts_gmt").isNotNull()
        & (F.col("ts_gmt") < F.col("received_at") - F.make_dt_interval(F.lit(min_days)))
    )
    known = keys_in(posts, candidates, KEY_COLUMNS)
    fresh = candidates.join(known, on=KEY_COLUMNS, how="left_anti")
    return fresh.select(
        "update_id",
        *KEY_COLUMNS,
        "ts_gmt",
        "received_at",
        F.timestamp_diff("DAY", F.col("ts_gmt"), F.col("received_at")).cast("bigint").alias("lag_days"),
    )


def received_per_batch(updates: DataFrame, posts: DataFrame) -> DataFrame:
    """Health of each daily delivery.

    ``records`` rows, ``distinct_keys`` posts, ``new_keys`` posts absent from
    ``posts`` and ``repeats``, rows equal in all 14 post fields to a row with a
    smaller ``update_id``. Rows are compared by key and a 128-bit hash of the fields,
    so no post body is shuffled. Repeats are counted without a join: each group of
    equal records has one first row (its least ``update_id``), found by a
    combinable ``min_by``, and a batch's repeats are its rows minus the first
    rows it holds.
    """
    per_key = updates.groupBy("batch_id", *KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    known = keys_in(posts, updates, KEY_COLUMNS).withColumn("__known", F.lit(True))
    keyed = per_key.join(known, on=KEY_COLUMNS, how="left")
    per_batch = keyed.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("__known").isNull(), True)).alias("new_keys"),
    )
    # Hashes skip NULLs, so these are hashed as flags, and arrays as text.
    arrays = {f.name for f in updates.schema if f.dataType.typeName() == "array"}
    fields = [F.col(c).cast("string") if c in arrays else F.col(c) for c in POST_COLUMNS] + [F.col(c).isNull() for c in POST_COLUMNS]
    firsts = (
        updates.select("batch_id", "update_id", *KEY_COLUMNS, *[F.xxhash64(F.lit(seed), *fields).alias(f"__h{seed}") for seed in (1, 2)])
        .groupBy(*KEY_COLUMNS, "__h1", "__h2")
        .agg(F.min_by("batch_id", "update_id").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return per_batch.join(firsts, on="batch_id", how="left").select(
        "batch_id",
        "records",
        "distinct_keys",
        "new_keys",
        (F.col("records") - F.coalesce("firsts", F.lit(0))).alias("repeats"),
    )



def like_growth_per_batch(updates: DataFrame, posts: DataFrame) -> DataFrame:
    """How much each daily delivery's edits grew the likes of known posts.

    For delivered rows whose key is in ``posts``: ``edits`` rows, and the
    summed non-NULL liker counts of the main table's row (``likers_before``) and
    of the delivered row (``likers_after``), with ``growth`` their difference.
    The main table contributes only the rows of delivered keys, found by a
    broadcast semi join after a size check.
    """
    delivered = updates.select("batch_id", *KEY_COLUMNS, count_non_null("liker_ids").alias("after"))
    known = broadcast_if_small(delivered.select(*KEY_COLUMNS).distinct())
    before = posts.select(*KEY_COLUMNS, count_non_null("liker_ids").alias("before")).join(
        known, on=KEY_COLUMNS, how="left_semi"
    )
    edits = delivered.join(before, on=KEY_COLUMNS, how="inner")
    return edits.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.sum("before").cast("bigint").alias("likers_before"),
        F.sum("after").cast("bigint").alias("likers_after"),
    ).withColumn("growth", F.col("likers_after") - F.col("likers_before"))


def like_lag_days(updates: DataFrame, posts: DataFrame) -> DataFrame:
    """``likes`` per ``lag_days``: whole days from a post's publish time to the delivery
    that first lists each new like, rounded down; NULL without a publish time.

    A like is new if the post's row in ``posts`` does not list the user. Known and
    delivered likes meet in one aggregation by post and user, where a known one wins.
    Of ``posts`` only the delivered ones are taken apart.
    """
    lag = F.timestamp_diff("MICROSECOND", parse_publish_time("date_gmt"), F.col("received_at"))
    dated = updates.withColumn("lag_days", F.floor(lag / F.lit(86_400_000_000)).cast("bigint"))
    delivered = dated.select(*KEY_COLUMNS, F.struct(*VERSION_COLUMNS, "lag_days").alias("first"), F.explode("liker_ids").alias("user"))
    keys = broadcast_if_small(updates.select(*KEY_COLUMNS).distinct())
    known = posts.select(*KEY_COLUMNS, "liker_ids").join(keys, on=KEY_COLUMNS, how="left_semi").select(*KEY_COLUMNS, F.explode("liker_ids").alias("user"))
    likes = delivered.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)), allowMissingColumns=True)
    new = likes.where("user IS NOT NULL").groupBy(*KEY_COLUMNS, "user").agg(F.min("first").alias("first"), F.max("known").alias("known"))
    return new.where("NOT known").groupBy(F.col("first.lag_days").alias("lag_days")).agg(F.count(F.lit(1)).alias("likes"))


# Reference SQL (DuckDB, over ``post_updates`` and ``posts``) for the delivery reports.
_POST_FIELDS = ", ".join(POST_COLUMNS)

LATEST_POST_VERSIONS_SQL = (
    f"SELECT update_id, received_at, {_POST_FIELDS} FROM (SELECT *, row_number() OVER "
    "(PARTITION BY blog_id, post_id ORDER BY received_at DESC, update_id DESC) AS rn FROM post_updates) WHERE rn = 1"
)

LATE_ARRIVALS_SQL = (
    "SELECT update_id, batch_id, received_at, floor(epoch(received_at - day_end))::BIGINT AS delay_seconds FROM "
    "(SELECT *, TIMESTAMP '2020-01-01 00:00:00' + to_days(batch_id) AS day_end FROM post_updates) "
    "WHERE received_at >= day_end"
)

BACKDATED_POSTS_SQL = (
    f"SELECT update_id, blog_id, post_id, ts AS ts_gmt, received_at, "
    "floor(epoch(received_at - ts) / 86400)::BIGINT AS lag_days FROM "
    f"(SELECT *, {DUCKDB_PUBLISH_TS} AS ts FROM post_updates) u "
    "WHERE ts IS NOT NULL AND ts < received_at - INTERVAL 30 DAY "
    "AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.blog_id = u.blog_id AND p.post_id = u.post_id)"
)

RECEIVED_PER_BATCH_SQL = (
    "WITH pk AS (SELECT batch_id, blog_id, post_id, count(*) AS n FROM post_updates GROUP BY ALL), "
    "b AS (SELECT batch_id, sum(n)::BIGINT AS records, count(*) AS distinct_keys, "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.blog_id = pk.blog_id "
    "AND p.post_id = pk.post_id)) AS new_keys FROM pk GROUP BY batch_id), "
    f"r AS (SELECT batch_id, count(*) FILTER (WHERE rn > 1) AS repeats FROM (SELECT batch_id, row_number() OVER "
    f"(PARTITION BY {_POST_FIELDS} ORDER BY update_id) AS rn FROM post_updates) GROUP BY batch_id) "
    "SELECT b.batch_id, b.records, b.distinct_keys, b.new_keys, r.repeats FROM b JOIN r USING (batch_id)"
)

_N_LIKERS = "(CASE WHEN liker_ids IS NULL THEN 0 ELSE len(list_filter(liker_ids, lambda x: x IS NOT NULL)) END)"

LIKE_GROWTH_PER_BATCH_SQL = (
    f"SELECT u.batch_id, count(*) AS edits, sum({_N_LIKERS.replace('liker_ids', 'p.liker_ids')})::BIGINT AS likers_before, "
    f"sum({_N_LIKERS.replace('liker_ids', 'u.liker_ids')})::BIGINT AS likers_after, "
    f"(sum({_N_LIKERS.replace('liker_ids', 'u.liker_ids')}) - sum({_N_LIKERS.replace('liker_ids', 'p.liker_ids')}))::BIGINT AS growth "
    "FROM post_updates u JOIN posts p ON p.blog_id = u.blog_id AND p.post_id = u.post_id GROUP BY u.batch_id"
)

LIKE_LAG_DAYS_SQL = (
    f"WITH l AS (SELECT blog_id, post_id, received_at, update_id, {DUCKDB_PUBLISH_TS} AS ts, unnest(liker_ids) AS u FROM post_updates), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY blog_id, post_id, u ORDER BY received_at, update_id) AS n FROM l WHERE u IS NOT NULL), "
    "k AS (SELECT blog_id, post_id, unnest(liker_ids) AS u FROM posts) "
    "SELECT floor(epoch(received_at - ts) / 86400)::BIGINT AS lag_days, count(*) AS likes FROM f WHERE n = 1 "
    "AND (blog_id, post_id, u) NOT IN (SELECT (blog_id, post_id, u) FROM k WHERE u IS NOT NULL) GROUP BY 1"
)
