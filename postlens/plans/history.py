"""Every state that posts have had, with the period in which each held.

The history follows from the first load and the log of deliveries. It is stored as a
table in slots of posts, so that later deliveries rewrite only the slots of the posts
they name. Those posts are worked out anew from the log, which puts late deliveries in
their right place and makes a rerun, or a restart after a stop, give the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.joins import broadcast_if_small
from postlens.plans import jobs
from postlens.plans.workspace import materialise
from postlens.sources.schema import KEY_COLUMNS, POST_COLUMNS
from postlens.sources.table import ensure_database

SLOTS = 64  # folders of the history table; more keep the rewrites of large ones small
HISTORY_COLUMNS = [*KEY_COLUMNS, "version", "update_id", "valid_from", "valid_to", *[c for c in POST_COLUMNS if c not in KEY_COLUMNS]]


def post_states(posts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The first load and all deliveries as rows with ``update_id`` and ``received_at``,
    both NULL for the load."""
    first = posts.select(F.lit(None).cast("bigint").alias("update_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"), *POST_COLUMNS)
    return first.unionByName(deliveries.select("update_id", "received_at", *POST_COLUMNS))


def post_history(states: DataFrame) -> DataFrame:
    """One row per state that differs from the one before it, in ``HISTORY_COLUMNS``.

    States are ordered by ``received_at``, then ``update_id``, the first load before
    all. Two are equal when all fields are, NULLs included. ``version`` counts a
    post's remaining states from 1; each holds from ``valid_from`` until before
    ``valid_to``, which is NULL for the last. States received at the same time all
    stay, the earlier ones with an empty period.
    """
    in_order = Window.partitionBy(*KEY_COLUMNS).orderBy(F.asc_nulls_first("received_at"), F.asc_nulls_first("update_id"))
    state = F.struct(*[c for c in POST_COLUMNS if c not in KEY_COLUMNS])
    marked = states.withColumn("repeated", F.lag(state).over(in_order).eqNullSafe(state))
    return marked.where(~F.col("repeated")).select(
        "*", F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to")
    ).select(*HISTORY_COLUMNS)


def posts_at(history: DataFrame, when) -> DataFrame:
    """All posts as they stood at ``when``, in the raw post fields.

    ``when`` is a wall-clock time like the log's, a ``datetime`` or its text.
    """
    at = F.lit(str(when)).cast("timestamp_ntz")  # as text, so that no session time zone shifts it
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*POST_COLUMNS)


def _slot(slots: int):
    return F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(slots)).cast("int").alias("slot")


def _layout(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "slot").sortWithinPartitions("slot", *KEY_COLUMNS, "version")


def write_history(spark: SparkSession, table_name: str, posts: DataFrame, deliveries: DataFrame, path: str | None = None, slots: int = SLOTS) -> DataFrame:
    """Write the history as a new table and return it."""
    ensure_database(spark, table_name)
    rows = post_history(post_states(posts, deliveries))
    writer = _layout(rows.select("*", _slot(slots))).write.partitionBy("slot")
    (writer.option("path", path) if path else writer).saveAsTable(table_name)
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('slots' = '{slots}')")
    return read_history(spark, table_name)


def read_history(spark: SparkSession, table_name: str) -> DataFrame:
    return spark.table(table_name).select(*HISTORY_COLUMNS)


def extend_history(spark: SparkSession, table_name: str, posts: DataFrame, deliveries: DataFrame, first_batch: int) -> DataFrame:
    """Take the deliveries from ``first_batch`` on into the history table; returns it.

    ``deliveries`` is the whole log. Only posts that the new batches deliver are worked
    out anew, and only their slots are rewritten.
    """
    slots = int(spark.sql(f"SHOW TBLPROPERTIES {table_name} ('slots')").first()["value"])
    delivered = materialise(deliveries.where(F.col("batch_id") >= first_batch).select(*KEY_COLUMNS, _slot(slots)).distinct(), "delivered-posts")
    parts = [(r[0],) for r in delivered.select("slot").distinct().collect()]
    keys = broadcast_if_small(delivered.select(*KEY_COLUMNS))
    made: dict = {}
    if parts:
        anew = post_history(post_states(posts, deliveries).join(keys, on=KEY_COLUMNS, how="left_semi"))
        others = spark.table(table_name).where(F.col("slot").isin([p[0] for p in parts])).join(keys, on=KEY_COLUMNS, how="left_anti")
        jobs.switch_partitions(spark, table_name, others.unionByName(anew.select("*", _slot(slots))), [], made, by=["slot"], layout=_layout)
    jobs.bring_home(spark, table_name, made, by=["slot"], layout=_layout)
    return read_history(spark, table_name)


# Reference SQL (DuckDB, over ``posts`` and ``post_updates``).
_FIELDS = ", ".join(c for c in POST_COLUMNS if c not in KEY_COLUMNS)
_ORDER = "(PARTITION BY blog_id, post_id ORDER BY received_at NULLS FIRST, update_id NULLS FIRST)"
POST_HISTORY_SQL = (
    f"WITH states AS (SELECT blog_id, post_id, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS received_at, {_FIELDS} FROM posts UNION ALL "
    f"SELECT blog_id, post_id, update_id, received_at, {_FIELDS} FROM post_updates), "
    f"marked AS (SELECT *, row({_FIELDS}) IS NOT DISTINCT FROM lag(row({_FIELDS})) OVER {_ORDER} AND row_number() OVER {_ORDER} > 1 AS repeated FROM states) "
    f"SELECT blog_id, post_id, row_number() OVER {_ORDER} AS version, update_id, received_at AS valid_from, lead(received_at) OVER {_ORDER} AS valid_to, "
    f"{_FIELDS} FROM marked WHERE NOT repeated"
)
