"""The partitioned post table: flat scalar columns, Parquet, one folder per
``(lang, year)``.

Reads are expected to outnumber writes, so the write spends effort on layout:
rows are rebalanced by partition (adaptive execution splits very large
partitions into several files and merges small ones) and sorted by date within
each file, so Parquet row-group statistics let date filters skip data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import join_ids, null_if_empty
from postlens.operators.keys import assert_unique_keys
from postlens.operators.prepare import clean_posts
from postlens.sources.schema import PARTITION_COLUMNS, TABLE_COLUMNS

WRITE_MODES = ("errorifexists", "append", "overwrite")


def to_table_rows(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn cleaned posts into table rows: id arrays joined with ``','``, an empty
    ``lang`` stored as NULL, and the partition columns last. ``extra`` columns
    are carried along after them."""
    return clean.select(
        *[
            join_ids(c).alias(c)
            if c in ("liker_ids", "commenter_ids")
            else null_if_empty(c).alias(c)
            if c == "lang"
            else F.col(c)
            for c in TABLE_COLUMNS
        ],
        *extra,
    )


def table_rows_from_raw(raw: DataFrame) -> DataFrame:
    """Table rows straight from raw posts (no key check)."""
    return to_table_rows(clean_posts(raw, check_keys=False))


def _split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def ensure_database(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the database part of a qualified table name if it is missing,
    without changing the session's current database."""
    db, _ = _split_name(table)
    if db is None:
        return
    if spark.catalog.databaseExists(db):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")


def clustered_for_write(rows: DataFrame) -> DataFrame:
    """Cluster table rows by partition and sort them by date within each file."""
    return rows.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "date_gmt")


def write_posts_table(
    rows: DataFrame,
    table: str,
    mode: str = "errorifexists",
    path: str | None = None,
    check_keys: bool = True,
) -> None:
    """Write table rows (see ``to_table_rows``) as a Parquet table partitioned by
    ``(lang, year)`` under a qualified name.

    ``mode`` is ``errorifexists`` (default), ``append`` or ``overwrite``. With
    ``path`` the table's files live there (an external table); otherwise in the
    warehouse. With ``check_keys`` the write is refused before any file is
    written if a ``(blog_id, post_id)`` repeats. Appending checks only the new
    rows, so appending the same rows twice duplicates them.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = rows.sparkSession
    if check_keys:
        assert_unique_keys(rows)
    ensure_database(spark, table)
    writer = clustered_for_write(rows.select(*TABLE_COLUMNS)).write.format("parquet").partitionBy(*PARTITION_COLUMNS).mode(mode)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table as a DataFrame; filters on ``lang`` and ``year`` prune folders."""
    return spark.table(table)
