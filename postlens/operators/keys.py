"""Key validation: find, summarise and forbid repeated post keys.

Keys compare NULL-safely: two rows with NULL keys are duplicates, the same
``post_id`` in two blogs is not. Nothing here removes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.schema import KEY_COLUMNS


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def duplicate_keys(df: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """One row per key occurring more than once, with ``rows`` its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def key_summary(df: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """One row: ``rows``, distinct ``keys``, ``repeated_keys`` and ``extra_rows``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("n") > 1, True)).alias("repeated_keys"),
    ).withColumn("extra_rows", F.col("rows") - F.col("keys"))


def assert_unique_keys(df: DataFrame, keys: list[str] = KEY_COLUMNS) -> None:
    """Raise ``DuplicateKeyError`` naming the key columns if any key repeats.

    This runs a job: one aggregation over the key columns only.
    """
    found = duplicate_keys(df, keys).limit(1).collect()
    if found:
        example = ", ".join(f"{k}={found[0][k]!r}" for k in keys)
        raise DuplicateKeyError(
            f"key ({', '.join(keys)}) is not unique: {example} occurs {found[0]['rows']} times"
        )


def checked_key_summary(df: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """``key_summary`` as a one-row frame, raising first if any key repeats."""
    row = key_summary(df, keys).collect()[0]
    if row["extra_rows"] > 0:
        raise DuplicateKeyError(
            f"key ({', '.join(keys)}) is not unique: {row['repeated_keys']} keys repeat, "
            f"{row['extra_rows']} extra rows"
        )
    return df.sparkSession.createDataFrame([row], key_summary(df, keys).schema)


# Reference SQL (DuckDB) for the key reports.
DUPLICATE_POST_KEYS_SQL = (
    "SELECT blog_id, post_id, count(*) AS rows FROM post_updates GROUP BY blog_id, post_id HAVING count(*) > 1"
)

UNIQUE_KEY_CHECK_SQL = (
    "SELECT coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, "
    "(coalesce(sum(n), 0) - count(*))::BIGINT AS extra_rows "
    "FROM (SELECT blog_id, post_id, count(*) AS n FROM posts GROUP BY blog_id, post_id)"
)
