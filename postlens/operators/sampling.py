"""Reproducible samples of posts or any records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.functions import sample_hash
from postlens.sources.schema import KEY_COLUMNS


def sample_exact(df: DataFrame, n: int, seed: int = 42, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Exactly ``n`` rows (all if fewer): those with the smallest md5 of
    ``'<seed>:<key1>:<key2>'``, ties broken by the keys.

    Independent of partitioning. Planned as a per-task top-``n`` followed by a
    merge of those candidates, so no full sort happens.
    """
    h = sample_hash(seed, *keys)
    return df.withColumn("__h", h).orderBy("__h", *keys).limit(n).drop("__h")


def bernoulli_fraction(total: int, n: int) -> float:
    """The keep probability for about ``n`` of ``total`` rows, at most 1."""
    return min(1.0, n / total) if total > 0 else 0.0


def sample_bernoulli(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """About ``n`` rows, each kept independently with probability ``min(1, n/N)``.

    Counts the input first (one job). The same input, seed and partitioning give
    the same rows; empty input gives no rows.
    """
    total = df.count()
    if total == 0:
        return df.limit(0)
    return df.sample(withReplacement=False, fraction=bernoulli_fraction(total, n), seed=seed)


# Reference SQL (DuckDB) for the exact sample of 100 posts with seed 42.
SAMPLE_EXACT_SQL = (
    "SELECT * EXCLUDE (h) FROM (SELECT *, md5('42:' || blog_id || ':' || post_id) AS h FROM posts) "
    "ORDER BY h, blog_id, post_id LIMIT 100"
)
