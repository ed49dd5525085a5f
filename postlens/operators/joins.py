"""Join helpers that broadcast a side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast. Key-only rows of
# two BIGINTs make this about 160 MB before compression.
BROADCAST_MAX_ROWS = 10_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is combined within each task before it is shuffled. Otherwise the
    frame is returned unchanged and Spark plans a shuffle join, where adaptive
    execution can still split skewed keys.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def keys_in(big: DataFrame, small_keys: DataFrame, keys: list[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The distinct ``keys`` of ``small_keys`` that also occur in ``big``.

    When the small side passes the size check it is broadcast into a semi join,
    so the big side is only scanned (its key columns) and never shuffled.
    """
    probe = small_keys.select(*keys).distinct()
    probe = broadcast_if_small(probe, max_rows)
    return big.select(*keys).join(probe, on=keys, how="left_semi").distinct()
