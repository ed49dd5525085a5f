"""Exact deduplication with a heavy-hitter split.

Texts are equal when identical after lower-casing A-Z. A frequent-items sketch
(Misra-Gries counters, one small sketch per task) names the digests that may
repeat very often. Their exact winners and counts come from an aggregation that
combines before the shuffle and has a bounded number of rows, so they are
broadcast and applied where the rows lie. Every other digest repeats in less
than one in ``TRACKED`` rows and goes through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.words import LOWER, UPPER
from postlens.plans.workspace import materialise

FREQUENT = 1000  # digests that may be treated as frequent: the broadcast's row bound
TRACKED = 10_000  # counters of the sketch


def text_digest(text: str) -> Column:
    """SHA-256 (lower-case hex) of the normalised text; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), 256)


def frequent_winners(rows: DataFrame) -> DataFrame:
    """``digest``, ``keep_id``, ``group_size`` of the frequent digests in ``rows``
    (``id``, ``digest``); at most ``FREQUENT`` rows, exact values."""
    top = rows.select(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("t"))
    names = top.select(F.explode("t.item").alias("digest"))
    return rows.join(F.broadcast(names), on="digest").groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts the row with the largest id stays. Rows that repeat the winning
    id all count as kept. A group whose ids are all NULL has a NULL ``keep_id`` and
    keeps its rows. Other columns of ``docs`` play no part.
    """
    rows = materialise(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    winners = F.broadcast(materialise(frequent_winners(rows), "winners"))
    same = Window.partitionBy("digest")
    rare = rows.join(winners, on="digest", how="left_anti").select(
        "id", "digest", F.max("id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    frequent = rows.join(winners, on="digest").select("id", "digest", "keep_id", "group_size")
    return rare.unionByName(frequent).select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.

    Losing copies of frequent texts are dropped before any shuffle. The rest are
    reduced by an aggregation that combines within each task first, so that even
    one row repeated endlessly does not gather anywhere. All columns are kept.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    named = docs.select(row.alias("row"), F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    winners = F.broadcast(materialise(frequent_winners(materialise(named.select("id", "digest"), "digests")), "winners"))
    left = named.join(winners, on="digest", how="left").where(F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    order = F.struct("id", F.xxhash64(F.col(f"row.`{text_col}`")))
    return left.groupBy("digest").agg(F.max_by("row", order).alias("row")).select("row.*")
