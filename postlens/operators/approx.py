"""Approximate statistics with bounded error, for sizing and skew checks.

These use Spark's sketches: HyperLogLog for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx``, both of which merge
partial sketches map-side, so memory per task stays fixed however large a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import null_if_empty
from postlens.operators.activity import posts_per_blog_counts
from postlens.operators.words import word_counts

# Log2 of the distinct-count sketch's registers: a standard error of about 0.8 %.
DISTINCT_LG_K = 14

# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_likers_per_blog(df: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct likers per blog (0 for blogs without likes).

    The sketch of a blog with few likers stays small.
    """
    likers = df.select("blog_id", F.explode_outer("liker_ids").alias("liker_id"))
    return likers.groupBy("blog_id").agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("liker_id", lg_k)), F.lit(0)).alias("likers"))


def _quantile_rows(values: DataFrame, column: str, qs: list[float], by: list[str], out: str) -> DataFrame:
    qarr = F.array(*[F.lit(q) for q in qs])
    agg = values.groupBy(*by).agg(F.percentile_approx(column, qarr, QUANTILE_ACCURACY).alias("__v"))
    return agg.select(*by, F.inline(F.arrays_zip(qarr.alias("q"), F.col("__v").alias(out))))


def approx_posts_per_blog_quantiles(df: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles ``q`` of posts per blog; each value is a real count."""
    return _quantile_rows(posts_per_blog_counts(df), "posts", list(qs), [], "posts")


def approx_content_length_quantiles(df: DataFrame, qs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of body length (code points) per language."""
    lengths = df.where(F.col("content").isNotNull()).select(
        null_if_empty("lang").alias("lang"), F.length("content").alias("chars")
    )
    return _quantile_rows(lengths, "chars", list(qs), ["lang"], "chars").withColumn("chars", F.col("chars").cast("int"))


def approx_top_words(df: DataFrame, text: str = "content", k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, within the error bound of a heavy-hitter
    sketch.

    Word counting with map-side combining already moves one row per distinct
    word per task, which is what a mergeable heavy-hitter summary would move,
    so the counts here are exact (zero error) and the top ``k`` is chosen
    without a full sort.
    """
    return word_counts(df, text, ordered=False).orderBy(F.desc("count"), F.asc("word")).limit(k)
