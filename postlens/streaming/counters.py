"""Counters kept current over streams: deliveries per day, word frequencies and
the non-author like share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.words import word_occurrences
from postlens.streaming.sinks import EpochFolders


def wall_clock_instant(ts) -> F.Column:
    """A ``TIMESTAMP_NTZ`` wall-clock time as the ``TIMESTAMP`` instant with the
    same clock reading in UTC, independent of the session time zone (watermarks
    need ``TIMESTAMP``)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.timestamp_micros(micros)


def instant_day(ts) -> F.Column:
    """The UTC calendar day of a ``TIMESTAMP`` instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_received_counts(deliveries: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Records per arrival day, with a watermark ``lateness`` behind the newest
    ``received_at`` seen; a record whose day closed before it arrived is dropped.
    In append mode each day is emitted once, when its window closes.

    ``received_at`` is a wall-clock time; days are its calendar days.
    """
    return (
        deliveries.withColumn("__event", wall_clock_instant(F.col("received_at")))
        .withWatermark("__event", lateness)
        .groupBy(F.window("__event", "1 day"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(instant_day(F.col("window.start")).alias("day"), "records")
    )


def start_daily_received_counts(deliveries: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``daily_received_counts`` into Parquet files (exactly once)."""
    writer = (
        daily_received_counts(deliveries)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_word_counts(lines: DataFrame, out_path: str, checkpoint: str, text: str = "value", available_now: bool = True) -> StreamingQuery:
    """Keep per-word occurrence counts over a stream of text lines.

    Each micro-batch writes the counts of its own lines to an epoch folder under
    ``out_path``; :func:`current_word_counts` adds them up.
    """
    count = lambda batch: word_occurrences(batch, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = lines.writeStream.foreachBatch(EpochFolders(out_path, count)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_word_counts(spark: SparkSession, out_path: str, threshold: int = 1) -> DataFrame:
    """Current counts from a word-count stream's output, at least ``threshold``."""
    counts = spark.read.parquet(out_path).groupBy("word").agg(F.sum("count").alias("count"))
    return counts.where(F.col("count") >= threshold)


def user_like_activity(posts: DataFrame) -> DataFrame:
    """Per user id: likes given and whether the user authored any post.

    Each post contributes one row per like and one for its author, gathered in
    a single aggregation keyed by user id.
    """
    likes = F.transform(F.coalesce("liker_ids", F.array().cast("array<bigint>")), lambda x: F.struct(x.alias("uid"), F.lit(1).alias("likes"), F.lit(0).alias("author")))
    author = F.array(F.struct(F.col("author_id").alias("uid"), F.lit(0).alias("likes"), F.lit(1).alias("author")))
    rows = posts.select(F.explode(F.concat(likes, author)).alias("r")).select("r.*").where(F.col("uid").isNotNull())
    return rows.groupBy("uid").agg(F.sum("likes").alias("likes"), F.max("author").alias("author"))


def start_like_share(posts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-user like activity current over a stream of posts.

    Each micro-batch writes the activity in its own posts to an epoch folder under
    ``out_path``; :func:`current_like_share` combines them.
    """
    writer = posts.writeStream.foreachBatch(EpochFolders(out_path, user_like_activity)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_like_share(spark: SparkSession, out_path: str) -> DataFrame:
    """The non-author like share from a like-share stream's output, judging
    authorship by everything seen so far."""
    users = spark.read.parquet(out_path).groupBy("uid").agg(F.sum("likes").alias("likes"), F.max("author").alias("author"))
    total = F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint")
    non_author = F.coalesce(F.sum(F.when(F.col("author") == 0, F.col("likes"))), F.lit(0)).cast("bigint")
    share = users.agg(total.alias("total_likes"), non_author.alias("non_author_likes"))
    ratio = F.try_divide(F.col("non_author_likes"), F.col("total_likes")).cast("double")
    return share.select("total_likes", "non_author_likes", ratio.alias("ratio")).withColumn("pct", F.round(F.col("ratio") * 100, 2))
