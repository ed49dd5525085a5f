"""A search index over posts, and ranked search in it.

The index is a table with one row per post and distinct word. Rows are spread over slots
by their word and sorted by word within files, so that a search reads only the slots, and
in them the row groups, of its own words. A frequent word's slot is split over files and
tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import word_tokens
from postlens.operators.words import POST_TOKENS_SQL, top_k_per_group
from postlens.sources.schema import KEY_COLUMNS

SLOTS = 256
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual constants of BM25


def _slot(word: str):
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def write_index(posts: DataFrame, index: str, folder: str) -> None:
    """Index the titles and contents of ``posts`` as the new table ``index``.

    Columns: the post's key, ``word``, its ``uses`` in the post and the post's ``length``
    in words. A second table, ``<index>_size``, holds the number of posts and their words.
    Words are counted within each row, so only the finished index is shuffled.
    """
    words = F.array_sort(word_tokens(F.concat_ws(" ", "title", "content")))
    rows = posts.select(*KEY_COLUMNS, words.alias("words"))
    size = rows.agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words"))
    size.write.option("path", f"{folder.rstrip('/')}/size").saveAsTable(f"{index}_size")
    # In sorted words each one starts where the word before it differs.
    starts = F.filter(F.transform("words", lambda w, i: F.when((i == 0) | (w != F.get("words", i - 1)), i)), lambda i: i.isNotNull())
    rows = rows.where(F.size("words") > 0).withColumn("starts", starts).withColumn("length", F.size("words"))
    each = F.transform("starts", lambda at, k: F.struct(F.get("words", at).alias("word"), (F.coalesce(F.get("starts", k + 1), F.col("length")) - at).alias("uses")))
    entries = rows.select(*KEY_COLUMNS, "length", F.inline(each)).withColumn("slot", _slot("word"))
    entries = entries.hint("rebalance", "slot").sortWithinPartitions("slot", "word")
    entries.write.partitionBy("slot").option("path", f"{folder.rstrip('/')}/words").saveAsTable(index)


def search_posts(spark: SparkSession, index: str, texts: list[str], k: int = 10) -> DataFrame:
    """The ``k`` posts that match each text best: ``search``, ``rank``, key and ``score``.

    A post matches if it has one of the text's words. Scores are BM25 rounded to 4
    decimals; ties go to the smaller ``blog_id``, then ``post_id``. Only the index is
    read. Texts without words, or whose words no post has, give no rows.
    """
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search string")
    wanted = wanted.select("search", F.explode(F.array_distinct(word_tokens("search"))).alias("word")).withColumn("slot", _slot("word")).collect()
    if not wanted:
        return spark.createDataFrame([], "search string, rank int, blog_id bigint, post_id bigint, score double")
    # Literal words and slots reach the scan as filters.
    entries = spark.table(index).where(F.col("slot").isin({r.slot for r in wanted}) & F.col("word").isin({r.word for r in wanted}))
    found_in = entries.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    searches = spark.createDataFrame([(r.search, r.word) for r in wanted], "search string, word string")
    size = spark.table(f"{index}_size").select("posts", F.try_divide("words", "posts").alias("mean_length"))
    terms = searches.join(found_in, on="word").join(F.broadcast(size))
    rarity = F.log(1 + (F.col("posts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    part = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + damping)
    matches = entries.join(F.broadcast(terms), on="word").select("search", *KEY_COLUMNS, part.cast("decimal(28,18)").alias("part"))
    # Decimals add up alike in any order.
    scores = matches.groupBy("search", *KEY_COLUMNS).agg(F.round(F.sum("part"), 4).cast("double").alias("score"))
    top = top_k_per_group(scores, ["search"], [F.desc("score"), F.asc("blog_id"), F.asc("post_id")], k)
    return top.select("search", "rank", *KEY_COLUMNS, "score")


def search_sql(texts: list[str], k: int = 10) -> str:
    """Reference SQL (DuckDB) for a search over ``posts``; texts hold lower-case words."""
    searches = ", ".join("('{}')".format(t.replace("'", "''")) for t in texts)
    return (
        f"WITH p AS ({POST_TOKENS_SQL}), q AS (SELECT DISTINCT search, unnest(string_split(lower(search), ' ')) AS word FROM (VALUES {searches}) t(search)), "
        "f AS (SELECT blog_id, post_id, len(words) AS l, word, count(*) AS f FROM (SELECT *, unnest(words) AS word FROM p) GROUP BY ALL), "
        "n AS (SELECT word, count(*) AS n FROM f GROUP BY word), a AS (SELECT count(*) AS c, avg(len(words)) AS a FROM p), "
        "s AS (SELECT search, blog_id, post_id, round(sum(ln(1 + (c - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 4) AS score "
        "FROM q JOIN f USING (word) JOIN n USING (word), a GROUP BY search, blog_id, post_id) "
        "SELECT search, rank, blog_id, post_id, score FROM (SELECT *, "
        f"(row_number() OVER (PARTITION BY search ORDER BY score DESC, blog_id, post_id))::INTEGER AS rank FROM s) WHERE rank <= {k}"
    )
