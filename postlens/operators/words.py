"""Word tokens and frequencies.

Counting explodes tokens row by row inside generated code, then groups by word;
the partial aggregation combines frequent words within each task, so a word like
"the" costs one shuffled row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import normalise_token, split_words, word_tokens
from postlens.functions.columns import DUCKDB_CLEAN_POSTS


def tokens(df: DataFrame, text: str = "value", ids: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per kept token: the ``ids`` columns, ``pos`` (1-based position
    among the line's kept tokens) and ``word``."""
    return df.select(*ids, F.posexplode(word_tokens(text)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_occurrences(df: DataFrame, text: str, by: tuple[Column | str, ...] = ()) -> DataFrame:
    """One row per token occurrence, with the ``by`` columns carried along."""
    raw = df.where(F.col(text).isNotNull()).select(*by, F.explode(split_words(text)).alias("word"))
    return raw.withColumn("word", normalise_token("word")).where(F.col("word") != "")


def word_counts(
    df: DataFrame, text: str = "value", threshold: int = 1, by: tuple[Column | str, ...] = (), ordered: bool = True
) -> DataFrame:
    """Occurrences per word (per ``by`` group), keeping counts >= ``threshold``.

    Without ``by`` and with ``ordered`` the result is sorted by count descending,
    then word ascending by code point.
    """
    occ = word_occurrences(df, text, by)
    keys = [c for c in occ.columns if c != "word"] + ["word"]
    counts = occ.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= threshold)
    if ordered and not by:
        counts = counts.orderBy(F.desc("count"), F.asc("word"))
    return counts


def top_words(df: DataFrame, text: str = "content", k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with ``rank`` (ties: word ascending)."""
    top = word_counts(df, text, ordered=False).orderBy(F.desc("count"), F.asc("word")).limit(k)
    # Ranks only the k rows left after the limit, so one task is enough.
    order = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def top_k_per_group(counts: DataFrame, group: list[str], order: list[Column], k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per group under a total ``order``, with ``rank``.

    Ranking a whole group in one task does not scale when a group is huge (one
    year can hold a third of all words). Rows are first ranked within
    ``buckets`` hash slices of each group, keeping ``k`` per slice; the global
    top ``k`` is always among those, so the final ranking sorts at most
    ``k * buckets`` rows per group.
    """
    salt = F.abs(F.xxhash64(*[c for c in counts.columns if c not in group])) % buckets
    sliced = counts.withColumn("__slice", salt)
    local = sliced.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*group, "__slice").orderBy(*order))
    ).where(F.col("__r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("__slice", "__r")


def top_words_per_group(df: DataFrame, group: str, text: str = "content", k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per value of ``group`` (NULL groups left out)."""
    counts = word_counts(df.where(F.col(group).isNotNull()), text, by=(group,), ordered=False)
    top = top_k_per_group(counts, [group], [F.desc("count"), F.asc("word")], k)
    return top.select(group, "rank", "word", "count")


# Reference SQL (DuckDB) for the word reports. DuckDB's lower() uses simple
# case mapping, so the SQL below first applies the two full-mapping rules that
# matter here: dotted capital I becomes "i" plus a combining dot above, and a
# capital sigma ending a word becomes a final sigma (apostrophes, periods and
# colons after it are skipped before looking for a following letter, as the
# Unicode rule skips case-ignorable characters).
_IGNORABLE = "chr(39) || chr(8217) || '.:'"
_LOWER = (
    "lower(regexp_replace(replace({0}, chr(304), 'i' || chr(775)), "
    "'(\\p{{L}})' || chr(931) || '([' || " + _IGNORABLE + " || ']*)([^\\p{{L}}' || " + _IGNORABLE + " || ']|$)', "
    "'\\1' || chr(962) || '\\2\\3', 'g'))"
)
_KEPT = (
    f"list_filter(list_transform(string_split_regex({_LOWER}, '[ \\r\\n]'), "
    "lambda t: regexp_replace(t, '\\.?,?$', '')), lambda t: t <> '')"
)

TOKENS_SQL = (
    f"SELECT line_id, unnest(generate_series(1, len(toks)))::INTEGER AS pos, unnest(toks) AS word "
    f"FROM (SELECT line_id, {_KEPT.format('value')} AS toks FROM text_lines)"
)

POST_TOKENS_SQL = f"SELECT blog_id, post_id, {_KEPT.format('concat_ws(chr(32), title, content)')} AS words FROM posts"

_POST_WORDS = f"SELECT *, unnest({_KEPT.format('content')}) AS word FROM posts WHERE content IS NOT NULL"

WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS count FROM ({_POST_WORDS}) GROUP BY word HAVING count(*) >= 2 "
    "ORDER BY count DESC, word"
)

TOP_WORDS_SQL = (
    "SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count FROM "
    f"(SELECT word, count(*) AS count FROM ({_POST_WORDS}) GROUP BY word) ORDER BY count DESC, word LIMIT 100"
)

WORD_COUNTS_BY_LANG_SQL = (
    f"SELECT CASE WHEN lang <> '' THEN lang END AS lang, word, count(*) AS count FROM ({_POST_WORDS}) "
    "GROUP BY 1, 2 HAVING count(*) >= 2"
)

TOP_WORDS_PER_YEAR_SQL = (
    f"WITH c AS ({DUCKDB_CLEAN_POSTS}), w AS (SELECT yr, unnest({_KEPT.format('content')}) AS word FROM c "
    "WHERE content IS NOT NULL AND yr IS NOT NULL), n AS (SELECT yr, word, count(*) AS count FROM w GROUP BY yr, word) "
    "SELECT year, rank, word, count FROM (SELECT yr AS year, "
    "(row_number() OVER (PARTITION BY yr ORDER BY count DESC, word))::INTEGER AS rank, word, count FROM n) "
    "WHERE rank <= 20"
)

WORD_COUNTS_DOCUMENTS_SQL = (
    f"SELECT word, count(*) AS count FROM (SELECT unnest({_KEPT.format('text')}) AS word FROM documents "
    "WHERE text IS NOT NULL) GROUP BY word HAVING count(*) >= 2 ORDER BY count DESC, word"
)
