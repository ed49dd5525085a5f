"""Ready-made reports over a folder of Parquet tables.

Each function takes a session and the folder holding ``posts.parquet`` (and,
where needed, ``post_updates.parquet``, ``post_lines.parquet``,
``text_lines.parquet`` or ``documents.parquet``) and returns a lazy DataFrame.
Reports that use the loaded table first write it to a fresh location under the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import coerce_int
from postlens.operators import activity, approx, engagement, graph, keys, langid, prepare, quality, sampling, undated, updates, words
from postlens.plans import exports, history, jobs, search, summary, warehouse
from postlens.plans.workspace import fresh_path, fresh_table_name, materialise
from postlens.sources import jsonl, table
from postlens.sources.schema import POST_COLUMNS, TABLE_COLUMNS

logger = logging.getLogger(__name__)

SEARCHES = ["Photos from my phone", "night bus", "ЧТО не"]
POST_SEARCH_SQL = search.search_sql(SEARCHES)


def read_table_file(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def raw_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table_file(spark, base_dir, "posts")


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned posts without the key assertion (for reports that do not load)."""
    return prepare.clean_posts(raw_posts(spark, base_dir), check_keys=False)


def load_table(spark: SparkSession, base_dir: str, name: str = "posts") -> str:
    """Check keys, write the partitioned table to a fresh location, return its name."""
    rows = table.to_table_rows(prepare.clean_posts(raw_posts(spark, base_dir), check_keys=False))
    qualified = fresh_table_name(name)
    table.write_posts_table(rows, qualified, path=fresh_path(spark, name))
    return qualified


# Activity -----------------------------------------------------------------


def group_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.group_size_distribution(raw_posts(spark, base_dir), "author_id")


def posts_per_blog_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.posts_per_blog_distribution(raw_posts(spark, base_dir))


def posts_per_author_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of all authors' output; posts without an author id are left out."""
    return activity.group_size_distribution(raw_posts(spark, base_dir).where("author_id IS NOT NULL"), "author_id")


def posts_per_blog_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    dist = activity.posts_per_blog_distribution(raw_posts(spark, base_dir))
    return activity.describe_distribution(dist, "posts_per_blog")


def posts_per_blog_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.posts_per_blog_counts(raw_posts(spark, base_dir))


def mean_posts_per_blog_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.mean_posts_per_blog_per_year(cleaned(spark, base_dir))


def latest_years_mean_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.latest_years(activity.mean_posts_per_blog_per_year(cleaned(spark, base_dir)), 10)


def posts_per_lang_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.posts_per_lang_year(cleaned(spark, base_dir))


def monthly_posts_per_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.monthly_posts_per_lang(cleaned(spark, base_dir))


def comments_per_lang_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.comments_per_lang_month(cleaned(spark, base_dir))


def blog_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.blog_activity_span(cleaned(spark, base_dir))


def new_blogs_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.new_blogs_per_year(cleaned(spark, base_dir))


def blog_cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.blog_cohort_activity(cleaned(spark, base_dir))


def active_blogs_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.active_blogs_per_year(cleaned(spark, base_dir))


def blog_size_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.blog_size_skew(raw_posts(spark, base_dir))


def language_mix_per_blog(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.language_mix_per_blog(raw_posts(spark, base_dir))


# Approximate statistics ---------------------------------------------------


def approx_distinct_likers_per_blog(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_likers_per_blog(raw_posts(spark, base_dir))


def approx_posts_per_blog_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_posts_per_blog_quantiles(raw_posts(spark, base_dir))


def approx_content_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_content_length_quantiles(raw_posts(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_words(raw_posts(spark, base_dir), "content", 100)


# Likes and authors --------------------------------------------------------


def like_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.like_edges(raw_posts(spark, base_dir))


def non_author_like_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.non_author_like_edges(raw_posts(spark, base_dir))


def distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.distinct_authors(raw_posts(spark, base_dir))


def non_author_like_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.non_author_like_share(raw_posts(spark, base_dir))


def non_author_like_share_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.non_author_like_share_by_lang(raw_posts(spark, base_dir))


def non_author_like_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.non_author_like_share_by_year(cleaned(spark, base_dir))


def blog_like_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.blog_like_summary(raw_posts(spark, base_dir))


def top_likers(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.top_likers(raw_posts(spark, base_dir), 100)


def top_posts_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.top_posts_per_year(cleaned(spark, base_dir))


def self_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.self_likes(raw_posts(spark, base_dir))


def likes_per_post_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.likes_per_post_histogram(raw_posts(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.user_profiles(raw_posts(spark, base_dir))


def comment_like_correlation_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.comment_like_correlation_by_lang(raw_posts(spark, base_dir))


# Preparation and validation -----------------------------------------------


def duplicate_post_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return keys.duplicate_keys(read_table_file(spark, base_dir, "post_updates"))


def unique_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return keys.checked_key_summary(raw_posts(spark, base_dir))


def coerce_comment_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_posts(spark, base_dir).select("blog_id", "post_id", coerce_int("comment_count").alias("comment_count"))


def parse_publish_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.with_publish_time(raw_posts(spark, base_dir).select("blog_id", "post_id", "date_gmt")).select(
        "blog_id", "post_id", "ts_gmt", "date_gmt", "year"
    )


def flatten_id_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.flatten_id_lists(raw_posts(spark, base_dir).select("blog_id", "post_id", "liker_ids", "commenter_ids"))


def clean_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.clean_posts(raw_posts(spark, base_dir), check_keys=True)


def like_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.like_count_mismatch(raw_posts(spark, base_dir))


def comment_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.comment_count_mismatch(raw_posts(spark, base_dir))


def invalid_publish_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_publish_dates(raw_posts(spark, base_dir))


def undated_post_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return undated.undated_post_years(raw_posts(spark, base_dir))


def content_length_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.content_length_by_lang(raw_posts(spark, base_dir))


def multi_blog_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.multi_blog_authors(raw_posts(spark, base_dir))


def author_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.author_name_variants(raw_posts(spark, base_dir))


# Sampling -----------------------------------------------------------------


def sample_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_exact(raw_posts(spark, base_dir), 100, 42)


def sample_bernoulli(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_bernoulli(raw_posts(spark, base_dir), 100, 42)


# Words --------------------------------------------------------------------


def tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.tokens(read_table_file(spark, base_dir, "text_lines"), "value", ("line_id",))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.word_counts(raw_posts(spark, base_dir), "content", threshold=2)


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.top_words(raw_posts(spark, base_dir), "content", 100)


def word_counts_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = raw_posts(spark, base_dir).withColumn("lang", F.when(F.col("lang") != "", F.col("lang")))
    return words.word_counts(posts, "content", threshold=2, by=("lang",), ordered=False)


def top_words_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.top_words_per_group(cleaned(spark, base_dir), "year", "content", 20)


def word_counts_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.word_counts(read_table_file(spark, base_dir, "documents"), "text", threshold=2)


# Export lines -------------------------------------------------------------


def jsonl_typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table_file(spark, base_dir, "post_lines").select("line_id", "line")
    return jsonl.parse_post_lines(lines, "line")


def malformed_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return jsonl.malformed_lines(read_table_file(spark, base_dir, "post_lines").select("line_id", "file", "line_no", "line"))


def export_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return jsonl.field_profile(read_table_file(spark, base_dir, "post_lines").select("line"))


# Deliveries ---------------------------------------------------------------


def latest_post_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return updates.latest_post_versions(read_table_file(spark, base_dir, "post_updates"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return updates.late_arrivals(read_table_file(spark, base_dir, "post_updates"))


def backdated_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return updates.backdated_posts(read_table_file(spark, base_dir, "post_updates"), raw_posts(spark, base_dir))


def received_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return updates.received_per_batch(read_table_file(spark, base_dir, "post_updates"), raw_posts(spark, base_dir))


def like_growth_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return updates.like_growth_per_batch(read_table_file(spark, base_dir, "post_updates"), raw_posts(spark, base_dir))


def like_lag_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return updates.like_lag_days(read_table_file(spark, base_dir, "post_updates"), raw_posts(spark, base_dir))


# The loaded table ---------------------------------------------------------


def partitioned_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    return table.read_table(spark, load_table(spark, base_dir))


def posts_in_period(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = table.read_table(spark, load_table(spark, base_dir))
    return warehouse.posts_in_period(loaded, dt.date(2012, 1, 1), dt.date(2012, 1, 31), ["en", "es"])


def posts_by_language_2010(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.sample_query_results(spark, load_table(spark, base_dir))["posts_by_language_2010"]


def comments_en_january_2012(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.sample_query_results(spark, load_table(spark, base_dir))["comments_en_january_2012"]


def like_comment_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.sample_query_results(spark, load_table(spark, base_dir))["like_comment_ratio"]


def adhoc_sql_over_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample statements run as ad-hoc SQL with parameters; one row per
    result row: the statement text and the row as JSON."""
    name = load_table(spark, base_dir)
    statements = [
        warehouse.POSTS_PER_LANGUAGE_IN_PERIOD,
        warehouse.COMMENTS_FOR_LANGUAGE_IN_PERIOD,
        warehouse.LIKE_COMMENT_RATIO,
    ]
    args = {"table": name, "lo": dt.date(2012, 1, 1), "hi": dt.date(2012, 12, 31), "lang": "en"}
    results = warehouse.run_sql(spark, statements, args)
    parts = [df.select(F.lit(text).alias("statement"), F.to_json(F.struct(*df.columns)).alias("row")) for text, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs ---------------------------------------------------------------------


def post_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole analysis run over the posts table; one row per figure."""
    return jobs.post_analysis(raw_posts(spark, base_dir), fresh_table_name("posts"), table_path=fresh_path(spark, "posts"))


def upsert_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the posts table, then merge every delivery batch into it."""
    name = load_table(spark, base_dir)
    return jobs.upsert_deliveries(spark, name, read_table_file(spark, base_dir, "post_updates")).select(*TABLE_COLUMNS)


def post_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every post with its period, written as a table."""
    posts, deliveries = raw_posts(spark, base_dir), read_table_file(spark, base_dir, "post_updates")
    return history.write_history(spark, fresh_table_name("history"), posts, deliveries, fresh_path(spark, "history"))


def daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, likes and comments per language and day, after all deliveries."""
    posts, name = raw_posts(spark, base_dir), fresh_table_name("summary")
    summary.write_summary(spark, name, posts, fresh_path(spark, "summary"))
    return summary.update_summary(spark, name, posts, read_table_file(spark, base_dir, "post_updates"))


def reload_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the loaded posts by the latest delivered versions; one row per difference."""
    view = fresh_table_name("current_posts")
    exports.publish(spark, view, load_table(spark, base_dir))
    export = latest_post_versions(spark, base_dir).select(*POST_COLUMNS)
    return exports.reload_posts(spark, view, export, fresh_path(spark, "releases"))


def add_export_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the posts table, then append an export that has further fields."""
    lines = read_table_file(spark, base_dir, "post_lines")
    return exports.add_export_fields(spark, load_table(spark, base_dir), lines, fresh_path(spark, "quarantine"))


def post_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index all posts, then search the index for ``SEARCHES``."""
    index = fresh_table_name("post_index")
    search.write_index(raw_posts(spark, base_dir), index, fresh_path(spark, "post-index"))
    return search.search_posts(spark, index, SEARCHES)


def jsonl_write_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write posts as JSON Lines to a new folder and read them back typed."""
    path = fresh_path(spark, "posts-jsonl")
    jsonl.write_jsonl(raw_posts(spark, base_dir), path)
    return jsonl.read_posts_jsonl(spark, path)


# Author graph -------------------------------------------------------------


def author_to_author_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.author_to_author_likes(raw_posts(spark, base_dir))


def reciprocal_author_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.reciprocal_author_likes(graph.author_to_author_likes(raw_posts(spark, base_dir)))


def author_like_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.author_like_pagerank(raw_posts(spark, base_dir))


def author_like_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.author_like_components(raw_posts(spark, base_dir))


# Language -----------------------------------------------------------------


def language_detection_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on posts outside the hold-out, save the model, predict every post.

    The held-out accuracy is written as JSON next to the model
    (``<model>-accuracy``) and logged.
    """
    posts = raw_posts(spark, base_dir)
    path = fresh_path(spark, "langid-model")
    langid.train(posts).save(path)
    predictions = materialise(langid.predict(PipelineModel.load(path), posts), "languages")
    score = langid.held_out_accuracy(posts, predictions)
    score.write.json(f"{path}-accuracy")
    row = spark.read.json(f"{path}-accuracy").collect()[0]
    logger.info("language model %s: held-out accuracy %s over %s posts", path, row["accuracy"], row["posts"])
    return predictions
