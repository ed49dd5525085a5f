"""The post record and the flat table layout."""

from pyspark.sql import types as T

# The 14 fields of a raw post. Every field is nullable; (blog_id, post_id) is the key.
# comment_count is text because exports carry it both as a JSON number and quoted.
POST_SCHEMA = T.StructType(
    [
        T.StructField("blog_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("date_gmt", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_login", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("liker_ids", T.ArrayType(T.LongType())),
        T.StructField("like_count", T.IntegerType()),
        T.StructField("commenter_ids", T.ArrayType(T.LongType())),
        T.StructField("comment_count", T.StringType()),
    ]
)

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

KEY_COLUMNS = ["blog_id", "post_id"]

# Columns of the loaded table, partition columns (lang, year) last.
TABLE_COLUMNS = [
    "blog_id",
    "post_id",
    "url",
    "date_gmt",
    "ts_gmt",
    "title",
    "content",
    "author",
    "author_login",
    "author_id",
    "liker_ids",
    "like_count",
    "commenter_ids",
    "comment_count",
    "lang",
    "year",
]

PARTITION_COLUMNS = ["lang", "year"]
