"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Scheme and authority at the start of a URI ("file:", "hdfs://host:8020").
URI_PREFIX = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path part of a path's fully qualified URI (no scheme or authority)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under a folder, one row per line.

    Returns ``file``, the file's path relative to ``path``, and ``value``, the
    line without its ending. Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; empty
    lines give ``''``. Gzipped files are decompressed.
    """
    root = qualified_path(spark, path) + "/"
    # The path is percent-encoded, but a plus sign in it is a plus sign.
    full = F.url_decode(F.replace(F.regexp_replace(F.col("_metadata.file_path"), URI_PREFIX, ""), F.lit("+"), F.lit("%2B")))
    relative = F.when(full.startswith(root), F.substring(full, len(root) + 1, 1 << 30)).otherwise(full)
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(relative.alias("file"), F.col("value"))
    )
