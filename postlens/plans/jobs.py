"""End-to-end jobs: analyse and load posts, load JSON Lines exports, sample
records, count words and merge deliveries into the table.

Jobs act (they write tables and files). Their results are lazy DataFrames over
what they wrote, except the analysis job, which returns its few dozen computed
figures.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators import activity, engagement, sampling, words
from postlens.operators.joins import broadcast_if_small
from postlens.operators.keys import assert_unique_keys
from postlens.operators.prepare import clean_posts
from postlens.plans import warehouse
from postlens.plans.workspace import fresh_path, fresh_table_name
from postlens.sources import jsonl, table, text
from postlens.sources.schema import KEY_COLUMNS, PARTITION_COLUMNS, POST_COLUMNS, TABLE_COLUMNS

GATHERED_PART = 10  # small batches are merged together up to this part of the table's rows


def _figure(name, value) -> list:
    return [F.lit(name).alias("figure") if isinstance(name, str) else name.alias("figure"), value.cast("double").alias("value")]


def post_analysis(
    posts: DataFrame,
    table_name: str,
    table_path: str | None = None,
    mode: str = "errorifexists",
    latest_k: int = 10,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Validate posts, compute posting and like statistics, load the table and
    answer the three table queries; one row per figure (``figure``, ``value``).

    The raw posts are read once: the cleaned rows are persisted and reused by the
    key check, the statistics and the table write, and released once the
    figures (a few dozen rows) are computed. A repeated key aborts the run
    before anything is written. The table figures are read from the written
    table. Author ids never reach the driver. ``storage_level`` sets where the
    reused rows live (``DISK_ONLY`` keeps executor memory free on very large
    inputs); lost blocks are recomputed from the input.
    """
    spark = posts.sparkSession
    clean = clean_posts(posts, check_keys=False).persist(storage_level)
    try:
        return _analyse(spark, clean, table_name, table_path, mode, latest_k)
    finally:
        clean.unpersist()


def _analyse(spark: SparkSession, clean: DataFrame, table_name: str, table_path, mode: str, latest_k: int) -> DataFrame:
    """The body of ``post_analysis`` over the persisted cleaned rows."""
    assert_unique_keys(clean)
    table.write_posts_table(table.to_table_rows(clean), table_name, mode=mode, path=table_path, check_keys=False)

    dist = activity.posts_per_blog_distribution(clean)
    per_blog = dist.select(
        F.inline(
            F.array(
                *[
                    F.struct(*_figure(name, F.col(src)))
                    for name, src in [
                        ("blogs", "n_groups"),
                        ("posts_per_blog_mean", "mean"),
                        ("posts_per_blog_stddev", "stddev"),
                        ("posts_per_blog_min", "min"),
                        ("posts_per_blog_max", "max"),
                    ]
                ]
            )
        )
    )
    yearly = activity.latest_years(activity.mean_posts_per_blog_per_year(clean), latest_k).select(
        *_figure(F.concat(F.lit("mean_posts_per_blog_"), F.coalesce(F.col("year").cast("string"), F.lit("null"))), F.col("mean_posts_per_blog_per_year"))
    )
    share = engagement.non_author_like_share(clean).select(*_figure("non_author_like_pct", F.col("pct")))
    results = warehouse.sample_query_results(spark, table_name)
    by_lang = results["posts_by_language_2010"].select(
        *_figure(F.concat(F.lit("posts_2010_"), F.coalesce(F.col("lang"), F.lit("null"))), F.col("posts"))
    )
    comments = results["comments_en_january_2012"].select(*_figure("comments_en_2012_01", F.col("comments")))
    ratio = results["like_comment_ratio"].select(*_figure("like_comment_ratio", F.col("ratio")))
    out = per_blog
    for part in (yearly, share, by_lang, comments, ratio):
        out = out.unionByName(part)
    return spark.createDataFrame(out.collect(), out.schema)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer
    partitions (a gzipped file is read by one task), so the parsing that
    follows uses the whole cluster."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def load_jsonl(
    spark: SparkSession,
    path: str | list[str],
    table_name: str,
    quarantine_path: str,
    table_path: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Load JSON Lines export files (plain or gzipped, a file or a folder) into
    the partitioned table.

    Lines are parsed under the 14-field schema in one scan (spread over the
    cluster first when the files yield few read tasks); lines that are not
    JSON objects are written with their file path to ``quarantine_path`` (JSON
    Lines, a new folder); blank lines are skipped. A repeated key among the
    parsed posts aborts the load before the table is written. Returns the
    loaded table.
    """
    lines = spread(jsonl.read_post_files(spark, path))
    parsed = jsonl.parse_post_lines(lines, "line", keep_line=True).persist(StorageLevel.MEMORY_AND_DISK)
    posts = parsed.where(~F.col("malformed")).select(*POST_COLUMNS)
    assert_unique_keys(posts)
    jsonl.write_jsonl(parsed.where(F.col("malformed")).select("file", "line"), quarantine_path)
    rows = table.to_table_rows(clean_posts(posts, check_keys=False))
    table.write_posts_table(rows, table_name, mode=mode, path=table_path, check_keys=False)
    parsed.unpersist()
    return table.read_table(spark, table_name)


def sample_records(
    spark: SparkSession,
    in_path: str | list[str],
    out_path: str,
    n: int = 100,
    seed: int = 42,
    method: str = "exact",
    keys: list[str] = KEY_COLUMNS,
) -> DataFrame:
    """Write a reproducible sample of about ``n`` JSON Lines records.

    The original lines are written, so every value keeps its JSON type and the
    sample can be loaded like the full export. Lines that are not JSON objects
    are left out. ``method`` is ``exact`` (the ``n`` smallest seeded hashes of
    the key) or ``bernoulli`` (each record kept with probability ``n/N``).
    The sample goes to a new folder. Returns the written sample read back; without
    records it is empty.
    """
    records = jsonl.read_json_objects(spark, in_path, line_col="__line")
    records = records.withColumns({k: F.lit(None).cast("bigint") for k in keys if k not in records.columns})  # no record has them
    if method == "exact":
        sample = sampling.sample_exact(records, n, seed, keys)
    elif method == "bernoulli":
        sample = sampling.sample_bernoulli(records, n, seed)
    else:
        raise ValueError(f"method must be 'exact' or 'bernoulli', not {method!r}")
    sample.select("__line").write.text(out_path)
    return spark.read.schema(records.drop("__line").schema).options(**jsonl.JSON_OPTIONS).json(out_path)


def compare_with_sample(
    spark: SparkSession, in_path: str | list[str], sample_path: str, n: int = 100, seed: int = 42, runs: tuple[str, ...] = ("full", "sample")
) -> DataFrame:
    """The figures of :func:`post_analysis` over all posts of JSON Lines files beside
    those over an exact sample of ``n`` of them: ``figure``, ``full_value``, ``sample_value``.

    The sample is written to the new folder ``sample_path`` first and read from there.
    Each run loads its posts into a table of its own, and its authors are only those of
    its own posts. A value is NULL where a run does not give the figure; ``runs`` may
    name one run alone. A repeated key aborts.
    """
    sides = []
    for run in ("full", "sample"):
        if run not in runs:
            sides.append(spark.createDataFrame([], f"figure string, {run}_value double"))
            continue
        if run == "sample":
            sample_records(spark, in_path, sample_path, n, seed)
        lines = spread(jsonl.read_post_files(spark, in_path if run == "full" else sample_path))
        posts = jsonl.parse_post_lines(lines, "line").where(~F.col("malformed")).select(*POST_COLUMNS)
        figures = post_analysis(posts, fresh_table_name(f"{run}_posts"), table_path=fresh_path(spark, f"{run}-posts"))
        sides.append(figures.withColumnRenamed("value", f"{run}_value"))
    return sides[0].join(sides[1], on="figure", how="full")


def count_words(spark: SparkSession, path: str, threshold: int = 1) -> DataFrame:
    """Words of every text file under ``path`` with at least ``threshold``
    occurrences, most frequent first (ties by word); not collected."""
    lines = text.read_text_files(spark, path)
    return words.word_counts(lines, "value", threshold=threshold)


# Merging deliveries -------------------------------------------------------


def partition_filter(parts: list, by: list[str] = PARTITION_COLUMNS) -> Column:
    """A predicate selecting the given partitions by their values of ``by``, NULL-safe."""
    cond = F.lit(False)
    for part in parts:
        same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(by, part)]
        cond = cond | reduce(Column.__and__, same)
    return cond


def sql_value(v) -> str:
    return "NULL" if v is None else str(v) if isinstance(v, int) else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_rows(
    spark: SparkSession, table_name: str, new_rows: DataFrame, broadcast_keys: bool | None = None, made: dict | None = None
) -> int:
    """Replace table rows by key with ``new_rows`` (table layout), rewriting only
    the partitions that change; returns how many partitions were rewritten.

    A row whose ``lang`` or ``year`` changed leaves its old partition. One scan
    of the table's key and partition columns finds, per partition, its rows,
    the rows being replaced and the rows arriving. :func:`switch_partitions`
    writes the new partitions, with ``made``, and drops those left without rows. The new keys are
    broadcast when ``broadcast_keys`` is true, or, by default, when a bounded
    count shows they are few enough.
    """
    current = table.read_table(spark, table_name)
    new_keys = new_rows.select(*KEY_COLUMNS)
    if broadcast_keys is None:
        new_keys = broadcast_if_small(new_keys)
    elif broadcast_keys:
        new_keys = F.broadcast(new_keys)
    flagged = new_keys.withColumn("__new", F.lit(1))
    existing = (
        current.select(*KEY_COLUMNS, *PARTITION_COLUMNS)
        .join(flagged, on=KEY_COLUMNS, how="left")
        .select(*PARTITION_COLUMNS, F.lit(1).alias("rows"), F.coalesce("__new", F.lit(0)).alias("replaced"), F.lit(0).alias("added"))
    )
    added = new_rows.select(*PARTITION_COLUMNS, F.lit(0).alias("rows"), F.lit(0).alias("replaced"), F.lit(1).alias("added"))
    per_part = (
        existing.unionByName(added)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("rows").alias("rows"), F.sum("replaced").alias("replaced"), F.sum("added").alias("added"))
        .where((F.col("replaced") > 0) | (F.col("added") > 0))
        .collect()
    )
    if not per_part:
        return 0
    parts = [(r["lang"], r["year"]) for r in per_part]
    emptied = [(r["lang"], r["year"]) for r in per_part if r["added"] == 0 and r["rows"] == r["replaced"]]
    in_parts = current.where(partition_filter(parts))
    content = in_parts.join(new_keys, on=KEY_COLUMNS, how="left_anti").select(*TABLE_COLUMNS).unionByName(
        new_rows.select(*TABLE_COLUMNS)
    )
    switch_partitions(spark, table_name, content, emptied, {} if made is None else made)
    return len(parts)


def table_folder(spark: SparkSession, table_name: str) -> str:
    """The folder that holds a table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").where("col_name = 'Location'").collect()[0]["data_type"]


def partition_folders(rows: DataFrame, by: list[str]) -> dict[tuple, str]:
    """The folder of each partition that has rows, by its values of ``by``."""
    found = rows.groupBy(*by).agg(F.min("_metadata.file_path").alias("file")).collect()
    return {tuple(r[c] for c in by): unquote(r["file"].rpartition("/")[0]) for r in found}


def partition_spec(part: tuple, by: list[str]) -> str:
    return "PARTITION (" + ", ".join(f"{c} = {sql_value(v)}" for c, v in zip(by, part)) + ")"


def alter_partitions(spark: SparkSession, statements: Iterable[str]) -> None:
    """Run statements that each change another partition, several at a time, since they
    mostly wait for the catalog. The first failure is raised."""
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(spark.sql, statements))


def delete_made(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written."""
    old = spark._jvm.org.apache.hadoop.fs.Path(folder)
    old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)


def switch_partitions(
    spark: SparkSession,
    table_name: str,
    content: DataFrame,
    emptied: list,
    made: dict,
    by: list[str] = PARTITION_COLUMNS,
    layout: Callable[[DataFrame], DataFrame] = table.clustered_for_write,
) -> None:
    """Replace the partitions present in ``content`` and drop the ``emptied`` ones,
    leaving all others untouched. ``by`` names the partition columns.

    New files go to a new folder under ``_merged`` in the table's own. Once all are
    written, the table's partitions are pointed there each by itself, so a stop at any
    moment leaves each partition whole, old or new. ``made`` holds the folders that
    this run wrote by partition; those that are replaced are deleted last.
    :func:`bring_home` moves the partitions back to their own folders.
    """
    rows = content.select(*spark.table(table_name).columns)
    path = f"{table_folder(spark, table_name)}/_merged/{uuid.uuid4().hex}"
    layout(rows).write.partitionBy(*by).parquet(path)
    folders = partition_folders(spark.read.schema(rows.schema).parquet(path), by)
    if folders:
        new = " ".join(f"{partition_spec(part, by)} LOCATION {sql_value(folder)}" for part, folder in folders.items())
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {new}")
    alter_partitions(spark, [f"ALTER TABLE {table_name} {partition_spec(part, by)} SET LOCATION {sql_value(folder)}" for part, folder in folders.items()])
    alter_partitions(spark, [f"ALTER TABLE {table_name} DROP IF EXISTS {partition_spec(part, by)}" for part in emptied])
    for part in [*folders, *emptied]:
        if part in made:
            delete_made(spark, made.pop(part))
    made.update(folders)


def bring_home(spark: SparkSession, table_name: str, made: dict, by: list[str] = PARTITION_COLUMNS, layout: Callable[[DataFrame], DataFrame] = table.clustered_for_write) -> int:
    """Store partitions that lie under ``_merged`` in their own folders again, replacing
    the files there; returns how many.

    Until a partition's own folder is complete, the table reads the copy aside. What
    this run wrote there (``made``) is deleted at the end.
    """
    root = table_folder(spark, table_name)
    current = table.read_table(spark, table_name)
    away = {part: folder for part, folder in partition_folders(current, by).items() if "/_merged/" in folder}
    if away:
        rows = current.where(partition_filter(list(away), by))
        layout(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(root)
        spark.catalog.refreshTable(table_name)
        stored = spark.read.schema(current.schema).parquet(root).where(partition_filter(list(away), by))
        home = partition_folders(stored, by)
        alter_partitions(spark, [f"ALTER TABLE {table_name} {partition_spec(part, by)} SET LOCATION {sql_value(folder)}" for part, folder in home.items()])
    for folder in made.values():
        delete_made(spark, folder)
    made.clear()
    return len(away)


def empty_folders(spark: SparkSession, table_name: str, folders: list[str], by: list[str] = PARTITION_COLUMNS) -> None:
    """Write no rows over the files of partitions that have none left, so that nobody who
    reads the table's folder by path meets old posts."""
    for folder in folders:
        spark.createDataFrame([], spark.table(table_name).drop(*by).schema).write.mode("overwrite").parquet(folder)
    spark.catalog.refreshTable(table_name)


def delivery_plan(deliveries: DataFrame, fields: list[str] = POST_COLUMNS) -> DataFrame:
    """For each post and batch, the version that batch must write, if any: ``batch_id``
    and the post's ``fields``, its key among them.

    A batch writes a post when the latest version among the post's deliveries
    up to and including that batch arrived in that batch. The latest version
    per (post, batch) is a combinable ``max`` over a struct led by
    (``received_at``, ``update_id``); the running maximum then walks each
    post's batches, at most one row per batch, so no post's whole history
    lands in one task. The plan depends only on the delivery log, so applying
    a batch again after a stop or on a rerun makes the same changes.
    """
    per_batch = deliveries.groupBy(*KEY_COLUMNS, "batch_id").agg(
        F.max(F.struct("received_at", "update_id", *[c for c in fields if c not in KEY_COLUMNS])).alias("v")
    )
    history = Window.partitionBy(*KEY_COLUMNS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.withColumn(
        "best", F.max(F.struct(F.col("v.received_at").alias("received_at"), F.col("v.update_id").alias("update_id"))).over(history)
    )
    wins = running.where(F.struct(F.col("v.received_at").alias("received_at"), F.col("v.update_id").alias("update_id")) == F.col("best"))
    return wins.select("batch_id", *[F.col(f"v.{c}").alias(c) if c not in KEY_COLUMNS else F.col(c) for c in fields])


def partition_ledger(current: DataFrame, planned: DataFrame, max_broadcast_rows: int = 10_000_000) -> DataFrame:
    """Per batch, the partitions it touches and whether each ends up empty.

    ``planned`` holds the planned writes in table layout with ``batch_id``. A
    post's first write replaces every row that ``current`` has for it, so copies
    left in two partitions by an interrupted run go too; a later write replaces
    the one before. Arrivals (+1) and departures (-1) per (batch, partition) are
    accumulated over batches on top of each partition's starting size, so no batch
    needs to scan the table again.
    """
    starts = broadcast_if_small(planned.groupBy(*KEY_COLUMNS).agg(F.min("batch_id").alias("batch_id")), max_broadcast_rows)
    replaced = current.select(*KEY_COLUMNS, *PARTITION_COLUMNS).join(starts, on=KEY_COLUMNS)
    before = F.lag(F.struct(*PARTITION_COLUMNS)).over(Window.partitionBy(*KEY_COLUMNS).orderBy("batch_id"))
    moved = planned.select("batch_id", before.alias("old")).where("old IS NOT NULL").select("batch_id", "old.*")
    arrivals = planned.select("batch_id", *PARTITION_COLUMNS, F.lit(1).alias("delta"))
    departures = replaced.select("batch_id", *PARTITION_COLUMNS).unionByName(moved).withColumn("delta", F.lit(-1))
    deltas = arrivals.unionByName(departures).groupBy("batch_id", *PARTITION_COLUMNS).agg(F.sum("delta").alias("delta"))
    sizes = current.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("start")).select(
        F.col("lang").alias("s_lang"), F.col("year").alias("s_year"), "start"
    )
    by_part = Window.partitionBy(*PARTITION_COLUMNS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = deltas.join(
        sizes, on=F.col("lang").eqNullSafe(F.col("s_lang")) & F.col("year").eqNullSafe(F.col("s_year")), how="left"
    )
    return joined.select(
        "batch_id",
        *PARTITION_COLUMNS,
        ((F.coalesce("start", F.lit(0)) + F.sum("delta").over(by_part)) == 0).alias("emptied"),
    )


def by_batch(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored by ``batch_id``, so that reading one batch reads nothing else."""
    path = fresh_path(rows.sparkSession, name)
    rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def batch_groups(sizes: dict, most: int) -> list[list]:
    """Batch ids in ascending order, neighbours together while their ``sizes`` sum to
    at most ``most``."""
    groups: list[list] = []
    room = 0
    for batch_id in sorted(sizes):
        if not groups or sizes[batch_id] > room:
            groups.append([])
            room = most
        groups[-1].append(batch_id)
        room -= sizes[batch_id]
    return groups


def upsert_deliveries(spark: SparkSession, table_name: str, deliveries: DataFrame, max_broadcast_rows: int = 10_000_000) -> DataFrame:
    """Merge delivered post versions into the table, batch by batch in
    ``batch_id`` order; returns the table.

    For each post the version with the greatest ``received_at`` (ties: greatest
    ``update_id``) wins, even when it arrived in an earlier batch than a record
    carrying an older time. Posts only in the table keep their row; new posts
    are added. The plan of writes (stored by batch in the shared checkpoint folder)
    and the partition ledger are computed once. Small batches that follow each other are
    laid over one another in their order, up to a tenth of the table's rows, before the
    partitions they change are rewritten in one job. So the work grows with the
    rows delivered, not with the number of batches. In the end every
    partition lies in its own folder again, without files from before.
    """
    cleaned = clean_posts(delivery_plan(deliveries), check_keys=False)
    planned = by_batch(table.to_table_rows(cleaned, extra=("batch_id",)), "planned-writes")
    stored = partition_folders(table.read_table(spark, table_name), PARTITION_COLUMNS)
    ledger = partition_ledger(table.read_table(spark, table_name), planned, max_broadcast_rows).collect()
    counts = {r["batch_id"]: r["n"] for r in planned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    touched: dict = {}
    made: dict = {}
    for r in ledger:
        touched.setdefault(r["batch_id"], []).append(r)
    together = table.read_table(spark, table_name).count() // GATHERED_PART
    for group in batch_groups({b: counts.get(b, 0) for b in touched}, together):
        emptied = {(r["lang"], r["year"]): r["emptied"] for b in group for r in touched[b]}  # as the last batch leaves them
        rest = [c for c in TABLE_COLUMNS if c not in KEY_COLUMNS]
        last = planned.where(F.col("batch_id").isin(group)).groupBy(*KEY_COLUMNS).agg(F.max_by(F.struct(*rest), "batch_id").alias("v"))
        new_rows = last.select(*KEY_COLUMNS, "v.*").select(*TABLE_COLUMNS)
        new_keys = planned.where(F.col("batch_id").isin(group)).select(*KEY_COLUMNS)
        if sum(counts.get(b, 0) for b in group) <= max_broadcast_rows:
            new_keys = F.broadcast(new_keys)
        kept = table.read_table(spark, table_name).where(partition_filter(list(emptied))).join(new_keys, on=KEY_COLUMNS, how="left_anti")
        switch_partitions(spark, table_name, kept.unionByName(new_rows), [part for part, gone in emptied.items() if gone], made)
    left = partition_folders(table.read_table(spark, table_name), PARTITION_COLUMNS)
    bring_home(spark, table_name, made)
    empty_folders(spark, table_name, [folder for part, folder in stored.items() if part not in left and "/_merged/" not in folder])
    return table.read_table(spark, table_name)


# Reference SQL (DuckDB, over ``posts`` and ``post_updates``): the table after all
# deliveries are merged, in the table layout.
UPSERTED_TABLE_ROWS_SQL = (
    "WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY blog_id, post_id "
    "ORDER BY received_at DESC, update_id DESC) AS rn FROM post_updates) WHERE rn = 1), "
    f"merged AS (SELECT {', '.join(POST_COLUMNS)} FROM latest UNION ALL "
    f"SELECT {', '.join('p.' + c for c in POST_COLUMNS)} FROM posts p WHERE NOT EXISTS "
    "(SELECT 1 FROM latest l WHERE l.blog_id = p.blog_id AND l.post_id = p.post_id)), "
    + warehouse.PARTITIONED_TABLE_ROWS_SQL.replace("FROM posts)", "FROM merged)").removeprefix("WITH ")
)
