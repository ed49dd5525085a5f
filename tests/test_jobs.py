"""End-to-end jobs on the small tables and on files the tests write."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators.keys import DuplicateKeyError
from postlens.plans import jobs, reports
from postlens.plans.workspace import fresh_path, fresh_table_name
from postlens.sources import table
from postlens.sources.schema import POST_COLUMNS, TABLE_COLUMNS
from tests import duck
from tests.rows import assert_rows_equal


def test_post_analysis_figures_match_the_single_reports(spark, small):
    figures = {r.figure: r.value for r in reports.post_analysis_job(spark, small).collect()}
    dist = reports.posts_per_blog_distribution(spark, small).collect()[0]
    assert figures["blogs"] == dist.n_groups
    assert figures["posts_per_blog_mean"] == pytest.approx(dist.mean)
    assert figures["posts_per_blog_stddev"] == pytest.approx(dist.stddev)
    years = reports.latest_years_mean_posts(spark, small).collect()
    for r in years:
        assert figures[f"mean_posts_per_blog_{r.year}"] == pytest.approx(r.mean_posts_per_blog_per_year)
    assert figures["non_author_like_pct"] == pytest.approx(reports.non_author_like_share(spark, small).collect()[0].pct)
    for r in reports.posts_by_language_2010(spark, small).collect():
        assert figures[f"posts_2010_{r.lang if r.lang is not None else 'null'}"] == r.posts
    ratio = reports.like_comment_ratio(spark, small).collect()[0].ratio
    assert figures["like_comment_ratio"] == pytest.approx(ratio)
    comments = reports.comments_en_january_2012(spark, small).collect()[0].comments
    assert figures["comments_en_2012_01"] == (None if comments is None else pytest.approx(comments))


def test_post_analysis_aborts_before_writing_on_a_repeated_key(spark, small):
    posts = reports.raw_posts(spark, small)
    doubled = posts.unionByName(posts.limit(1))
    name = fresh_table_name("posts")
    with pytest.raises(DuplicateKeyError):
        jobs.post_analysis(doubled, name, table_path=fresh_path(spark, "posts"))
    assert not spark.catalog.tableExists(name)


def test_table_write_modes(spark, small):
    rows = table.table_rows_from_raw(reports.raw_posts(spark, small))
    name, path = fresh_table_name("posts"), fresh_path(spark, "posts")
    table.write_posts_table(rows, name, path=path)
    with pytest.raises(Exception):
        table.write_posts_table(rows, name, path=path)
    table.write_posts_table(rows, name, mode="overwrite", path=path)
    assert spark.table(name).count() == rows.count()
    assert spark.table(name).columns == TABLE_COLUMNS
    current = spark.catalog.currentDatabase()
    table.write_posts_table(rows, "postlens_checks.posts_db_check", path=fresh_path(spark, "posts"))
    assert spark.catalog.currentDatabase() == current


def test_table_reads_prune_partitions(spark, small):
    name = reports.load_table(spark, small)
    plan = spark.sql(
        "SELECT * FROM {t} WHERE lang = 'en' AND year = 2012".format(t=name)
    )._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(lang" in plan


def test_upsert_matches_reference_sql_and_reruns_to_the_same_table(spark, small):
    name = reports.load_table(spark, small)
    deliveries = reports.read_table_file(spark, small, "post_updates")
    first = jobs.upsert_deliveries(spark, name, deliveries).select(*TABLE_COLUMNS).collect()
    assert_rows_equal(first, duck.query(small, jobs.UPSERTED_TABLE_ROWS_SQL))
    second = jobs.upsert_deliveries(spark, name, deliveries).select(*TABLE_COLUMNS).collect()
    assert_rows_equal(second, first)


def test_small_batches_are_merged_together_in_order(spark, small, monkeypatch):
    assert jobs.batch_groups({3: 5, 1: 4, 2: 6, 4: 20, 5: 1}, 10) == [[1, 2], [3], [4], [5]]
    # Made up for the test: one post delivered by 30 batches, in turn to two languages.
    name = reports.load_table(spark, small)
    one = reports.read_table_file(spark, small, "post_updates").limit(1).drop("batch_id", "update_id", "received_at", "lang")
    many = one.crossJoin(spark.range(1, 31)).selectExpr(
        "*", "int(id) as batch_id", "id as update_id", "timestamp_ntz'2020-01-01' + make_dt_interval(int(id)) as received_at", "if(id % 2 = 0, 'xa', 'xb') as lang"
    )
    switches, plain = [], jobs.switch_partitions
    monkeypatch.setattr(jobs, "switch_partitions", lambda *args, **kwargs: (switches.append(1), plain(*args, **kwargs)))
    got = jobs.upsert_deliveries(spark, name, many.drop("id")).where("lang IN ('xa', 'xb')").collect()
    assert [r.lang for r in got] == ["xa"] and len(switches) < 5


def test_upsert_removes_copies_left_by_an_interrupted_run(spark, small):
    deliveries = reports.read_table_file(spark, small, "post_updates")
    # Made up for the test: delivered posts that also stand in other partitions,
    # as after a stop between writing new partitions and dropping old ones.
    moved = deliveries.select("blog_id", "post_id").distinct()
    name = reports.load_table(spark, small)
    stale = table.read_table(spark, name).join(moved, on=["blog_id", "post_id"], how="left_semi").select(*TABLE_COLUMNS)
    assert stale.count() > 0
    for year in (1901, 2012):
        table.write_posts_table(stale.withColumn("year", F.lit(year)), name, mode="append", check_keys=False)
    got = jobs.upsert_deliveries(spark, name, deliveries).select(*TABLE_COLUMNS)
    assert_rows_equal(got.collect(), duck.query(small, jobs.UPSERTED_TABLE_ROWS_SQL))


@pytest.mark.parametrize("stop_at", ["ADD IF NOT EXISTS", "SET LOCATION", "DROP IF EXISTS"])
def test_a_stopped_switch_loses_no_post_and_can_be_repeated(spark, small, monkeypatch, stop_at):
    name = reports.load_table(spark, small)
    keys = ["blog_id", "post_id"]
    before = {tuple(r) for r in table.read_table(spark, name).select(*keys).collect()}
    lang, year = table.read_table(spark, name).where("lang IS NOT NULL AND year IS NOT NULL").select("lang", "year").first()
    # Made up for the test: a whole partition's posts move to a language that needs escaping.
    moved = table.read_table(spark, name).where((F.col("lang") == lang) & (F.col("year") == year)).withColumn("lang", F.lit("a/b'c\\d %"))
    moved = moved.select(*TABLE_COLUMNS).checkpoint()
    plain = type(spark).sql

    def stopping(self, query, *args, **kwargs):
        if stop_at in query:
            raise KeyboardInterrupt
        return plain(self, query, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopping)
        with pytest.raises(KeyboardInterrupt):
            jobs.replace_rows(spark, name, moved)
    assert {tuple(r) for r in table.read_table(spark, name).select(*keys).collect()} == before
    jobs.replace_rows(spark, name, moved)
    after = table.read_table(spark, name)
    assert after.count() == len(before) and {tuple(r) for r in after.select(*keys).collect()} == before
    assert after.where(F.col("lang") == "a/b'c\\d %").count() == moved.count()


def test_replace_rows_rewrites_only_changed_partitions(spark, small):
    name = reports.load_table(spark, small)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()[0].data_type
    root = location.removeprefix("file:")

    def stamps():
        out = {}
        for d, _, files in os.walk(root):
            for f in files:
                if f.endswith(".parquet"):
                    out[os.path.join(d, f)] = os.stat(os.path.join(d, f)).st_mtime_ns
        return out

    before = stamps()
    one = table.read_table(spark, name).where(F.col("year") == 2012).limit(1).withColumn("title", F.lit("edited"))
    changed_lang, changed_year = one.select("lang", "year").collect()[0]
    jobs.replace_rows(spark, name, one)
    after = stamps()
    changed_dir = f"lang={changed_lang}" + os.sep + f"year={changed_year}"
    untouched = {p: t for p, t in before.items() if changed_dir not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    assert table.read_table(spark, name).where(F.col("title") == "edited").count() == 1
    assert table.read_table(spark, name).count() == reports.raw_posts(spark, small).count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_jsonl_round_trip_keeps_every_value(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    back = reports.jsonl_write_roundtrip(spark, base_dir)
    assert back.columns == POST_COLUMNS
    assert_rows_equal(back.collect(), reports.raw_posts(spark, base_dir).collect())


def _write_export(folder, name, lines, compress=False):
    os.makedirs(folder, exist_ok=True)
    data = "\n".join(lines).encode("utf-8")
    opener = gzip.open if compress else open
    with opener(os.path.join(folder, name + (".gz" if compress else "")), "wb") as fh:
        fh.write(data)


def _export_lines():
    # Made-up export lines for the test: valid posts in varied shapes plus a
    # truncated object, an HTML page, single quotes and a blank line.
    good = [
        {"blog_id": 1, "post_id": 1, "lang": "en", "date_gmt": "2012-01-31 10:00:00", "comment_count": 3, "liker_ids": [5, None, 5]},
        {"post_id": 2, "blog_id": 1, "lang": "", "comment_count": "4", "like_count": "2", "tags": ["x"], "meta": {"a": 1}},
        {"blog_id": 2, "post_id": 1, "title": "café \\/ ok", "date_gmt": "0000-00-00 00:00:00"},
    ]
    lines = [json.dumps(g) for g in good]
    lines[0] = lines[0] + "\r"
    return lines + ['{"blog_id": 3, "post_id":', "<html><body>error</body></html>", "{'blog_id': 4, 'post_id': 1}", "   "]


def test_load_jsonl_quarantines_bad_lines_and_loads_the_rest(spark):
    folder = fresh_path(spark, "export").removeprefix("file:")
    lines = _export_lines()
    _write_export(folder, "a.jsonl", lines[:3])
    _write_export(folder, "b.jsonl", lines[3:], compress=True)
    name, quarantine = fresh_table_name("exports"), fresh_path(spark, "quarantine")
    loaded = jobs.load_jsonl(spark, folder, name, quarantine, table_path=fresh_path(spark, "exports"))
    rows = {(r.blog_id, r.post_id): r for r in loaded.collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1)}
    assert rows[(1, 1)].comment_count == 3 and rows[(1, 1)].liker_ids == "5,5" and rows[(1, 1)].year == 2012
    assert rows[(1, 2)].lang is None and rows[(1, 2)].like_count is None and rows[(1, 2)].comment_count == 4
    assert rows[(2, 1)].year is None and rows[(2, 1)].title == "café \\/ ok"
    bad = spark.read.json(quarantine).collect()
    assert len(bad) == 3 and all(r.file.endswith("b.jsonl.gz") for r in bad)


def test_load_jsonl_aborts_on_a_repeated_key(spark):
    folder = fresh_path(spark, "export").removeprefix("file:")
    _write_export(folder, "a.jsonl", ['{"blog_id": 1, "post_id": 1}', '{"blog_id": 1, "post_id": 1, "title": "again"}'])
    name = fresh_table_name("exports")
    with pytest.raises(DuplicateKeyError):
        jobs.load_jsonl(spark, folder, name, fresh_path(spark, "quarantine"), table_path=fresh_path(spark, "exports"))
    assert not spark.catalog.tableExists(name)


def test_sample_records_keeps_extra_fields_and_is_exact(spark):
    folder = fresh_path(spark, "export").removeprefix("file:")
    lines = [json.dumps({"blog_id": b, "post_id": p, "tags": ["t"], "meta": {"k": b}}) for b in range(1, 6) for p in range(1, 11)]
    _write_export(folder, "a.jsonl", lines + ["not json"])
    out = jobs.sample_records(spark, folder, fresh_path(spark, "sample"), n=7, seed=42)
    assert out.count() == 7 and {"tags", "meta"} <= set(out.columns)
    import hashlib

    want = sorted(((hashlib.md5(f"42:{b}:{p}".encode()).hexdigest(), b, p) for b in range(1, 6) for p in range(1, 11)))[:7]
    assert sorted((r.blog_id, r.post_id) for r in out.collect()) == sorted((b, p) for _, b, p in want)
    bern = jobs.sample_records(spark, folder, fresh_path(spark, "sample"), n=10, method="bernoulli")
    assert 0 <= bern.count() <= 50


def test_count_words_reads_every_file(spark):
    folder = fresh_path(spark, "texts").removeprefix("file:")
    _write_export(folder, "one.txt", ["Hello world", "Goodbye, world."])
    _write_export(os.path.join(folder, "sub"), "two.txt", ["world\r", ""], compress=True)
    got = [tuple(r) for r in jobs.count_words(spark, folder, threshold=1).collect()]
    assert got == [("world", 3), ("goodbye", 1), ("hello", 1)]


def test_sample_of_files_without_records_is_empty(spark):
    folder = fresh_path(spark, "no-records")
    spark.createDataFrame([("not json",), ("",)], "value string").write.text(folder)
    assert jobs.sample_records(spark, folder, fresh_path(spark, "sample")).count() == 0
