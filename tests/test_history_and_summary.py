"""The post history and the daily summary against reference SQL, with late deliveries,
restarts and reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens.plans import history, reports, summary
from postlens.plans.workspace import fresh_path, fresh_table_name
from postlens.sources.schema import POST_COLUMNS
from tests import duck
from tests.rows import assert_rows_equal


@pytest.fixture(scope="module")
def tables(spark, small):
    return reports.raw_posts(spark, small), reports.read_table_file(spark, small, "post_updates")


@pytest.mark.parametrize("base", ["small", "odd"])
def test_history_matches_reference_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    assert_rows_equal(reports.post_history_job(spark, folder).collect(), duck.query(folder, history.POST_HISTORY_SQL))


def test_later_deliveries_leave_the_same_history(spark, small, tables):
    posts, deliveries = tables
    name = fresh_table_name("history")
    history.write_history(spark, name, posts, deliveries.where("batch_id <= 40"), fresh_path(spark, "history"), slots=8)
    for _ in range(2):  # the second run changes nothing
        got = history.extend_history(spark, name, posts, deliveries, 41)
        assert_rows_equal(got.collect(), duck.query(small, history.POST_HISTORY_SQL))


def test_late_and_returning_states(spark, tables):
    posts, deliveries = tables
    day = lambda n: dt.datetime(2020, 1, n)
    row = lambda title, **more: {c: None for c in POST_COLUMNS} | {"blog_id": 1, "post_id": 1, "title": title, "liker_ids": [1, None]} | more
    first = spark.createDataFrame([row("a")], posts.schema)
    log = [
        row("a", update_id=1, batch_id=1, received_at=day(2)), row("b", update_id=2, batch_id=1, received_at=day(5)),
        row("a", update_id=4, batch_id=2, received_at=day(3), liker_ids=[1]), row("a", update_id=3, batch_id=2, received_at=day(9)),
        row("c", update_id=5, batch_id=2, received_at=day(9)), row("new", update_id=6, batch_id=2, received_at=day(4), post_id=2),
    ]
    found = history.post_history(history.post_states(first, spark.createDataFrame(log, deliveries.schema)))
    got = [(r.post_id, r.version, r.title, r.liker_ids, r.valid_from, r.valid_to) for r in found.orderBy("post_id", "version").collect()]
    assert got == [
        (1, 1, "a", [1, None], None, day(3)), (1, 2, "a", [1], day(3), day(5)), (1, 3, "b", [1, None], day(5), day(9)),
        (1, 4, "a", [1, None], day(9), day(9)), (1, 5, "c", [1, None], day(9), None), (2, 1, "new", [1, None], day(4), None),
    ]
    titles = lambda when: sorted(r.title for r in history.posts_at(found, when).collect())
    assert [titles(day(n)) for n in (1, 4, 5, 9)] == [["a"], ["a", "new"], ["b", "new"], ["c", "new"]]


@pytest.mark.parametrize("base", ["small", "odd"])
def test_summary_matches_reference_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    assert_rows_equal(reports.daily_summary_job(spark, folder).collect(), duck.query(folder, summary.DAILY_SUMMARY_SQL))


def test_a_stopped_summary_is_completed(spark, small, tables, monkeypatch):
    posts, deliveries = tables
    name = fresh_table_name("summary")
    summary.write_summary(spark, name, posts, fresh_path(spark, "summary"))
    summary.update_summary(spark, name, posts, deliveries.where("batch_id <= 30"))
    real = type(spark).sql
    last = max(r[0] for r in deliveries.select("batch_id").collect())

    def stopping(self, query, *args, **kwargs):
        if f"batch_id = {last})" in query:
            raise KeyboardInterrupt
        return real(self, query, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(type(spark), "sql", stopping)
        summary.update_summary(spark, name, posts, deliveries)
    for _ in range(2):
        got = summary.update_summary(spark, name, posts, deliveries).collect()
        assert_rows_equal(got, duck.query(small, summary.DAILY_SUMMARY_SQL))
