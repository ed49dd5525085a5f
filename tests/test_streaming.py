"""Streaming loads on small made-up files: exactly-once files and key clashes."""

from __future__ import annotations

import json
import os

import pytest

from postlens.plans.workspace import fresh_path
from postlens.sources import table
from postlens.streaming import counters


def _drop(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w") as fh:
        fh.write("\n".join(records))
    os.replace(tmp, os.path.join(folder, name))


def _epoch(spark, posts):
    # Made-up export lines for the test.
    return spark.createDataFrame([("f.jsonl", json.dumps({"blog_id": b, "post_id": p, "lang": "en"})) for b, p in posts], "file string, line string")


def test_word_count_stream_resumes_without_double_counting(spark):
    source = fresh_path(spark, "lines")
    out, ck = fresh_path(spark, "counts"), fresh_path(spark, "counts-ck")
    schema = "value string"
    spark.createDataFrame([("a b a",), ("c",)], schema).coalesce(1).write.parquet(f"{source}/0")
    stream = spark.readStream.schema(schema).parquet(f"{source}/*")
    counters.start_word_counts(stream, out, ck).awaitTermination()
    counters.start_word_counts(spark.readStream.schema(schema).parquet(f"{source}/*"), out, ck).awaitTermination()
    spark.createDataFrame([("a, b.",)], schema).coalesce(1).write.parquet(f"{source}/1")
    counters.start_word_counts(spark.readStream.schema(schema).parquet(f"{source}/*"), out, ck).awaitTermination()
    got = {r.word: r["count"] for r in counters.current_word_counts(spark, out).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_summing_streams_keep_no_state_and_take_a_replayed_batch_once(spark):
    source, out, ck = (fresh_path(spark, n) for n in ("lines", "counts", "counts-ck"))
    spark.createDataFrame([("a b a",)], "value string").write.parquet(f"{source}/0")
    query = counters.start_word_counts(spark.readStream.schema("value string").parquet(f"{source}/*"), out, ck)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    posts = spark.createDataFrame([(1, [1, 2, 2]), (None, None)], "author_id bigint, liker_ids array<bigint>")
    later = spark.createDataFrame([(2, [3])], "author_id bigint, liker_ids array<bigint>")
    sink = counters.EpochFolders(fresh_path(spark, "share"), counters.user_like_activity)
    for batch, epoch in ((posts, 0), (later, 1), (later, 1)):
        sink(batch, epoch)
    assert counters.current_like_share(spark, sink.path).collect()[0][:2] == (4, 1)
