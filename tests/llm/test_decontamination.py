"""Benchmark text in documents against a plain search, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from postlens.llm import decontamination

ITEMS = "item_id bigint, text string, words int"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _expected(docs, items, size=10):
    windows = {}
    for item, text, *_ in items:
        w = _words(text)
        n = min(size, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    out = {}
    for i, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        out[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def _found(frame):
    return {r.id: (r.n_words, r.n_hit, r["items"]) for r in frame.collect()}


@pytest.mark.parametrize("short", [False, True])
def test_every_shared_window_is_found(spark, short):
    rng = random.Random(5)
    prose = lambda n: [rng.choice("abcdefgh") + rng.choice(["", "x", "É", "9"]) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(10, 40))), 1) for i in range(30)]
    items += [(30, items[0][1], 1), (3, items[4][1], 1), (None, " ".join(prose(12)), 1), (31, None, 1), (32, " ?!", 1)]
    if short:
        items += [(40 + n, " ".join(prose(n)), 1) for n in range(1, 10)]
    docs = [(i, " ".join(prose(rng.randint(0, 60)))) for i in range(40)]
    for i in range(40, 100):  # whole and partly copied items between other words
        w = _words(items[rng.randrange(33)][1])
        a = rng.randrange(max(1, len(w) - 8))
        docs.append((i, ", ".join([*prose(rng.randint(0, 20)), *w[a : a + rng.randint(8, 30)], *prose(rng.randint(0, 20))]).upper().replace("É", "É")))
    docs += [(100, None), (101, ""), (102, "..."), (103, " ".join(prose(5000)) + " " + items[1][1]), (104, items[2][1] * 30)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'x' AS item_id", "1 AS n_words").repartition(3)
    listed = spark.createDataFrame(items, ITEMS)
    assert _found(decontamination.find_benchmark_text(frame, listed)) == _expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a b c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "b c", 0)], ITEMS)
    assert _found(decontamination.find_benchmark_text(docs, items)) == {1: (3, 2, ["1"]), None: (3, 0, [])}
    assert _found(decontamination.find_benchmark_text(docs, items.limit(0))) == {1: (3, 0, []), None: (3, 0, [])}
    assert _found(decontamination.find_benchmark_text(docs.limit(0), items)) == {}
