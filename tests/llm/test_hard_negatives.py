"""Hard negatives against a plain search, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, id int"


def _expected(rows, anchors):
    """Every returned row, by sorting all scores of each anchor."""
    ints = {i: [math.floor(256 * x) for x in v] for i, v, _, _ in rows}
    label = {i: y for i, _, y, _ in rows}
    score = lambda a, b: sum(x * y for x, y in zip(ints[a], ints[b]))
    out = set()
    for a in filter(anchors, ints):
        ranked = sorted((-score(a, b), b) for b in ints if b != a)
        for minus, p in [(s, b) for s, b in ranked if label[b] == label[a]][:5]:
            fits = [(s, b) for s, b in ranked if label[b] != label[a] and 80 * -minus <= 100 * -s <= 100 * -minus]
            out |= {(a, p, k + 1, n, -minus, -s) for k, (s, n) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_every_anchor_matches_a_plain_search(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)  # several passes
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (scale * (centres[i % 6] + rng.normal(size=12))).tolist(), int(rng.integers(3)), 1) for i in range(300)]
    rows += [(300 + i, rows[i][1], (rows[i][2] + i) % 3, 1) for i in range(60)]  # copies tie
    rows.append((1000, [0.0] * 12, 1, 1))
    odd = [(2000, None, 1, 1), (2005, [1.0] * 12, None, 1), (2010, [None] + [1.0] * 11, 1, 1), (2015, [float("nan")] * 12, 1, 1), (2020, [1.0] * 3, 1, 1), (None, [1.0] * 12, 1, 1)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = [tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, lambda i: i % 5 == 0)


def test_tables_without_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, 1), (2, [1.0], 2, 1)], SCHEMA)
    assert hard_negatives.mine(frame, F.lit(False)).count() == hard_negatives.mine(frame, F.lit(True)).count() == 0
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0


def test_scan_keeps_exactly_the_wanted_scores():
    rng = np.random.default_rng(1)
    vectors, anchor = rng.integers(-50, 50, (500, 16)).astype(float), rng.integers(-50, 50, 16)
    at, score = hard_negatives.Block(vectors, 50).scan(anchor, 2000, 9000, np.arange(500))
    exact = vectors @ anchor
    assert at.tolist() == np.flatnonzero((exact >= 2000) & (exact <= 9000)).tolist() and (score == exact[at]).all()
