"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. Vectors are put in the order of
grid cells of that width along their leading principal axes and cut into intervals.
Two intervals whose boxes are further apart than the width cannot hold a link and
are skipped; the others are joined recursively, halving intervals and skipping
again, down to small blocks that are compared in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.graph import component_labels
from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

LEAST_COSINE = 0.95
AXES = 6
SAMPLE = 4096  # vectors that the axes and the interval borders are fitted on
INTERVAL = 4096  # vectors in an interval, about
MOST_INTERVALS = 4096  # beyond it intervals grow instead; bounds what the driver holds
LEAF = 256


def grid_order(projected: np.ndarray, width: float) -> np.ndarray:
    """A number per vector that sorts by grid cell, axis by axis, then along the first axis."""
    cells = np.clip(np.floor(projected / width), -16, 15) + 16
    key = np.zeros(len(projected))
    for axis in range(projected.shape[1]):
        key = key * 32 + cells[:, axis]
    return key + np.clip((projected[:, 0] + 1) / 2, 0, 0.999)


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between the boxes around two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(np.sqrt((gap * gap).sum()))


def join_intervals(x: np.ndarray, px: np.ndarray, y: np.ndarray, py: np.ndarray, least: float, found, i: int = 0, j: int = 0) -> None:
    """Give ``found`` the linked positions of every pair of blocks not provably distant."""
    if not len(x) or not len(y) or _apart(px, py) > np.sqrt(2 - 2 * least) + 1e-6:
        return
    if max(len(x), len(y)) <= LEAF:
        a, b = np.nonzero(x @ y.T >= least)
        found(a + i, b + j)
    elif len(x) >= len(y):
        h = len(x) // 2
        join_intervals(x[:h], px[:h], y, py, least, found, i, j)
        join_intervals(x[h:], px[h:], y, py, least, found, i + h, j)
    else:
        h = len(y) // 2
        join_intervals(x, px, y[:h], py[:h], least, found, i, j)
        join_intervals(x, px, y[h:], py[h:], least, found, i, j + h)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """``id``, ``n_links`` and ``component`` for every row of ``vectors``.

    Two vectors link when their cosine is at least ``least``. ``component`` is the
    least id that links reach. NULL and all-zero vectors, and those with a NULL or
    non-finite component or another length than the others, link with nothing.
    Equal vectors are compared once.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    sound = rows.where("id IS NOT NULL").where(F.coalesce(fine, F.lit(False)))
    distinct = materialise(sound.groupBy("v").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = distinct.orderBy(F.xxhash64("first_id")).select("v").limit(SAMPLE).toArrow()["v"].to_pylist()
    width = max({len(v) for v in sample}, key=[len(v) for v in sample].count, default=0)
    if not width:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    distinct = distinct.where(F.size("v") == width)
    known = _unit(pa.array([v for v in sample if len(v) == width]))
    axes = np.linalg.svd(known - known.mean(axis=0), full_matrices=False)[2][:AXES].T
    cell = float(np.sqrt(2 - 2 * least))
    n = min(MOST_INTERVALS, -(-distinct.count() // INTERVAL))
    borders = np.quantile(grid_order(known @ axes, cell), np.arange(1, n) / n) if n > 1 else np.zeros(0)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                p = _unit(batch.column("v")) @ axes
                key = grid_order(p, cell)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.searchsorted(borders, key, "right")), pa.array(key), pa.array(list(p))], [*batch.schema.names, "interval", "key", "p"])

    kind = distinct.schema["v"].dataType.simpleString()
    placed = materialise(distinct.mapInArrow(place, f"v {kind}, first_id bigint, copies bigint, interval bigint, key double, p array<double>"), "intervals")
    each = range(axes.shape[1])
    boxes = placed.groupBy("interval").agg(F.array(*[F.min(F.col("p")[k]) for k in each]).alias("low"), F.array(*[F.max(F.col("p")[k]) for k in each]).alias("high"))
    boxes = {r.interval: np.array([r.low, r.high]) for r in boxes.collect()}
    near = {i: [] for i in boxes}
    for i in boxes:
        for j in boxes:
            if _apart(boxes[i], boxes[j]) <= cell + 1e-6:
                near[i].append((min(i, j), max(i, j)))
    pairs = vectors.sparkSession.createDataFrame([(i, a, b) for i, p in near.items() for a, b in p], "interval bigint, i bigint, j bigint")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("interval", "ascending"), ("key", "ascending")])
        x, p = _unit(table["v"].combine_chunks()), np.array(table["p"].to_pylist())
        ids, copies, side = table["first_id"].to_numpy(), table["copies"].to_numpy(), table["interval"].to_numpy()
        h = int((side == side[0]).sum())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def found(a: np.ndarray, b: np.ndarray) -> None:
            other = a != b
            a, b = a[other], b[other]
            np.add.at(links, a, copies[b])
            if h < len(ids):
                np.add.at(links, b, copies[a])
            while len(a := a[apart := root[a] != root[b]]):
                b = b[apart]
                np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
                while (root[root] != root).any():
                    root[:] = root[root]

        one = table["i"][0].as_py() == table["j"][0].as_py()
        if one:
            join_intervals(x, p, x, p, least, found)
        else:
            join_intervals(x[:h], p[:h], x[h:], p[h:], least, found, 0, h)
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "n": links[some], "other": ids[root[some]]})

    links = placed.join(F.broadcast(pairs), on="interval").groupBy("i", "j").applyInArrow(compare, "id bigint, n bigint, other bigint")
    links = materialise(links, "links")
    labels = component_labels(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    totals = links.groupBy("id").agg(F.sum("n").alias("n")).join(labels, on="id", how="left").withColumnRenamed("id", "first_id")
    repeated = broadcast_if_small(distinct.where("copies > 1").select("v", "first_id", "copies"), 200_000)
    return (
        rows.join(repeated, on="v", how="left")
        .withColumn("first_id", F.coalesce("first_id", "id"))
        .join(broadcast_if_small(materialise(totals, "totals"), 1_000_000), on="first_id", how="left")
        .select("id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    )
