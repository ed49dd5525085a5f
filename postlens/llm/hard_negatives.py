"""Hard negatives: for each anchor vector, near vectors of other classes.

Scores are inner products of vectors rounded down to integers, so they are exact. The
search reads a block of vectors dimension by dimension, in the order in which the
anchor's own components fall in size. After some dimensions, what the remaining ones can
still add lies between two bounds taken from the block's least and greatest components.
Vectors that cannot reach a wanted score any more leave the scan; those that stay to the
end have their exact score.

Anchors are broadcast in passes of a bounded number, and every pass reads all vectors
where they lie. A task keeps only the best few of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.plans.workspace import fresh_path

ANCHORS = 8192  # in one pass: bounds the broadcast and what a task keeps
BLOCK = 16_384  # vectors scanned together
STEPS = 4  # parts in which the dimensions are read

FOUND = "anchor_id {id}, positive_id {id}, rank int, negative_id {id}, positive_score bigint, negative_score bigint"


def rounded(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * flat).reshape(len(vectors), -1)


class Block:
    """Vectors stored by dimension. Sums are taken in doubles where those are exact."""

    def __init__(self, vectors: np.ndarray, largest: float) -> None:
        exact = vectors.shape[1] * largest * np.abs(vectors).max(initial=0) < 2**53
        self.kind = np.float64 if exact else np.int64
        self.columns = np.ascontiguousarray(vectors.T.astype(self.kind))
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, least: float, most: float, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(places, scores)`` of the vectors at ``alive`` that score from ``least`` to ``most``."""
        anchor = anchor.astype(self.kind)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        after = lambda x: np.append(np.cumsum(x[::-1])[::-1], 0)
        can_lose, can_gain = after(ends.min(axis=0)), after(ends.max(axis=0))
        score = np.zeros(len(alive), self.kind)
        borders = np.linspace(0, len(order), STEPS + 1).astype(int)
        for a, b in zip(borders, borders[1:]):
            part = self.columns[order[a:b]]
            score = score + anchor[order[a:b]] @ (part if len(alive) == part.shape[1] else part[:, alive])
            stay = (score + can_gain[b] >= least) & (score + can_lose[b] <= most)
            alive, score = alive[stay], score[stay]
        return alive, score.astype(np.int64)


class Best:
    """The ``k`` first rows by falling score, ties by id."""

    def __init__(self, k: int, least: float) -> None:
        self.k, self.least = k, least
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        first = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[first], scores[first]
        if len(first) == self.k:
            self.least = max(self.least, self.scores[-1])


def _blocks(batches: Iterator[pa.RecordBatch], scale: float, largest: float) -> Iterator[tuple[np.ndarray, np.ndarray, Block]]:
    """``(ids, labels, block)`` of up to ``BLOCK`` vectors at a time."""
    for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
        vectors = rounded(batch.column("v"), scale)
        yield batch.column("id").to_numpy(), batch.column("label").to_numpy(), Block(vectors, largest)


def _first(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` first rows of each group by falling ``score``, ties by ``id``, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: float = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for every row of ``vectors`` where ``is_anchor``.

    An anchor's positives are the ``positives`` best other rows of its label. For each,
    the ``negatives`` best rows of other labels are returned whose score is from
    ``least`` to ``most`` percent of the positive's. Ties go to the smaller id.

    Ids and labels are integers. Rows with a NULL id, label, vector or component, a
    component that is not finite, or another number of components than most rows take
    no part. Rows with an anchor's own id are never its positives. Anchors without
    positives, and positives without negatives, give no rows. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & fine).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("v"), is_anchor.alias("anchor")
    )
    schema = FOUND.format(id="bigint")
    usual = rows.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).orderBy(F.desc("rows"), "n").first()
    if not usual or not usual.anchors:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == usual.n)
    passes = -(-usual.anchors // ANCHORS)
    folder = fresh_path(spark, "hard-negatives")
    for k in range(passes):
        chosen = rows.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).select("id", "label", "v").toArrow().combine_chunks()
        if chosen.num_rows:
            _one_pass(rows.select("id", "label", "v"), chosen, positives, negatives, (least, most), scale).write.parquet(f"{folder}/pass={k}")
    return spark.read.schema(schema).parquet(f"{folder}/pass=*")


def _one_pass(rows: DataFrame, chosen: pa.Table, positives: int, negatives: int, window: tuple[int, int], scale: float) -> DataFrame:
    spark = rows.sparkSession
    ids, labels = (chosen[c].to_numpy() for c in ("id", "label"))
    anchors = rounded(chosen["v"].combine_chunks() if chosen["v"].num_chunks != 1 else chosen["v"].chunk(0), scale)
    shared = spark.sparkContext.broadcast((ids, labels, anchors, np.abs(anchors).max(initial=0)))

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, largest = shared.value
        best = [Best(positives, -np.inf) for _ in ids]
        for row_ids, row_labels, block in _blocks(batches, scale, largest):
            of = {label: np.flatnonzero(row_labels == label) for label in np.unique(row_labels)}
            for i in range(len(ids)):
                alive = of.get(labels[i], row_ids[:0])
                at, score = block.scan(anchors[i], best[i].least, np.inf, alive[row_ids[alive] != ids[i]])
                best[i].add(row_ids[at], score)
        yield _kept(best, np.arange(len(best)), ["anchor"])

    found = _first(rows.mapInArrow(same_label, "anchor bigint, id bigint, score bigint"), ["anchor"], positives)
    pairs = found.select("anchor", "id", "score").toArrow()  # at most ``positives`` for each anchor
    goals = np.unique(np.stack([pairs["anchor"].to_numpy(), pairs["score"].to_numpy()], axis=1), axis=0).astype(np.int64)
    wanted = spark.sparkContext.broadcast(goals)

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, labels, anchors, largest), goals = shared.value, wanted.value
        scores = goals[:, 1].tolist()  # plain integers, as a product with a percentage may pass 64 bits
        low, high = [-(-window[0] * s // 100) for s in scores], [window[1] * s // 100 for s in scores]
        best = [Best(negatives, x) for x in low]
        borders = np.searchsorted(goals[:, 0], np.arange(len(ids) + 1))
        for row_ids, row_labels, block in _blocks(batches, scale, largest):
            others = {label: np.flatnonzero(row_labels != label) for label in np.unique(labels)}
            for i in range(len(ids)):
                own = [g for g in range(borders[i], borders[i + 1]) if low[g] <= high[g]]
                if own:
                    at, score = block.scan(anchors[i], min(best[g].least for g in own), max(high[g] for g in own), others[labels[i]])
                    for g in own:
                        inside = (score >= best[g].least) & (score <= high[g])
                        best[g].add(row_ids[at[inside]], score[inside])
        yield _kept(best, goals, ["anchor", "positive_score"])

    found = rows.mapInArrow(other_labels, "anchor bigint, positive_score bigint, id bigint, score bigint")
    found = _first(found, ["anchor", "positive_score"], negatives)
    names = pa.table({"anchor": pairs["anchor"], "anchor_id": ids[pairs["anchor"].to_numpy()], "positive_id": pairs["id"], "positive_score": pairs["score"]})
    return found.join(F.broadcast(spark.createDataFrame(names)), on=["anchor", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _kept(best: list[Best], keys: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """One row per row kept in ``best``, led by its entry's keys."""
    n = [len(b.ids) for b in best]
    keys = np.repeat(keys.reshape(len(best), -1), n, axis=0)
    empty = [np.zeros(0, np.int64)]
    columns = [*keys.T, np.concatenate(empty + [b.ids for b in best]), np.concatenate(empty + [b.scores for b in best])]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns], [*names, "id", "score"])
