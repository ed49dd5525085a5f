"""The author-to-author like graph: edges, reciprocal pairs, influence ranks and
communities.

Nodes are authors (non-NULL ``author_id`` of any post). An edge u -> v weighs
how often author u liked posts by another author v. Iterative algorithms run as
a sequence of DataFrame steps and cut their lineage every few steps with
``checkpoint()``, which writes to the cluster's shared checkpoint folder, so a
lost executor never forces a replay of all earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import DUCKDB_LIKES
from postlens.operators.engagement import distinct_authors, like_edges
from postlens.plans.workspace import materialise

DAMPING = 0.85


def author_to_author_likes(df: DataFrame) -> DataFrame:
    """``liker_id``, ``author_id``, ``likes``: likes by an author on another
    author's posts (self-likes and NULL authors excluded, repeats counted).

    Likes are counted per pair before the semi join with the author set, so a
    heavy liker reaches the join as one row per author it likes.
    """
    pairs = (
        like_edges(df)
        .where(F.col("author_id").isNotNull() & (F.col("liker_id") != F.col("author_id")))
        .groupBy("liker_id", "author_id")
        .agg(F.count(F.lit(1)).alias("likes"))
    )
    authors = distinct_authors(df).select(F.col("author_id").alias("liker_id"))
    return pairs.join(authors, on="liker_id", how="left_semi")


def reciprocal_author_likes(edges: DataFrame) -> DataFrame:
    """Author pairs a < b that like each other: ``a_to_b`` and ``b_to_a`` likes."""
    ab = edges.where(F.col("liker_id") < F.col("author_id")).select(
        F.col("liker_id").alias("author_a"), F.col("author_id").alias("author_b"), F.col("likes").alias("a_to_b")
    )
    ba = edges.where(F.col("author_id") < F.col("liker_id")).select(
        F.col("author_id").alias("author_a"), F.col("liker_id").alias("author_b"), F.col("likes").alias("b_to_a")
    )
    return ab.join(ba, on=["author_a", "author_b"], how="inner")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-12,
    max_iter: int = 500,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``. Returns
    ``id`` and ``rank`` (summing to 1): the fixed point of
    r(v) = (1 - d)/N + d (sum over u -> v of r(u) w(u,v)/W(u) + D/N), with W(u) the
    out-weight of u and D the rank held by nodes without out-edges.

    The teleport and dangling terms add the same amount c to every node, so
    r = c N z where z solves z = 1/N + d P^T z; iterating z needs no global sum
    per step, and r is z divided by its total. Each step reads the previous z
    once (one join and one aggregation), so plans grow linearly between checks;
    every ``check_every`` steps z is checkpointed and its relative L1 change
    since the last check compared with ``tol``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank")).limit(0)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("__w"))
    moves = edges.join(out_weight, on="src").select("src", "dst", (F.col("weight") / F.col("__w")).alias("p")).checkpoint()
    start = F.lit(1.0 / n)
    # Nodes nobody links to keep z = 1/N at every step; adding them back by a
    # union saves a join per step.
    unreached = nodes.select("id").join(moves.select(F.col("dst").alias("id")).distinct(), on="id", how="left_anti")
    unreached = unreached.select("id", start.alias("z")).checkpoint()
    z = nodes.select("id", start.alias("z"))
    saved = z.checkpoint()
    z = saved
    for step in range(1, max_iter + 1):
        contrib = moves.join(z.select(F.col("id").alias("src"), "z"), on="src").groupBy("dst").agg(
            F.sum(F.col("z") * F.col("p")).alias("c")
        )
        z = contrib.select(F.col("dst").alias("id"), (start + F.lit(damping) * F.col("c")).alias("z")).unionByName(unreached)
        if step % check_every == 0 or step == max_iter:
            z = z.checkpoint()
            change, total = (
                z.join(saved.withColumnRenamed("z", "before"), on="id")
                .agg(F.sum(F.abs(F.col("z") - F.col("before"))), F.sum("z"))
                .collect()[0]
            )
            saved = z
            if change <= tol * total:
                break
    else:
        raise RuntimeError(f"ranks have not settled to {tol} in {max_iter} steps; allow more or relax the tolerance")
    total = z.agg(F.sum("z")).collect()[0][0]
    return z.select("id", (F.col("z") / F.lit(total)).alias("rank"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) for every node of ``edges``.

    ``edges`` has ``a`` and ``b`` (direction ignored). Each round every node
    moves to the neighbour that comes first in a random order, and the edges are
    rewritten between the nodes that remain. A fresh order removes a constant share
    of the nodes whatever the shape of the graph, so the loop runs until no edge is
    left and needs no cap; an order serves four rounds, since nodes gathered around
    a hub need two or three in the same one. A hub is one row per task in the grouping
    (``min_by`` combines before the shuffle); the tables of moves are written out
    first, so that the joins read both sides afresh and adaptive execution can
    split a hub's edges, or broadcast the moves when they are small.
    """
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    current = materialise(edges.where(F.col("a") != F.col("b")).select(*pair).distinct(), "edges")
    moves: list[DataFrame] = []
    while not current.isEmpty():
        rank = F.xxhash64(F.lit(len(moves) // 4), F.col("v"))
        ends = current.select(F.explode(F.array(
            F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
            F.struct(F.col("a").alias("u"), F.col("a").alias("v")), F.struct(F.col("b").alias("u"), F.col("b").alias("v")),
        )).alias("e")).select("e.*")
        moved = materialise(ends.groupBy("u").agg(F.min(F.struct(rank.alias("r"), "v")).alias("m")).select("u", F.col("m.v").alias("to")), "moves")
        moves.append(moved)
        step = current.join(moved.select(F.col("u").alias("a"), F.col("to").alias("x")), on="a").join(
            moved.select(F.col("u").alias("b"), F.col("to").alias("y")), on="b"
        )
        step = step.where(F.col("x") != F.col("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        current = materialise(step.distinct(), "edges")
    if not moves:
        return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = moves[-1]
    for earlier in reversed(moves[:-1]):
        later = labels.select(F.col("u").alias("to"), F.col("to").alias("next"))
        labels = earlier.join(later, on="to", how="left").select("u", F.coalesce("next", "to").alias("to"))
    labels = materialise(labels, "labels") if len(moves) > 1 else labels
    least = materialise(labels.groupBy("to").agg(F.min("u").alias("component")), "least")
    return labels.join(least, on="to").select(F.col("u").alias("id"), "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id of its component) for every node.

    A node without edges is its own component; see :func:`component_labels`.
    """
    return nodes.join(component_labels(edges), on="id", how="left").select("id", F.coalesce("component", "id").alias("component"))


def author_like_pagerank(df: DataFrame, **options) -> DataFrame:
    """PageRank of every author in the author-to-author like graph."""
    nodes = distinct_authors(df).select(F.col("author_id").alias("id"))
    edges = author_to_author_likes(df).select(
        F.col("liker_id").alias("src"), F.col("author_id").alias("dst"), F.col("likes").cast("double").alias("weight")
    )
    return pagerank(nodes, edges, **options).select(F.col("id").alias("author_id"), "rank")


def author_like_components(df: DataFrame) -> DataFrame:
    """Connected components of authors linked by likes either way."""
    nodes = distinct_authors(df).select(F.col("author_id").alias("id"))
    edges = author_to_author_likes(df).select(F.col("liker_id").alias("a"), F.col("author_id").alias("b"))
    return connected_components(nodes, edges).select(F.col("id").alias("author_id"), "component")


# Reference SQL (DuckDB, over the raw ``posts`` table) for the edge reports.
AUTHOR_TO_AUTHOR_LIKES_SQL = (
    f"WITH l AS ({DUCKDB_LIKES}), a AS (SELECT DISTINCT author_id FROM posts WHERE author_id IS NOT NULL) "
    "SELECT liker_id, author_id, count(*) AS likes FROM l WHERE author_id IS NOT NULL AND liker_id <> author_id "
    "AND liker_id IN (SELECT author_id FROM a) GROUP BY liker_id, author_id"
)

RECIPROCAL_AUTHOR_LIKES_SQL = (
    f"WITH e AS ({AUTHOR_TO_AUTHOR_LIKES_SQL}) "
    "SELECT x.liker_id AS author_a, x.author_id AS author_b, x.likes AS a_to_b, y.likes AS b_to_a "
    "FROM e x JOIN e y ON x.liker_id = y.author_id AND x.author_id = y.liker_id WHERE x.liker_id < x.author_id"
)
