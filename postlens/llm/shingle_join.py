"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Linked sets differ in few shingles. So if the space of hashes is cut into more
ranges than the number of shingles in which two sets may differ, at least one range
holds the same shingles in both. The ranges are chosen somewhat finer than that, so
that those with very few shingles can be left out. Documents of like size that share
the content of a range become candidates. Chains of common phrases can gather very many of
them in one cluster, so :mod:`postlens.llm.set_groups` first takes the clusters apart by a
few bits of each set; what is left goes to its token-group matrix, which compares exactly. No link is lost, and a
passage that many documents share makes candidates only of documents that consist
mostly of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.set_groups import BITS_BLOCK, alike_edges, bucket_edges, in_blocks, parity_bits, verified_edges
from postlens.llm.words import LOWER, UPPER, mix, shingle_hashes, text_slices, word_codes, word_hashes
from postlens.operators.graph import component_labels
from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

WORDS = 5
PERCENT = 80


def _most_apart(size: int, percent: int) -> int:
    """Most elements in which two linked sets may differ, the larger having ``size``."""
    return 2 * size * (100 - percent) // (100 + percent)


def _levels(most: int) -> np.ndarray:
    """Numbers of ranges in use, each about 1.4 times the one before."""
    levels = [2]
    while levels[-1] <= most * 5 // 4:
        levels.append(max(levels[-1] + 1, levels[-1] * 7 // 5))
    return np.array(levels)


def range_keys(tokens: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """``(level, keys)`` pairs; any two linked, different sets share a key of one level.

    ``tokens`` is the sorted set of 64-bit hashes. Two sets meet at the level that
    the larger size needs, so a set has keys for all sizes a partner may have. Of
    two linked sets, each has a range in common with the other among any that
    outnumber their differences, so a set leaves out its emptiest ranges as long as
    enough remain.
    """
    low, high = _most_apart(len(tokens), percent), _most_apart(len(tokens) * 100 // percent, percent)
    if high == 0:
        return []
    levels = _levels(high)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    found = []
    for n in levels[np.searchsorted(levels, low * 5 // 4, "right") : np.searchsorted(levels, high * 5 // 4, "right") + 1]:
        edges = np.arange(1, n, dtype=np.uint64) * np.uint64(2**64 // int(n))
        at = np.concatenate([[0], np.searchsorted(tokens, edges), [len(tokens)]])
        held = np.diff(at)
        least = np.sort(held)[::-1][min(high, n - 1)]  # of the (high + 1)th fullest range
        key = mix(sums[at[1:]] - sums[at[:-1]] + mix(np.arange(n, dtype=np.uint64) + np.uint64(int(n) << 32)))
        found.append((int(n), key[held >= least].view(np.int64)))
    return found


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    starts, codes, distinct = word_codes(batch.column("text"))
    hashes = word_hashes(distinct)[codes]
    for a, b in zip(starts[:-1], starts[1:]):
        yield np.unique(shingle_hashes(hashes[a:b], words))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` for every row of ``docs``.

    Words are compared after lower-casing A-Z. A document's set holds its distinct
    runs of ``words`` words; a shorter one is a single run. ``component`` is the
    least id that a chain of links reaches. NULL, empty and blank texts have no
    shingles and link with nothing. Rows with a NULL id have a NULL component.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.translate(text_col, UPPER, LOWER).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text")):
            rows, keys, bits = [], [np.zeros(0, np.int64)], []
            for i, tokens in enumerate(_sets(batch, words)):
                own = [len(tokens), *(int(mix(tokens ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (0, 0x5851F42D4C957F2D))]
                levels = range_keys(tokens, percent) or [(0, keys[0])]
                rows += [(i, *own, level, turn) for turn, (level, _) in enumerate(levels)]
                keys += [k for _, k in levels]
                bits += [parity_bits(tokens)] * len(levels)
            i, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
            ends = np.cumsum([len(k) for k in keys], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(i), *columns, lists, pa.array(bits, pa.binary())], ["id", "n_shingles", "set_a", "set_b", "level", "turn", "keys", "bits"])

    kinds = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, level bigint, turn bigint, keys array<bigint>, bits binary"
    by_level = materialise(texts.mapInArrow(describe, kinds), "sets")
    described = by_level.where("turn = 0").select("id", "n_shingles", "set_a", "set_b")
    filled = described.where("n_shingles > 0 AND id IS NOT NULL")
    same = ["n_shingles", "set_a", "set_b"]
    repeated = filled.groupBy(*same).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = broadcast_if_small(materialise(repeated, "repeated"), 1_000_000)
    alike = filled.join(repeated, on=same, how="left").withColumn("first_id", F.coalesce("first_id", "id"))

    # A node is a document at one level, so that clusters hold documents of like size.
    nodes = by_level.where("level > 0 AND id IS NOT NULL").join(repeated, on=same, how="left").where("coalesce(first_id, id) = id")
    nodes = nodes.select("id", "n_shingles", "bits", F.xxhash64("id", "level").alias("node"), "keys")
    candidates = component_labels(bucket_edges(nodes.select(F.col("node").alias("id"), "keys")))
    candidates = broadcast_if_small(candidates.select(F.col("id").alias("node"), F.col("component").alias("cluster")), 1_000_000)
    clusters = materialise(nodes.drop("keys").join(candidates, on="node").drop("node").distinct(), "clusters")
    clusters = component_labels(alike_edges(in_blocks(clusters, BITS_BLOCK), percent)).withColumnRenamed("component", "cluster")
    clusters = broadcast_if_small(in_blocks(clusters), 1_000_000)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text")):
            tokens = pa.array([t.tobytes() for t in _sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens, batch.column("cluster"), batch.column("blocks")], ["id", "tokens", "cluster", "blocks"])

    members = texts.join(clusters, on="id").select("id", "text", "cluster", "blocks")
    members = members.mapInArrow(tokenise, "id bigint, tokens binary, cluster bigint, blocks int")
    labels = component_labels(verified_edges(members, percent)).withColumnRenamed("id", "first_id")
    labels = broadcast_if_small(materialise(labels, "components"), 1_000_000)
    linked = alike.join(labels, on="first_id", how="left").select("id", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    alone = described.where("n_shingles = 0 OR id IS NULL").select("id", "n_shingles", F.col("id").alias("component"))
    return linked.unionByName(alone)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the rows whose component has a smaller id; all columns stay."""
    found = near_duplicates(docs, id_col, text_col, words, percent)
    gone = materialise(found.where("component < id").select(F.col("id").alias("__gone")).distinct(), "removed")
    return docs.join(broadcast_if_small(gone, 2_000_000), on=docs[id_col] == F.col("__gone"), how="left_anti")
