"""Exact set similarity within groups of candidates, by a token-group matrix.

The sets of one cluster of candidates are ordered by their least hash, so that
similar sets lie together, and cut into small groups. The matrix holds which
tokens occur anywhere in each group. A set's overlap with a group's tokens bounds
its overlap with every member, so only groups that reach the needed overlap are
opened and compared member by member. Clusters of any size are spread over tasks
in blocks; a task returns one edge per set it links, never all pairs.

Each set of a cluster travels once for each of its blocks. Large clusters are therefore
first taken apart by parity bits, at most a thirtieth of a set's size: two sets differ in at
least as many elements as bits, so sets that differ in too many bits are not linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

GROUP = 16  # sets per column of the matrix
BLOCK = 400  # sets of a cluster that one task compares with as many others
TOKENS_AT_ONCE = 4096
BITS_BLOCK = 3000  # the same as BLOCK, for parity bits
ROWS_AT_ONCE = 500


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set it is linked to, directly or through others.

    ``sets`` are sorted arrays without repeats, none empty. Two are linked when the
    intersection is at least ``percent`` per cent of the union.
    """
    m = len(sets)
    size = np.array([len(s) for s in sets])
    linked = np.eye(m, dtype=bool)
    if m <= 6:
        for i in range(m):
            for j in range(i):
                if min(size[i], size[j]) * 100 >= percent * max(size[i], size[j]):
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    linked[i, j] = linked[j, i] = 100 * both >= percent * (size[i] + size[j] - both)
    else:
        order = np.argsort([s[0] for s in sets], kind="stable")
        group = np.empty(m, np.int64)
        group[order] = np.arange(m) // GROUP
        owner = np.repeat(np.arange(m), size)
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1
        token, owner = (np.cumsum(shared) - 1)[token[shared[token]]], owner[shared[token]]
        by_token = np.argsort(token, kind="stable")
        token, owner = token[by_token], owner[by_token]
        chunks = []
        for at in range(0, int(shared.sum()), TOKENS_AT_ONCE):
            a, b = np.searchsorted(token, [at, at + TOKENS_AT_ONCE])
            chunks.append((owner[a:b], token[a:b] - at))
        bound = np.zeros((m, group.max() + 1), np.float32)
        for o, t in chunks:
            has, union = np.zeros((m, TOKENS_AT_ONCE), np.float32), np.zeros((bound.shape[1], TOKENS_AT_ONCE), np.float32)
            has[o, t] = 1
            union[group[o], t] = 1
            bound += has @ union.T
        opened = 100 * bound >= percent * size[:, None]
        both = np.zeros((m, m), np.float32)
        visitors = [(np.flatnonzero(opened[:, g]), np.flatnonzero(group == g)) for g in range(bound.shape[1])]
        for o, t in chunks:
            has = np.zeros((m, TOKENS_AT_ONCE), np.float32)
            has[o, t] = 1
            for x, y in visitors:
                both[np.ix_(x, y)] += has[x] @ has[y].T
        linked |= 100 * both >= percent * (size[:, None] + size[None, :] - both)
        linked |= linked.T
    return _roots(linked)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it is connected to."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            front = np.zeros(len(linked), bool)
            front[i] = True
            while front.any():
                root[front] = i
                front = linked[front].any(axis=0) & (root < 0)
    return root


def parity_bits(tokens: np.ndarray) -> bytes:
    """One bit for each place, set where an odd number of the hashes fall.

    There are as many places as hashes, rounded up to a power of two from 64 on.
    """
    n = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(n - 1)).astype(np.int64), minlength=n) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _bits_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits each row of ``x`` differs from each of ``y``."""
    same = np.zeros((len(x), len(y)), np.float32)
    for at in range(0, x.shape[1], TOKENS_AT_ONCE // 8):
        signs = [np.unpackbits(z[:, at : at + TOKENS_AT_ONCE // 8], axis=1).astype(np.float32) * 2 - 1 for z in (x, y)]
        same += signs[0] @ signs[1].T
    return (8 * x.shape[1] - same) / 2


def alike_roots(size: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Like :func:`linked_roots`, but from the ``size`` and parity bits of the sets.

    All linked sets have the same root; some that are not linked may have it too.
    """
    linked = np.eye(len(bits), dtype=bool)
    width = np.array([len(b) for b in bits])
    rows = {w: np.flatnonzero(width == w) for w in np.unique(width).tolist()}
    for w, small in rows.items():
        x = np.frombuffer(b"".join(bits[i] for i in small), np.uint8).reshape(-1, w)
        for v, large in rows.items():
            if v < w or v * percent > 200 * w:  # the larger set has more than 4 v elements, the smaller at most 8 w
                continue
            y = np.frombuffer(b"".join(bits[i] for i in large), np.uint8).reshape(-1, v // w, w)
            y = np.bitwise_xor.reduce(y, axis=1)
            for at in range(0, len(small), ROWS_AT_ONCE):
                some = small[at : at + ROWS_AT_ONCE]
                most = (size[some][:, None] + size[large]) * (100 - percent) // (100 + percent)
                linked[np.ix_(some, large)] |= _bits_apart(x[at : at + ROWS_AT_ONCE], y) <= most
    linked |= linked.T
    return _roots(linked)


def in_blocks(clusters: DataFrame, block: int = BLOCK) -> DataFrame:
    """``clusters`` (``id``, ``cluster`` and others) with ``blocks``: over how many blocks of
    about ``block`` sets the cluster is spread."""
    sizes = materialise(clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1"), "blocks")
    return clusters.join(broadcast_if_small(sizes, 1_000_000), on="cluster", how="left").select(*clusters.columns, F.coalesce("blocks", F.lit(1)).alias("blocks"))


def _cells(members: DataFrame) -> DataFrame:
    """``members`` once for each block ``i``, ``j`` of their cluster that theirs is compared with."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = members.withColumn("own", own).withColumn("other", other).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    return cells.drop("own", "other", "blocks")


def alike_edges(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect at least what linked sets connect, and little else.

    ``members`` has ``id`` (BIGINT), ``n_shingles``, ``bits`` (see :func:`parity_bits`),
    ``cluster`` and ``blocks``; only sets of one cluster are compared.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        root = alike_roots(table["n_shingles"].to_numpy(), table["bits"].to_pylist(), percent)
        away = root != np.arange(len(root))
        return pa.table({"a": ids[away], "b": ids[root[away]]})

    return _cells(members).groupBy("cluster", "i", "j").applyInArrow(compare, "a bigint, b bigint").where("a <> b").distinct()


def verified_edges(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly what truly linked sets connect.

    ``members`` has ``id`` (BIGINT), ``tokens`` (the set's sorted 64-bit hashes as
    binary), ``cluster`` and ``blocks``; only sets of one cluster are compared.
    """

    def open_groups(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in table["tokens"].to_pylist()]
        root = linked_roots(sets, percent)
        away = root != np.arange(len(root))
        return pa.table({"a": ids[away], "b": ids[root[away]]})

    return _cells(members).groupBy("cluster", "i", "j").applyInArrow(open_groups, "a bigint, b bigint").where("a <> b").distinct()


def bucket_edges(keyed: DataFrame) -> DataFrame:
    """Edges that connect all ids sharing a key, one per id and key at most.

    ``keyed`` has ``id`` (BIGINT) and ``keys`` (ARRAY<BIGINT>). Within each batch of
    rows a key is reduced to its least id before anything is shuffled, so a key
    that very many rows share reaches the shuffle a few times only.
    """

    def reduce(batches):
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy()
            ids = np.repeat(batch.column("id").to_numpy(), np.diff(lists.offsets.to_numpy()))
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            least = ids[new][np.cumsum(new) - 1] if len(ids) else ids
            pairs = np.unique(np.stack([ids, least], axis=1)[~new & (ids != least)], axis=0)
            n = int(new.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys[new], pairs[:, 0]])),
                    pa.array(np.concatenate([ids[new], pairs[:, 0]])),
                    pa.array(np.concatenate([np.zeros(n, np.int64), pairs[:, 1]]), mask=np.arange(n + len(pairs)) < n),
                ],
                ["key", "id", "other"],
            )

    found = keyed.mapInArrow(reduce, "key bigint, id bigint, other bigint")
    least = F.min("id").over(Window.partitionBy("key", F.col("other").isNull()))
    return found.select(F.col("id").alias("a"), F.coalesce("other", least).alias("b")).where("a <> b").distinct()
