"""Packing documents into token sequences of fixed length.

A document longer than a sequence is cut into full sequences and a tail. Tails
and short documents are packed whole by cutting-stock column generation over the
histogram of lengths: a linear program chooses how often to use each pattern of
lengths, a knapsack dynamic program finds the pattern that improves it most, and
the solution is rounded down. What the rounding leaves over is packed directly,
filling each sequence exactly where lengths allow.

The plan is made on the driver from the histogram alone, at most one count per
length. It names lengths and ranks; documents are ranked within their length and
look up their place, so no list of documents is ever gathered.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.token_ids import piece_encoder
from postlens.llm.words import text_slices
from postlens.plans.workspace import materialise

SEQUENCE = 2048
END_ID = 1
GRID = 8  # lengths are planned in steps of this many tokens
GAP = 5e-4  # the linear program stops when it is proven this close to the least number
RANK_BUCKETS = 1024


def column_generation(need: np.ndarray, width: np.ndarray, capacity: int, gap: float = GAP) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, for the least number of sequences.

    ``need[i]`` items of ``width[i]`` units (all positive) go into sequences of
    ``capacity`` units. Returns ``(items of each width, times)`` pairs.
    """
    m = len(need)
    inverse = np.diag(1.0 / (capacity // width))
    patterns = np.diag(capacity // width)
    times = inverse @ need
    while True:
        price = inverse.sum(axis=0)
        by_width = np.zeros(capacity + 1)
        by_width[width] = price
        best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
        for u in range(1, capacity + 1):
            value = by_width[1 : u + 1] + best[u - 1 :: -1][:u]
            w = int(value.argmax())
            best[u], choice[u] = (value[w], w + 1) if value[w] > best[u - 1] + 1e-12 else (best[u - 1], 0)
        if best[capacity] <= 1 + gap:
            return [(patterns[:, k], times[k]) for k in range(m) if times[k] > 0]
        column, u = np.zeros(m), capacity
        place = {int(w): i for i, w in enumerate(width)}
        while u > 0:
            if choice[u] == 0:
                u -= 1
            else:
                if price[place[int(choice[u])]] > 0:
                    column[place[int(choice[u])]] += 1
                u -= int(choice[u])
        change = inverse @ column
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        times = np.maximum(times - step * change, 0)
        times[out] = step
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def fill_directly(left: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences for the few items left over: ``left[n]`` items of n tokens each.

    Each sequence takes the longest item, then the one or two that fill the rest
    best, and so on.
    """
    out, left = [], left.copy()
    while left.any():
        items, room = [], capacity
        while room and left[1 : room + 1].any():
            if not items:
                chosen = [int(np.flatnonzero(left[: room + 1])[-1])]
            else:
                chosen = []
                for t in range(room, 0, -1):
                    if left[t]:
                        chosen = [t]
                        break
                    a = np.arange(1, t // 2 + 1)
                    fits = np.flatnonzero((left[a] > 0) & (left[t - a] > (a == t - a)))
                    if len(fits):
                        chosen = [t - int(a[fits[-1]]), int(a[fits[-1]])]
                        break
            for n in chosen:
                left[n] -= 1
                room -= n
            items += chosen
        out.append(items)
    return out


def plan_sequences(counts: np.ndarray, grid: int = GRID) -> list[tuple[int, int, int, int, int]]:
    """Places for all items: ``(length, first_rank, after_rank, sequence, slot)`` rows.

    ``counts[n]`` items have n tokens, n up to the sequence length. The item of
    rank r within its length goes to sequence ``sequence + r - first_rank``.
    """
    capacity = len(counts) - 1
    left, used = counts.copy(), np.zeros_like(counts)
    places, sequence = [], 0

    def place(length: int, n: int, at: int, slot: int) -> None:
        places.append((length, int(used[length]), int(used[length] + n), at, slot))
        used[length] += n
        left[length] -= n

    if counts[capacity]:
        place(capacity, int(counts[capacity]), 0, 0)
        sequence = int(counts[capacity])
    steps = -(-np.arange(capacity + 1) // grid)
    need = np.bincount(steps, weights=left)
    width = np.flatnonzero(need)
    width = width[width > 0]
    for pattern, times in column_generation(need[width], width, capacity // grid) if len(width) else []:
        times = int(times + 1e-6)
        items = np.repeat(width, pattern.astype(int))
        if not times or times * len(items) == 0 or any(times * k > left[steps == w].sum() for w, k in zip(width, pattern) if k):
            continue
        for slot, w in enumerate(items):
            done = 0
            for length in np.flatnonzero((steps == w) & (left > 0))[::-1]:
                n = min(times - done, int(left[length]))
                if n:
                    place(int(length), n, sequence + done, slot)
                    done += n
        sequence += times
    for items in fill_directly(left, capacity):
        for slot, length in enumerate(items):
            place(length, 1, sequence, slot)
        sequence += 1
    return places


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Every document's ids, the end id included, cut at multiples of the sequence length.

    Columns: ``id``, ``start``, ``length``, ``ids_crc32`` (of the ids as unsigned
    little-endian 32-bit numbers) and ``doc_tokens``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in (s for b in batches for s in text_slices(b, "text")):
            starts, ids = encoder.encode(batch.column("text"))
            rows = []
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                rows += [(i, s, min(SEQUENCE, len(own) - s), zlib.crc32(own[s : s + SEQUENCE]), len(own)) for s in range(0, len(own), SEQUENCE)]
            i, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(i), *columns], ["id", "start", "length", "ids_crc32", "doc_tokens"])
        pa.default_memory_pool().release_unused()  # the worker process lives on for other tasks

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document: the columns of :func:`token_pieces` and
    ``sequence_id`` and ``offset``, the piece's place.

    ``tokenizer`` is a file of the tokenizers library, by default ``byte_bpe_50k.json``
    in the folder ``TOKENIZER_DIR`` names. A NULL or empty text is its end id alone.
    Rows that repeat an id are packed like different documents. An empty table gives
    no rows. Pieces of one sequence follow each other without gaps from offset 0.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialise(token_pieces(docs, tokenizer, id_col, text_col), "pieces")
    bucket = F.pmod(F.xxhash64("id", "start"), F.lit(RANK_BUCKETS))
    pieces = pieces.withColumn("bucket", bucket)
    sizes = materialise(pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r.n
    places = docs.sparkSession.createDataFrame(
        plan_sequences(counts), "length bigint, first_rank bigint, after_rank bigint, sequence bigint, slot bigint"
    )
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inner = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "start", "ids_crc32", "doc_tokens")) - 1
    ranked = pieces.withColumn("inner", inner).join(sizes, on=["length", "bucket"]).withColumn("rank", F.col("before") + F.col("inner"))
    there = (ranked["rank"] >= places["first_rank"]) & (ranked["rank"] < places["after_rank"])
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & there).select(
        ranked["id"], "start", ranked["length"], "ids_crc32", "doc_tokens", (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "slot"
    )
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")
