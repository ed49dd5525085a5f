"""Removing long byte strings that occur more than once.

Every string of ``SPAN`` bytes is named by the least hash among the ``GRAM``-byte
strings inside it, so equal strings have equal names wherever they stand. Successive
strings with one name form a run. Names are counted across all documents, and only
runs whose name occurs again go on. Where whole runs repeat, all their strings do.
Runs that share a name without being equal, at the edges of repeated passages, are
compared string by string, one run of each kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import mix, text_slices
from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

SPAN = 400
GRAM = 300
SLICE = 2_000_000  # bytes of text hashed at a time; working memory is about 100 times that
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTE = mix(np.arange(1, 257))
PLACE = np.uint64(0xFFFFFFFF)  # low half of a key: where its gram starts


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))]) for b in (BASE, pow(BASE, -1, 2**64)))


class RollingHashes:
    """Hashes of all substrings of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        power, self.inverse = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[data] * power[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _slide_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = [(t or "").encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def _runs(texts: pa.Array) -> list[np.ndarray]:
    """``text, first, last, name, whole, inner`` of every run of a batch of texts: its first
    and last string's start, its hashes, and whether a string repeats inside it."""
    data, ends = _bytes(texts)
    if len(data) < SPAN:
        return [np.zeros(0, np.int64)] * 6
    hashes = RollingHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least = (_slide_min(grams & ~PLACE | at.astype(np.uint64), SPAN - GRAM + 1) & PLACE).astype(np.int64)
    room = np.maximum(0, np.diff(ends) - SPAN + 1)
    text = np.repeat(np.arange(len(room)), room)
    p = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room) + ends[text]
    least = least[p]
    name = grams[least]
    new = np.ones(len(p), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(p))[: len(first)] - 1
    run = np.cumsum(new) - 1
    # A string can repeat inside a run only if the gram that names the run does.
    inner = np.zeros(len(first), bool)
    inner[run[1:][~new[1:] & (least[1:] != least[:-1])]] = True
    periodic = np.flatnonzero(inner[run])
    strings, run = hashes.of(p[periodic], p[periodic] + SPAN), run[periodic]
    order = np.lexsort((strings, run))
    twice = (strings[order[1:]] == strings[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
    inner[:] = False
    inner[run[order[1:][twice]]] = True
    whole = hashes.of(p[first], p[last] + SPAN)
    t = text[first]
    return [t, p[first] - ends[t], p[last] - ends[t], name[first].view(np.int64), whole.view(np.int64), inner]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the
    remaining bytes) for every row of ``docs``.

    Texts are UTF-8 bytes, NULL an empty text. A byte goes if a string of ``SPAN``
    bytes that covers it also starts anywhere else, in this document or another.
    Rows with a NULL id are left whole and compared with nothing; rows that repeat
    an id must repeat its text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text", SLICE)):
            text, *columns = _runs(batch.column("text"))
            if len(text):
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text)), *map(pa.array, columns)], ["id", "first", "last", "name", "whole", "inner"])

    found = texts.where("id IS NOT NULL").mapInArrow(find, f"id {kind}, first bigint, last bigint, name bigint, whole bigint, inner boolean")
    runs = materialise(found, "runs")
    names = runs.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner")).where("n > 1 OR inner")
    names = broadcast_if_small(materialise(names.select("name"), "names"), 1_000_000)
    runs = materialise(runs.join(names, on="name"), "shared-runs")
    kinds = runs.groupBy("name", "whole").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"), F.min(F.struct("id", "first", "last")).alias("run"))
    kinds = materialise(kinds, "kinds")
    repeated = runs.join(kinds.where("n > 1").select("name", "whole"), on=["name", "whole"]).select("id", "first", "last")
    unclear = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("k"), F.max("inner").alias("any")).where("k > 1 OR any").select("name")
    unclear = kinds.join(unclear, on="name").select("run.*").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text", SLICE)):
            for i, text, own in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs"))):
                at = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in own]))
                hashes = RollingHashes(np.frombuffer(text.encode(), np.uint8)).of(at, at + SPAN)
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(at), batch.column("id").type), pa.array(at), pa.array(hashes.view(np.int64))], ["id", "first", "hash"])

    single = materialise(texts.join(unclear, on="id").mapInArrow(strings, f"id {kind}, first bigint, hash bigint"), "strings")
    place = F.xxhash64("id", "first")
    twice = single.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("hash")
    twice = broadcast_if_small(materialise(twice, "repeated-strings"), 1_000_000)
    edges = single.join(twice, on="hash").select("id", "first", F.col("first").alias("last"))
    spans = repeated.unionByName(edges).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text", SLICE)):
            rows = []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for r in own or []:
                    change[r["first"]] += 1
                    change[r["last"] + SPAN] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                starts = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
                rows.append((len(data), int(gone.sum()), starts, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, removed, n_spans, digest, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, n_spans)), pa.array(digest), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return texts.join(spans, on="id", how="left").mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
