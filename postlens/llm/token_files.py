"""Token ids in grammar-compressed files that can be read document by document.

Documents are written in ascending id order. A shard of a file holds some MB of
text; its ids are compressed by Re-Pair: the most frequent pairs of neighbouring
symbols become new symbols, again and again, until no pair is frequent. Many pairs are
replaced per round. Pairs within words are counted over the distinct pieces of text,
weighted by how often each occurs; after that, pairs are counted over the whole
documents, so that rules span words and shared passages. The shard stores the rules,
how many ids each symbol stands for, and where each document's symbols begin, so one
document can be decoded alone.

The files are Parquet, one row per shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.token_ids import piece_encoder
from postlens.llm.words import text_slices
from postlens.plans.workspace import fresh_path

END_ID = 2
SHARD_BYTES = 8_000_000  # of text in a shard, about
PAIRS_PER_ROUND = 16_384
LEAST_USES = 16  # a pair that occurs less often gets no rule

SHARD = (
    "part int, shard bigint, ids array<{kind}>, symbol_starts array<bigint>, n_tokens array<bigint>, symbols binary, "
    "first_rule bigint, rules binary, rule_lengths binary"
)


def find_rules(symbols: np.ndarray, last: np.ndarray, weight: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over many sequences laid end to end, until no pair occurs ``LEAST_USES`` times.

    ``last`` marks each sequence's last symbol and ``weight`` says how often its
    sequence occurs. Returns the remaining symbols, their ``last`` marks and the
    rules: symbol ``first_rule + k`` stands for the pair ``rules[k]``.
    """
    rules = np.zeros((0, 2), np.int64)
    while True:
        top = np.int64(first_rule + len(rules))
        pair = symbols[:-1] * top + symbols[1:]
        at = np.flatnonzero(~last[:-1])
        # Pairs are first counted by hash, so that only those that may be frequent are sorted.
        slot = ((pair[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
        at = at[np.bincount(slot, weights=weight[at])[slot] >= LEAST_USES] if len(at) else at
        found, place = np.unique(pair[at], return_inverse=True)
        uses = np.bincount(place, weights=weight[at], minlength=len(found))
        best = np.argsort(-uses, kind="stable")[:PAIRS_PER_ROUND]
        best = best[uses[best] >= LEAST_USES]
        if not len(best):
            break
        name = np.full(len(found), -1)
        name[best] = np.arange(len(best))
        chosen = np.full(len(symbols), -1)
        chosen[at] = name[place]
        # Of pairs that overlap in a row, every other one is replaced.
        on = chosen >= 0
        start = np.flatnonzero(on & ~np.concatenate([[False], on[:-1]]))
        spot = np.flatnonzero(on)
        chosen[spot[(spot - start[np.searchsorted(start, spot, "right") - 1]) % 2 == 1]] = -1
        on = np.flatnonzero(chosen >= 0)
        symbols = symbols.copy()
        symbols[on] = top + chosen[on]
        keep = np.ones(len(symbols), bool)
        keep[on + 1] = False
        last = last.copy()
        last[on] = last[on + 1]
        rules = np.concatenate([rules, np.stack([found[best] // top, found[best] % top], axis=1)])
        symbols, last, weight = symbols[keep], last[keep], weight[keep]
    return symbols, last, rules


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(symbols) and (symbols >= first_rule).any():
        rule = symbols >= first_rule
        ends = np.cumsum(1 + rule)
        out = np.repeat(symbols, 1 + rule)
        pair = rules[symbols[rule] - first_rule]
        out[ends[rule] - 2], out[ends[rule] - 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Write the ids of every text, each followed by ``end_id``, to the new folder ``path``.

    ``tokenizer`` is a file of the tokenizers library, by default ``word_bpe_49k.json``
    in the folder ``TOKENIZER_DIR`` names. NULL and empty texts are their end id alone;
    rows that repeat an id stay next to each other; NULL ids come first.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        first_rule = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        for shard, batch in enumerate(s for b in batches for s in text_slices(b, "text", SHARD_BYTES)):
            starts, take, lists = encoder.look_up(batch.column("text"))
            used, take, uses = np.unique(take, return_inverse=True, return_counts=True)
            lists = lists.take(pa.array(used))
            size = np.diff(lists.offsets.to_numpy())
            ids = lists.flatten().to_numpy().astype(np.int64)
            last = np.zeros(len(ids), bool)
            last[np.cumsum(size)[size > 0] - 1] = True
            symbols, last, rules = find_rules(ids, last, np.repeat(uses, size), first_rule)
            left = np.zeros(len(used), np.int64)
            left[size > 0] = np.diff(np.flatnonzero(last), prepend=-1)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left)]).astype(np.int32)), pa.array(symbols.astype("<u4")))
            before = np.concatenate([[0], np.cumsum(left[take])])[starts]
            tokens = np.diff(np.concatenate([[0], np.cumsum(size[take], dtype=np.int64)])[starts]) + 1
            stream = np.insert(lists.take(pa.array(take)).flatten().to_numpy(), before[1:], end_id).astype(np.int64)
            last = np.zeros(len(stream), bool)
            last[before[1:] + np.arange(batch.num_rows)] = True
            stream, last, longer = find_rules(stream, last, np.ones(len(stream), np.int64), first_rule + len(rules))
            rules = np.concatenate([rules, longer])
            starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            lengths = np.ones(first_rule + len(rules), np.int64)
            while (known := lengths[rules].sum(axis=1)).tolist() != lengths[first_rule:].tolist():
                lengths[first_rule:] = known
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("part").slice(0, 1), pa.array([shard], pa.int64()), pa.array([batch.column("id")], pa.list_(batch.column("id").type)),
                    pa.array([starts]), pa.array([tokens]), pa.array([stream.astype("<u4").tobytes()]),
                    pa.array([first_rule], pa.int64()), pa.array([rules.astype("<u4").tobytes()]), pa.array([lengths[first_rule:].astype("<u4").tobytes()]),
                ],
                ["part", "shard", "ids", "symbol_starts", "n_tokens", "symbols", "first_rule", "rules", "rule_lengths"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SHARD.format(kind=kind)).write.option("compression", "zstd").parquet(path)


def document_ids(shard, i: int) -> np.ndarray:
    """The ids of the ``i``-th document of one shard (a row of the files), end id included."""
    symbols, rules = np.frombuffer(shard["symbols"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    starts = [*shard["symbol_starts"], len(symbols)]
    return expand(symbols[starts[i] : starts[i + 1]].astype(np.int64), shard["first_rule"], rules.astype(np.int64))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as unsigned little-endian
    32-bit numbers), decoded from the symbols."""
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
            ids = expand(np.frombuffer(row["symbols"], "<u4").astype(np.int64), row["first_rule"], rules).astype("<u4")
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            n = len(crc)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int64()), pa.array(row["ids"]), pa.array(starts), pa.array(row["n_tokens"]), pa.array(crc, pa.int64())],
                ["part", "shard", "id", "inner", "n_tokens", "ids_crc32"],
            )

    sizes = files.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("before"))
    sizes = sizes.withColumn("within", earlier(Window.partitionBy("part").orderBy("shard"))).join(parts, on="part")
    documents = files.select("part", "shard", "ids", "n_tokens", "symbols", "first_rule", "rules").mapInArrow(
        decode, f"part int, shard bigint, id {kind}, inner bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return documents.join(sizes, on=["part", "shard"]).select("id", (F.col("before") + F.col("within") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def through_files(docs: DataFrame, **options) -> DataFrame:
    """Write the token files of ``docs`` to the session's shared folder and read them back."""
    path = fresh_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, **options)
    return read_token_files(docs.sparkSession, path)
