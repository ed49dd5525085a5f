"""Mixing sources to target weights.

Every source gets a target number of words by weight, at most ``cap`` times what
it has. Its documents are put in a pseudo-random order and read from the start,
around again if the target exceeds one pass, until the target is met. The drawn
stream of each source is cut into blocks of ``BLOCK_WORDS`` words. A splitting
tree deals the exact block quotas out to the output shards: at each node every
source's blocks are divided between the two halves by one multivariate
hypergeometric draw, so each shard gets a random mixture that adds up exactly.
Shards take disjoint runs of the permuted blocks and are shuffled on their own.

All row-level work is DataFrame expressions. The tree works on at most
``STRATA`` x ``SHARDS`` block counts, whatever the number of documents or sources.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.words import WORD_PATTERN
from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

WEIGHTS = (3, 1, 2)  # of the sources in code-point order, repeating
SHARE = 1.5  # words to draw, as a share of all words
CAP = 2.0  # most that a source may give, as a multiple of its words
BLOCK_WORDS = 4096
SHARDS = 64
STRATA = 4096
SEED = 17
BUCKET_ROWS = 20_000  # documents that one running sum covers, on average


def _key(source: str):
    """The source as a never-NULL key that sorts by code point, NULL last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """``key``, ``source_size``, ``target`` and ``place`` per source, from ``key`` and ``source_size``.

    Targets follow the weights; what exceeds a source's cap is shared out again
    until none is above. That ends where target = min(cap, level x weight), and
    the level follows from running sums over the sources by cap per weight.
    """
    place = F.row_number().over(Window.orderBy("key"))
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    s = sizes.withColumn("place", place).withColumn("w", w).withColumn("most", F.col("source_size") * F.lit(cap))
    by_ratio = Window.orderBy(F.col("most") / F.col("w"), "key")
    full = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    s = s.withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
    s = s.withColumn(
        "level",
        (F.col("wanted") - F.coalesce(F.sum("most").over(full), F.lit(0.0)))
        / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(full), F.lit(0.0))),
    )
    fits = F.when(F.col("level") * F.col("w") <= F.col("most"), F.struct((F.col("most") / F.col("w")).alias("r"), "level"))
    level = F.min(fits).over(everything)["level"]
    return s.select("key", "source_size", "place", F.least("most", F.coalesce(level * F.col("w"), F.col("most"))).alias("target"))


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` blocks taken from ``good + bad`` are good ones.

    Inverts the distribution outwards from its mode, so the cost follows the
    standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    ln = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    at_mode = math.exp(ln(good, mode) + ln(bad, draws - mode) - ln(good + bad, draws))
    left, right, p_left, p_right = mode, mode, at_mode, at_mode
    u = rng.random() - at_mode
    while u > 0 and (left > low or right < high):
        if right < high:
            p_right *= (good - right) * (draws - right) / ((right + 1) * (bad - draws + right + 1))
            right += 1
            u -= p_right
            if u <= 0:
                return right
        if left > low:
            p_left *= left * (bad - draws + left) / ((good - left + 1) * (draws - left + 1))
            left -= 1
            u -= p_left
            if u <= 0:
                return left
    return mode


def deal_blocks(quotas: list[int], shards: int, seed: int = SEED) -> list[list[int]]:
    """Blocks of each source that each shard gets: ``result[shard][source]``.

    Shard totals differ by at most one block; each source's column adds up to its
    quota exactly.
    """
    rng = random.Random(seed)

    def split(counts: list[int], n: int) -> list[list[int]]:
        if n == 1:
            return [counts]
        total = left_over = sum(counts)
        room = total * (n // 2) // n
        left = []
        for c in counts:
            left_over -= c
            took = hypergeometric(rng, c, left_over, room) if c and room else 0
            left.append(took)
            room -= took
        return split(left, n // 2) + split([c - x for c, x in zip(counts, left)], n - n // 2)

    return split(quotas, shards)


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """What the mix takes of each row of ``docs``.

    Columns: ``id``, ``size`` (words; NULL text: 0), ``source_size``, ``target``,
    ``h`` (the row's place in its source's random order), ``taken`` (words drawn,
    repeats counted) and ``shards`` (the output shard of each draw). ``options``
    are those of :func:`source_targets`. Each source's ``taken`` adds up to its
    rounded target; the last document drawn is cut there. NULL is a source of its
    own. Rows that repeat an id are drawn like different documents.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    h = F.xxhash64(F.lit(SEED), F.col(id_col))
    rows = materialise(docs.select(F.col(id_col).alias("id"), _key(source_col).alias("key"), size.alias("size"), h.alias("h")), "sizes")
    bits = min(30, max(10, math.ceil(math.log2(max(1, rows.count() / BUCKET_ROWS)))))
    rows = rows.withColumn("bucket", F.shiftright("h", 64 - bits))

    bucket = rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket = bucket.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))

    sources = source_targets(rows.groupBy("key").agg(F.sum("size").alias("source_size")), **options)
    sources = sources.withColumn("quota", F.round("target").cast("bigint")).withColumn("stratum", (F.col("place") - 1) % STRATA)
    blocks = F.ceil(F.col("quota") / BLOCK_WORDS)
    stacked = Window.partitionBy("stratum").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sources = materialise(
        sources.withColumn("blocks", blocks).withColumn("first_block", F.coalesce(F.sum("blocks").over(stacked), F.lit(0))), "targets"
    )
    quotas = {r.stratum: r.blocks for r in sources.groupBy("stratum").agg(F.sum("blocks").alias("blocks")).collect()}
    strata = sorted(quotas)
    dealt = deal_blocks([quotas[s] for s in strata], SHARDS)
    ends = [{"stratum": s, "ends": [sum(row[i] for row in dealt[: k + 1]) for k in range(SHARDS)]} for i, s in enumerate(strata)]
    ends = docs.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(ends)), "array<struct<stratum int, ends array<bigint>>>")).alias("e"))
    sources = broadcast_if_small(sources.join(F.broadcast(ends.select("e.*")), on="stratum"), 1_000_000)

    within = Window.partitionBy("key", "bucket").orderBy("h", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(bucket, on=["key", "bucket"]).join(sources, on="key")
    passes = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(options.get("cap", CAP)) - 1)),
        lambda p: F.struct(
            (p * F.col("source_size") + F.col("before") + F.col("inner")).alias("at"),
            F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - p * F.col("source_size") - F.col("before") - F.col("inner"))).alias("words"),
        ),
    )
    draws = F.filter(passes, lambda d: d["words"] > 0)
    shard = lambda d: F.size(F.filter("ends", lambda e: e <= F.col("first_block") + F.floor(d["at"] / BLOCK_WORDS)))
    return placed.withColumn("draws", draws).select(
        "id", "size", "source_size", "target", "key", "h",
        F.aggregate("draws", F.lit(0).cast("bigint"), lambda a, d: a + d["words"]).alias("taken"),
        F.transform("draws", shard).alias("shards"),
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` repeated or left out as the mix draws them, whole documents only.

    A document of which the plan takes a part is kept if that is at least half.
    Documents without words are not drawn. The rows come shard by shard, each shard
    shuffled, so that any stretch of the output mixes the sources. Only drawn documents
    are moved: a row's random place against at most ``SHARDS`` limits per source and pass
    says how often it is drawn and for which shards.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, **options)
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5)
    draws = plan.where("size > 0").select("key", "h", times.alias("times"), F.posexplode("shards").alias("pass", "shard")).where("times > pass")
    limits = draws.groupBy("key", "pass", "shard").agg(F.max("h").alias("last"))
    limits = limits.groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("pass", "shard", "last")).alias("__limits"))
    limits = broadcast_if_small(materialise(limits, "limits"), 50_000)

    place = F.xxhash64(F.lit(SEED), F.col(id_col))
    # The first shard of each pass whose limit is not before the row's place.
    shard = lambda p: F.array_min(F.transform(F.filter("__limits", lambda x: (x["pass"] == p) & (x["last"] >= F.col("__place"))), lambda x: x["shard"]))
    copies = F.array_compact(F.array(*[shard(p) for p in range(math.ceil(options.get("cap", CAP)))]))
    drawn = docs.withColumn("__place", place).where(F.regexp_like(F.col(text_col), F.lit(WORD_PATTERN)))
    drawn = drawn.join(limits, on=_key(source_col) == F.col("__key")).select(*[F.col(f"`{c}`") for c in docs.columns], "__place", F.posexplode(copies).alias("__copy", "__shard"))
    order = ["__shard", F.xxhash64("__place", "__copy")]
    mixed = drawn.repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])
