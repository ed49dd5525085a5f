"""Repeated paragraphs and passages across documents.

Near-duplicate paragraphs are found by MinHash banding. A paragraph is a line of at least ``LEAST_WORDS`` words. Equal ones are collapsed
first. Bands of MinHash values of the five-word shingles bring alike paragraphs
together: with 16 bands of 5 rows, a pair of similarity 0.8 meets with probability
0.998, and more alike ones more surely. Clusters of paragraphs that met are
compared by exact Jaccard similarity, and each component of linked paragraphs keeps
its first occurrence.

Passages repeat inside long lines or across short ones too. So each text is also
read as one stream of words, whatever its lines, and some of its runs of ``PASSAGE``
words are chosen by their content: the least hash of any ``APART`` successive ones.
Two texts that share ``PASSAGE + APART - 1`` words in a row choose the same runs
there, and since these overlap, they join up to the shared passage but for fewer
than ``APART`` words at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.set_groups import bucket_edges, in_blocks, verified_edges
from postlens.llm.words import LOWER, UPPER, mix, shingle_hashes, text_slices, word_codes, word_hashes
from postlens.operators.graph import component_labels
from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

WORDS = 5
PERCENT = 80
LEAST_WORDS = 20
PASSAGE = 20  # words of a run that is looked for in other places
APART = 16  # most words between the starts of chosen runs; less than PASSAGE, so that they overlap
BANDS, ROWS = 16, 5
SEEDS = mix(np.arange(1, BANDS * ROWS + 1)) | np.uint64(1)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text_of_line, line_in_text, starts, hashes)``: line k has the word hashes
    ``hashes[starts[k]:starts[k + 1]]``."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    size = np.diff(lines.offsets.to_numpy())
    starts, codes, distinct = word_codes(lines.flatten())
    return np.repeat(np.arange(len(texts)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size), starts, word_hashes(distinct)[codes]


def _bands(hashes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The band keys of each paragraph, one row per paragraph, from its word hashes."""
    shingles = np.zeros(len(hashes) - WORDS + 1, np.uint64)
    for k in range(WORDS):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - WORDS + 1 + k]
    count = size - WORDS + 1
    begin = np.cumsum(count) - count
    tokens = mix(shingles[np.arange(count.sum()) + np.repeat(starts - begin, count)])
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for seed in SEEDS[band * ROWS : (band + 1) * ROWS]:
            key = mix(key ^ np.minimum.reduceat(tokens * seed, begin))
        keys[:, band] = key
    return keys.view(np.int64)


def _chosen_runs(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the chosen runs, from the hash and the text of each word.

    The last words of a text start no run. They keep the runs of neighbouring texts
    apart, so the choice does not depend on which texts meet in a batch.
    """
    n = max(0, len(hashes) - PASSAGE + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(PASSAGE):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    whole = text[:n] == text[len(text) - n :]
    runs = np.where(whole, mix(runs), np.uint64(2**64 - 1))
    edge = np.full(APART - 1, 2**64 - 1, np.uint64)
    padded = np.concatenate([edge, runs, edge])
    least = padded[: n + APART - 1].copy()
    for k in range(1, APART):
        np.minimum(least, padded[k : n + APART - 1 + k], out=least)
    most = least[:n].copy()
    for k in range(1, APART):
        np.maximum(most, least[k : n + k], out=most)
    at = np.flatnonzero(whole & (most == runs))
    return at, runs[at].view(np.int64)


def _repeated_passages(runs: DataFrame) -> DataFrame:
    """Passages made of ``runs`` that occur earlier, in the columns of the result."""
    place = F.struct("id", "start", "paragraph")
    first = runs.groupBy("node").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    first = broadcast_if_small(materialise(first, "repeated-runs"), 1_000_000)
    later = runs.join(first, on="node").where((F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.start") + PASSAGE))
    shift = F.col("start") - F.col("first.start")
    later = later.select("id", "start", "paragraph", "first", F.struct("first.id", shift.alias("shift")).alias("source"))
    in_text = Window.partitionBy("id").orderBy("start")
    goes_on = (F.lag("source").over(in_text) == F.col("source")) & (F.lag("start").over(in_text) + PASSAGE >= F.col("start"))
    later = later.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("passage", F.sum("new").over(in_text))
    joined = later.groupBy("id", "passage").agg(F.min(F.struct("start", "paragraph", "first")).alias("at"), F.max("start").alias("last"))
    return joined.select(
        "id", "at.paragraph", "at.start", (F.col("last") + PASSAGE - F.col("at.start")).alias("n_words"),
        F.col("at.first.id").alias("keep_id"), F.col("at.first.paragraph").alias("keep_paragraph"), F.col("at.first.start").alias("keep_start"),
    )


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs and passages to remove, each with the one that stays.

    Columns: ``id``, ``paragraph`` (line of the text in which it begins, from 0),
    ``start`` (its first word in the text, from 0), ``n_words``, ``keep_id``,
    ``keep_paragraph`` and ``keep_start``. A component of linked paragraphs keeps its
    first by id and line, and a passage its first by id and word; repeats within one
    document count too. Passages inside a paragraph to remove are not listed again;
    others may overlap. NULL and empty texts have no
    paragraphs, and rows with a NULL id are left out. Words are compared after
    lower-casing A-Z.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.translate(text_col, UPPER, LOWER).alias("text"))

    names = ["id", "paragraph", "start", "n_words", "node", "whole_line", "keys"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text")):
            row, line, starts, hashes = _lines(batch.column("text"))
            size = np.diff(starts)
            begin = starts[np.searchsorted(row, row)]  # of each line's text
            of_word = np.repeat(np.arange(len(row)), size)
            at, runs = _chosen_runs(hashes, row[of_word])
            own = of_word[at]
            columns = [batch.column("id").take(pa.array(row[own])), pa.array(line[own]), pa.array(at - begin[own]), pa.array(np.full(len(at), PASSAGE)), pa.array(runs)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.zeros(len(at), bool)), pa.nulls(len(at), pa.list_(pa.int64()))], names)
            long = np.flatnonzero(size >= LEAST_WORDS)
            if len(long):
                place = np.arange(len(hashes)) - np.repeat(starts[:-1], size)
                whole = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place)), dtype=np.uint64)])
                node = mix(whole[starts[long + 1]] - whole[starts[long]]).view(np.int64)
                keys = _bands(hashes, starts[long], size[long])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
                columns = [batch.column("id").take(pa.array(row[long])), pa.array(line[long]), pa.array((starts[:-1] - begin)[long]), pa.array(size[long]), pa.array(node)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(long), bool)), lists], names)

    kinds = "id bigint, paragraph bigint, start bigint, n_words bigint, node bigint, whole_line boolean, keys array<bigint>"
    described = materialise(texts.mapInArrow(describe, kinds), "paragraphs")
    found = described.where("whole_line").drop("whole_line")
    candidates = component_labels(bucket_edges(found.select(F.col("node").alias("id"), "keys")))
    clusters = in_blocks(candidates.withColumnRenamed("component", "cluster"))
    clusters = broadcast_if_small(materialise(clusters.withColumnRenamed("id", "node"), "clusters"), 1_000_000)

    # One occurrence of each clustered paragraph, listed by document.
    chosen = found.join(clusters, on="node").groupBy("node", "cluster", "blocks").agg(F.min(F.struct("id", "paragraph")).alias("at"))
    chosen = chosen.groupBy("at.id").agg(F.collect_list(F.struct("at.paragraph", "node", "cluster", "blocks")).alias("chosen"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text")):
            row, _, starts, hashes = _lines(batch.column("text"))
            begin, out = np.searchsorted(row, np.arange(batch.num_rows)), []
            for i, own in enumerate(batch.column("chosen").to_pylist()):
                for c in own:
                    k = begin[i] + c["paragraph"]
                    tokens = np.unique(shingle_hashes(hashes[starts[k] : starts[k + 1]], WORDS))
                    out.append({"id": c["node"], "tokens": tokens.tobytes(), "cluster": c["cluster"], "blocks": c["blocks"]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("id", pa.int64()), ("tokens", pa.binary()), ("cluster", pa.int64()), ("blocks", pa.int32())]))

    members = texts.join(chosen, on="id").select("text", "chosen").mapInArrow(tokenise, "id bigint, tokens binary, cluster bigint, blocks int")
    labels = component_labels(verified_edges(members, PERCENT)).withColumnRenamed("id", "node")
    labels = broadcast_if_small(materialise(labels, "components"), 1_000_000)
    placed = found.drop("keys").join(labels, on="node", how="left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min(F.struct("id", "paragraph", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = broadcast_if_small(materialise(first.select("component", "first"), "first"), 1_000_000)
    lines = placed.join(first, on="component").where(F.struct("id", "paragraph", "start") != F.col("first")).select(
        "id", "paragraph", "start", "n_words",
        F.col("first.id").alias("keep_id"), F.col("first.paragraph").alias("keep_paragraph"), F.col("first.start").alias("keep_start"),
    )
    lines = materialise(lines, "repeated-lines")
    passages = _repeated_passages(described.where("NOT whole_line").select("id", "start", "paragraph", "node"))
    around = lines.select(F.col("id").alias("line_id"), F.col("start").alias("line_start"), (F.col("start") + F.col("n_words")).alias("line_end"))
    inside = (F.col("id") == F.col("line_id")) & (F.col("start") >= F.col("line_start")) & (F.col("start") + F.col("n_words") <= F.col("line_end"))
    return lines.unionByName(passages.join(around, on=inside, how="left_anti"))
