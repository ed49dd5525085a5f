"""Aligning the tokens that two vocabularies make of the same text.

Vocabulary A is a byte-level file of the tokenizers library, B a sentencepiece model.
Both put a space before the text and never join bytes across the start of a word, so
each distinct space-separated piece is encoded and aligned once per batch.

Tokens are byte ranges on one axis. Every token points to the token that reaches
farthest to the right among those that overlap it. Replacing each pointer by its
target's pointer, again and again, doubles the distance covered, until all tokens of a
group point to its last one. That token labels the group.

How often two ids are linked is counted over the whole corpus. Frequent pairs, a
bounded number, are broadcast with their counts; only links of rare ones are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import text_slices
from postlens.plans.workspace import materialise

SLICE = 3_000_000  # bytes of text aligned at a time
RUN = 1000  # pieces encoded as one text
FREQUENT = 200_000  # most pairs that count as frequent: the broadcast's bound
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how byte-level files cut text into words
# Where white space stands at both sides of a space, or a space ends the text, pieces
# are not independent of each other and the text is encoded whole.
_WHITE = "[\\s\\x0B\\x1C-\\x1F\\x{85}\\p{Z}]"
_WHOLE = f"^$|^{_WHITE}|{_WHITE} |{_WHITE}$"


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in order for
    the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_encoder(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """An encoder for a byte-level file of the tokenizers library, and its tokens' bytes.

    Strings of special tokens are plain text. Where merges are ranked by id, as usual,
    tiktoken gives the same ids several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    symbols = byte_of_symbol()
    model = json.loads(tokenizer.to_str())
    added = {t["id"] for t in model["added_tokens"]}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    tokens = [t.encode() if i in added else bytes(symbols[c] for c in t) for i, t in enumerate(tokens)]
    merged = [model["model"]["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["model"]["merges"]]
    split = model["pre_tokenizer"]
    if merged == sorted(merged) and split["type"] == "ByteLevel" and split["use_regex"]:
        ranks = {t: i for i, t in enumerate(tokens) if i not in added}
        fast = tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [fast.encode_ordinary(t) for t in texts], tokens
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens


class TwoVocabularies:
    """Encoders of both vocabularies and the bytes of all their tokens."""

    def __init__(self, a_path: str, b_path: str) -> None:
        import sentencepiece

        encode, tokens = byte_level_encoder(a_path)
        b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [b.id_to_piece(i) for i in range(b.vocab_size())]
        self.a_bytes = pa.array(tokens, pa.binary())
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())
        self.encode_a = lambda texts: encode([f" {t}" for t in texts])
        self.encode_b = lambda texts: b.encode(texts, num_threads=1)


def spell(encode: Callable[[list[str]], list[list[int]]], token_bytes: pa.Array, runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, n)``: the ids of the texts in ``runs`` end to end and how many each text has.

    ``encode`` gets the texts of a run joined by spaces. A text that its ids do not spell
    has none; runs with such texts are halved until it stands alone.
    """
    ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for run, found in zip(runs, encode([" ".join(run) for run in runs])):
        found = np.array(found, np.int64)
        spelled = token_bytes.take(pa.array(found))
        ends = np.cumsum(pc.binary_length(spelled).to_numpy())
        data = f" {' '.join(run)}".encode()
        at = np.cumsum(pc.binary_length(pa.array(run)).to_numpy() + 1)
        last = np.searchsorted(ends, at)
        if len(found) and ends[-1] == len(data) and spelled.buffers()[2][: len(data)].to_pybytes() == data and np.array_equal(ends[last], at):
            n = np.diff(last, prepend=-1)
        elif len(run) == 1:
            found, n = found[:0], np.zeros(1, np.int64)
        else:
            found, n = spell(encode, token_bytes, [run[: len(run) // 2], run[len(run) // 2 :]])
        ids.append(found)
        counts.append(n)
    return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def vocabularies(a_path: str, b_path: str) -> TwoVocabularies:
    """The worker process's encoders."""
    return TwoVocabularies(a_path, b_path)


def group_labels(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The end of each token's group, for the ascending ends of gapless tokens.

    Both sequences cover the same bytes from 0 on.
    """
    ends = np.concatenate([a_ends, b_ends])
    n = len(a_ends)
    # The token of the other sequence that covers a token's last byte reaches farthest.
    far = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    to = np.where(ends[far] > ends, far, np.arange(len(ends)))
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return ends[to[:n]], ends[to[n:]]
        to = further


def _align_pieces(known: TwoVocabularies, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Per piece: tokens of A and of B, groups, linked id pairs, and the groups as text."""
    alone = pc.match_substring_regex(pieces, _WHOLE)
    order = pc.array_sort_indices(pc.cast(alone, pa.int8()))
    texts = pieces.take(order).to_pylist()
    joined = len(texts) - (pc.sum(alone).as_py() or 0)
    runs = [texts[i : min(i + RUN, joined)] for i in range(0, joined, RUN)] + [[t] for t in texts[joined:]]
    (a, n_a), (b, n_b) = spell(known.encode_a, known.a_bytes, runs), spell(known.encode_b, known.b_bytes, runs)
    fine = (n_a > 0) & (n_b > 0)
    a, b = a[np.repeat(fine, n_a)], b[np.repeat(fine, n_b)]
    n_a, n_b = n_a * fine, n_b * fine
    a_ends, b_ends = (np.cumsum(pc.binary_length(x.take(pa.array(ids))).to_numpy(), dtype=np.int64) for x, ids in ((known.a_bytes, a), (known.b_bytes, b)))
    a_label, b_label = group_labels(a_ends, b_ends)
    # Tokens that end together close a group, so every group holds one link.
    a_last, b_last = (np.flatnonzero(label == ends) for label, ends in ((a_label, a_ends), (b_label, b_ends)))
    piece = np.repeat(np.arange(len(texts)), n_a)[a_last]
    groups = np.bincount(piece, minlength=len(texts))
    sides = []
    for ids, last in ((a, a_last), (b, b_last)):
        offsets = np.concatenate([[0], last + 1]).astype(np.int32)
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.cast(pa.array(ids), pa.string())), ","))
    group = pc.binary_join_element_wise(*sides, "|")
    offsets = pa.array(np.concatenate([[0], np.cumsum(groups)]).astype(np.int32))
    pairs = pa.ListArray.from_arrays(offsets, pa.array(a[a_last] << 32 | b[b_last]))
    spelled = pc.binary_join(pa.ListArray.from_arrays(offsets, group), ";")
    back = pc.array_sort_indices(order)
    place = back.to_numpy()
    return n_a[place], n_b[place], groups[place], pairs.take(back), spelled.take(back)


def _align_texts(known: TwoVocabularies, texts: pa.Array) -> list[pa.Array]:
    """``n_a``, ``n_b``, ``n_groups``, ``pairs`` and ``groups`` of a batch of texts."""
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, _WHOLE)
    cut = pc.split_pattern(texts, " ")
    single = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), texts)
    lists = pc.if_else(whole, single, cut)
    starts = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.flatten().dictionary_encode()
    starts, take = starts - starts[0], flat.indices.to_numpy()
    n_a, n_b, groups, pairs, spelled = _align_pieces(known, flat.dictionary)
    # A text has no tokens if one of its pieces has none, or if it is empty.
    before = np.concatenate([[0], np.cumsum(n_a[take] == 0)])
    fine = (np.diff(before[starts]) == 0) & (pc.binary_length(texts).to_numpy() > 0)
    total = lambda x: np.where(fine, np.diff(np.concatenate([[0], np.cumsum(x[take])])[starts]), 0)
    kept = pa.array(take[np.repeat(fine, np.diff(starts))])
    offsets = np.concatenate([[0], np.cumsum(np.where(fine, np.diff(starts), 0))]).astype(np.int32)
    linked = pairs.take(kept)
    link_offsets = (linked.offsets.to_numpy() - linked.offsets[0].as_py())[offsets]
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), spelled.take(kept)), ";")
    linked = pa.ListArray.from_arrays(pa.array(link_offsets.astype(np.int32)), linked.flatten())
    return [pa.array(total(n_a)), pa.array(total(n_b)), pa.array(total(groups)), linked, text]


def align(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups``.

    Byte offsets where tokens of both vocabularies end cut them into groups, written as
    ``a1,a2|b1;a3|b2`` by ids; with ``digest`` only the SHA-256 of that text is kept, which
    moves far less data. Two tokens that end together are linked. An id pair's
    count is the number of links between its ids in all texts; ``count_sum`` adds it
    up over a text's links, and ``n_best`` counts the links whose pair no other pair
    of the same B id exceeds.

    The vocabularies are by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    in the folder ``TOKENIZER_DIR`` names. NULL and empty texts, and those that the
    tokens of either vocabulary do not spell exactly, have no tokens: zeros and an
    empty ``groups``. Each row counts, also where ids repeat or are NULL. Other columns
    play no part.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path, b_path = a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model")
    kind = docs.schema[id_col].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text", SLICE)):
            columns = _align_texts(vocabularies(a_path, b_path), batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_a", "n_b", "n_groups", "pairs", "groups"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(aligned, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, pairs array<bigint>, groups string")
    if digest:
        found = found.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
    found = found.withColumn("row", F.monotonically_increasing_id()).withColumn("n_links", F.size("pairs").cast("bigint"))
    found = materialise(found, "aligned")

    pairs = materialise(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = F.broadcast(pairs.groupBy(b_id.alias("b")).agg(F.max("count").alias("most")))  # one row per id of B
    pairs = pairs.withColumn("b", b_id).join(most, on="b").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    links = pairs.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") > links / FREQUENT  # fewer than FREQUENT pairs can have so many links
    each = found.select("row", F.explode("pairs").alias("pair")).join(F.broadcast(pairs.where(frequent)), on="pair", how="left")
    rare = each.where("count IS NULL").select("row", "pair").join(pairs.where(~frequent), on="pair")
    columns = ["row", "count", "best"]
    sums = each.where("count IS NOT NULL").select(*columns).unionByName(rare.select(*columns)).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    none = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return found.drop("pairs").join(sums, on="row", how="left").select("id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups")
