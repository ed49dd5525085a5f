"""The corpus operators against plain versions on small tables made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import chat, exact_dedup, mixing, packing, paragraph_dedup, repeated_spans, set_groups, shingle_join, token_files, toxicity, vector_join

SCHEMA = "doc_id bigint, text string, source string, digest string, size int"


@pytest.fixture(scope="module")
def rows():
    """Random words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(90)
    texts = [prose(rng.randint(1, 300)) for _ in range(40)] + [None, "", " \n\t ", "a", "A", "é" * 900, prose(6000)]
    for _ in range(12):
        near = rng.choice(texts[:40]).split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), rng.choice(texts[:40]).upper(), prose(30) + "\n" + passage + "\n" + prose(20)]
    return [(i, t, rng.choice(["a", "b", "Z", None]), "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none, rows):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.id: tuple(r)[1:] for r in exact_dedup.exact_copies(docs).collect()} == want
    kept = exact_dedup.keep_one_copy(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.exact_copies(none).count() == exact_dedup.keep_one_copy(none).count() == 0


def test_mix_meets_targets(docs, none, rows):
    plan = mixing.plan_mix(docs).collect()
    by_source = collections.defaultdict(list)
    for r in plan:
        by_source[r.key].append(r)
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", rows[r.id][1] or "")) and 0 <= r.taken <= 2 * r.size
    size = {k: sum(r.size for r in v) for k, v in by_source.items()}
    weight = dict(zip(sorted(size), [3, 1, 2, 3]))
    target, wanted, free = {}, 1.5 * sum(size.values()), set(size)
    while free:
        share = {k: wanted * weight[k] / sum(weight[j] for j in free) for k in free}
        over = {k for k in free if share[k] > 2 * size[k]}
        target |= {k: 2 * size[k] for k in over} if over else share
        wanted, free = wanted - sum(2 * size[k] for k in over), free - over if over else set()
    for k, v in by_source.items():
        assert v[0].target == pytest.approx(target[k]) and abs(sum(r.taken for r in v) - target[k]) <= 1
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mixing.plan_mix(docs.repartition(7)).collect()), key=str)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    # Documents come shard by shard, as dealt; a repeated one comes again in a later draw's shard.
    draws = {r.id: iter(r.shards) for r in plan}
    ids = [r.doc_id for r in mixed.collect()]
    dealt = [next(draws[i]) for i in ids]
    assert dealt == sorted(dealt) and len(set(dealt)) > 3
    assert collections.Counter(ids) == {r.id: n for r in plan if r.size and (n := int(r.taken / r.size + 0.5))}
    assert mixing.plan_mix(none).count() == mixing.mix_documents(none).count() == 0


def test_blocks_are_dealt_exactly():
    dealt = np.array(mixing.deal_blocks([1000, 0, 37, 5], 8))
    assert dealt.sum(axis=0).tolist() == [1000, 0, 37, 5] and np.ptp(dealt.sum(axis=1)) <= 1


def _ids(name, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_loses_no_token(docs, none, rows):
    pieces = packing.pack(docs).collect()
    fill = collections.defaultdict(list)
    start = collections.Counter()
    for r in sorted(pieces, key=lambda r: (r.id, r.start)):
        assert r.start == start[r.id]
        start[r.id] += r.length
        fill[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = _ids("byte_bpe_50k.json", text, 1)
        assert start[i] == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in pieces if r.id == i)
    for parts in fill.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert packing.pack(none).count() == 0


def test_token_files_round_trip(spark, docs, none, rows, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path)
    got = {r.id: r for r in token_files.read_token_files(spark, path).collect()}
    at = 0
    for i, text, *_ in rows:
        ids = _ids("word_bpe_49k.json", text, 2)
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    shard = spark.read.parquet(path).first()
    assert token_files.document_ids(shard, 2).tolist() == _ids("word_bpe_49k.json", rows[shard.ids[2]][1], 2).tolist()
    assert token_files.through_files(none).count() == 0


def test_token_files_compress_passages_of_many_words(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(60))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame([(i, passage) for i in range(64)], "doc_id bigint, text string").coalesce(1), path)
    shards = spark.read.parquet(path).collect()
    assert sum(len(s.symbols) // 4 for s in shards if len(s.ids) >= 32) <= 64 * 4
    assert [token_files.document_ids(s, i).tolist() for s in shards for i in range(len(s.ids))] == [_ids("word_bpe_49k.json", passage, 2).tolist()] * 64


def test_toxicity_is_learned_from_document_labels(spark, none):
    rng = random.Random(1)
    sentence = lambda: " ".join("w%d" % rng.randrange(50) for _ in range(8)) + "."
    data = []  # made-up documents in which the word "slur" marks toxic ones
    for i in range(300):
        parts = [sentence() for _ in range(5)]
        if i % 4 == 0:
            parts[i % 5] = "w1 slur w2."
        data.append((i, " ".join(parts), int(i % 4 == 0)))
    frame = spark.createDataFrame([*data, (300, None, None), (301, "", None)], "doc_id bigint, text string, toxic int")
    weights = toxicity.train(frame.where("doc_id < 200"))
    got = {r.id: r for r in toxicity.score(frame, weights).collect()}
    assert all((got[i].score >= 0.5) == bool(y) for i, _, y in data[200:])
    assert all(got[i].sentence == i % 5 for i, _, y in data[200:] if y)
    assert got[300].score == got[301].score == 0
    assert toxicity.keep_below(frame, weights, 0.5).count() == 302 - 75
    assert toxicity.score(none, weights).count() == toxicity.keep_below(none, weights, 0.5).count() == 0


def test_long_clean_texts_are_not_toxic(spark):
    rng = random.Random(4)
    line = lambda: " ".join("w%d" % rng.randrange(50) for _ in range(8)) + "."
    # Made-up documents in which the word "slur" marks toxic ones.
    data = [("\n".join([line() for _ in range(5)] + ["slur " + line()] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    weights = toxicity.train(spark.createDataFrame(data, "text string, toxic int"))
    clean = "\n".join(line() for _ in range(4000))
    unknown = "\n".join(f"q{i}x v{i}y z{i}." for i in range(4000))
    texts = [(0, clean), (1, unknown), (2, "\n" * 4000), (3, clean + "\nslur " + line())]
    got = {r.id: r.score for r in toxicity.score(spark.createDataFrame(texts, "doc_id int, text string"), weights).collect()}
    assert max(got[0], got[1], got[2]) < 0.5 <= got[3]


def test_copies_do_not_fill_the_training_sample(spark):
    examples = spark.createDataFrame([(f"text {i % 20}", i % 2) for i in range(1000)], "text string, toxic int")
    assert toxicity.training_sample(examples, "text", "toxic", 500).count() == 20


def _components(ids, linked):
    root = {i: i for i in ids}
    find = lambda i: i if root[i] == i else find(root[i])
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_shingle_join_finds_every_link(docs, none, rows, width, percent):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b]))
    want = _components(list(sets), linked)
    got = {r.id: r for r in shingle_join.near_duplicates(docs, words=width, percent=percent).collect()}
    assert {i: (r.n_shingles, r.component) for i, r in got.items()} == {i: (len(sets[i]), want[i]) for i in sets}
    assert shingle_join.near_duplicates(none).count() == 0


def test_parity_bits_part_unlike_sets_and_no_linked_ones():
    rng = np.random.default_rng(1)
    draw = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    common, sets = draw(60), []
    for n in rng.integers(1, 600, 80):
        base = draw(n)
        sets += [np.unique(np.concatenate([base[rng.random(n) > lost], draw(n // 20 + 1), common[: n // 10]])) for lost in (0, 0.05, 0.1, 0.2)]
    exact = set_groups.linked_roots(sets, 80)
    found = set_groups.alike_roots(np.array([len(s) for s in sets]), [set_groups.parity_bits(s) for s in sets], 80)
    assert (found == found[exact]).all()
    assert len(set(found)) >= 60  # most of the 80 families, though all share a phrase


def test_repeated_paragraphs_name_the_first(docs, none, rows):
    found = paragraph_dedup.repeated_paragraphs(docs).collect()
    shared = [i for i, t, *_ in rows if t and t.count("\n") == 2 and len(t) > 10]
    assert {r.id for r in found if r.paragraph == 1} == set(shared[1:])
    assert {r.keep_id for r in found if r.paragraph == 1} == {shared[0]}
    assert paragraph_dedup.repeated_paragraphs(none).count() == 0


def test_passages_repeat_inside_and_across_lines(spark):
    rng = random.Random(6)
    prose = lambda n: ["w%d" % rng.randrange(5000) for _ in range(n)]
    passage = prose(60)
    short_lines = "\n".join(" ".join(passage[k : k + 7]) for k in range(0, 60, 7))
    texts = [" ".join(prose(500) + passage + prose(400)), " ".join(prose(300) + passage + prose(700)), "a b\n" + short_lines + "\nc d", " ".join(prose(900))]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r.id, r.keep_id, r.start - r.keep_start) for r in found} == {(1, 0, -200), (2, 0, -498)}
    for r in found:
        at = {1: 300, 2: 2}[r.id]
        assert at <= r.start < at + paragraph_dedup.APART and at + 60 - paragraph_dedup.APART < r.start + r.n_words <= at + 60
    assert len(found) == 2


def test_repeated_spans_match_brute_force(docs, none, rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    n = repeated_spans.SPAN
    seen = collections.Counter(t[p : p + n] for t in data.values() for p in range(len(t) - n + 1))
    for r in repeated_spans.remove_repeats(docs).collect():
        gone = np.zeros(len(data[r.id]), bool)
        for p in range(len(gone) - n + 1):
            if seen[data[r.id][p : p + n]] > 1:
                gone[p : p + n] = True
        kept = bytes(b for b, g in zip(data[r.id], gone) if not g)
        assert (r.n_removed, bytes(r.kept), r.kept_sha256) == (gone.sum(), kept, hashlib.sha256(kept).hexdigest())
    assert repeated_spans.remove_repeats(none).count() == 0


def test_vector_join_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 8))
    x = np.concatenate([x, x[:20] + rng.normal(size=(20, 8)) * 0.15, x[:5]])
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id bigint, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    want = _components(list(range(len(x) + 4)), lambda a, b: b < len(x) and close[a, b])
    got = {r.id: (r.n_links, r.component) for r in vector_join.near_vectors(frame).collect()}
    assert got == {i: (int(close[i].sum()) - 1 if i < len(x) else 0, c) for i, c in want.items()}
    assert vector_join.near_vectors(frame.limit(0)).count() == 0


def test_chats_become_legal(spark):
    # Made-up conversations with roles out of order.
    chats = {1: ["user", "user", "assistant"], 2: ["assistant", "user"], 3: ["system", None, "assistant", "system"], 4: ["bot"] * 40}
    frame = spark.createDataFrame([(c, k, r, f"{c}.{k}<|") for c, roles in chats.items() for k, r in enumerate(roles)], "conv_id bigint, turn bigint, role string, text string")
    text = collections.defaultdict(str)
    for r in chat.format_chats(frame).orderBy("place").collect():
        text[r.conv] += r.rendered
    for c, roles in chats.items():
        found = re.findall(r"<\|im_start\|>(\w+)\n", text[c])
        found = found[found[0] == "system" :]
        assert found == ["user", "assistant"] * (len(found) // 2) and found
        assert text[c].count("<|im_end|>") == text[c].count("<|im_start|>")
        assert re.findall(r"\d+\.\d+", text[c]) == [f"{c}.{k}" for k in range(len(roles))]
    assert chat.format_chats(frame.limit(0)).count() == 0


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 150])
def test_chat_repair_costs_least(spark, monkeypatch, part_chars):
    """Against every way to give the turns roles, also where conversations run through many parts."""
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    rng = random.Random(5)
    known = ["system", "user", "assistant", "tool"]
    chats = {c: [rng.choice(known) for _ in range(rng.randint(1, 6))] for c in range(30)}
    frame = spark.createDataFrame([(c, k, r, "t") for c, roles in chats.items() for k, r in enumerate(roles)], "conv_id bigint, turn bigint, role string, text string")

    def cost(roles, states):
        total, before = 0, 0
        for r, state in zip(roles, states):
            total += chat.TURN[known.index(r)][before, state]
            before = state
        return total + chat.END[before]

    got = collections.defaultdict(list)
    for r in chat.format_chats(frame).orderBy("place").collect():
        got[r.conv].append(known.index(r.role) + 1)
    for c, roles in chats.items():
        assert cost(roles, got[c]) == min(cost(roles, way) for way in itertools.product((1, 2, 3), repeat=len(roles)))


def test_toxicity_without_labelled_rows(spark, none):
    weights = toxicity.train(none.selectExpr("text", "size AS toxic"))
    frame = spark.createDataFrame([(1, "some words."), (2, None)], "doc_id int, text string")
    assert {r.score < 0.5 for r in toxicity.score(frame, weights).collect()} == {True}


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_runs_end_to_end(spark, tmp_path, labelled):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(9)
    sentence = lambda: " ".join("w%d" % rng.randrange(50) for _ in range(8)) + "."
    # Made-up documents in which the word "slur" marks toxic ones.
    texts = [" ".join([sentence() for _ in range(6)] + ["slur w1."] * (i % 5 == 0)) for i in range(200)]
    rows = [(i, t, "ab"[i % 2], i % 5 == 0, "x") for i, t in enumerate([*texts, texts[1], texts[2] + " more", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, label boolean, toxic string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(r[0], int(r[3])) for r in rows[:150]], "doc_id bigint, toxic int")
    labels.where(str(labelled)).write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    left = {r.doc_id for r in kept.collect()}
    toxic = {r[0] for r in rows[:200] if r[3]}
    assert not labelled or not left & toxic
    assert len(left & {1, 200}) == len(left & {2, 201}) == len(left & {202, 203}) == 1
    assert set(range(3, 200)) - toxic <= left
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= left and len(packed)


def test_fitting_toxicity_needs_little_memory(monkeypatch):
    texts = pa.array([" ".join(f"w{(i * 7 + k * k) % 5000}" for k in range(200)) + "." for i in range(2000)])
    monkeypatch.setattr(toxicity, "STEPS", 1)
    tracemalloc.start()
    try:
        model = toxicity.fit(texts, np.arange(len(texts)) % 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model) == 10_001  # 5,000 words and their beginnings, and the bias
    assert peak < 15 * texts.nbytes
