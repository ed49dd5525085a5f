"""Token alignment against a plain version, on texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

from postlens.llm import alignment

ODD = [
    None, "", " ", "  ", "a  b", " lead", "trail ", "a \n b", "a\n\nb", "tab\there", "<|endoftext|> x", "<s> </s>", "<0x41>", "▁ mark", "x▁y", "ﬁ ﬃ ½",
    "日本語 テキスト", "שלום עולם", "🙂 👩‍👩‍👧", "é è", "no break 　wide", "nul\x00byte", "it's we'll", "1234567 89", "a   b", "end \n",
]


def _tokens(text):
    """Ids and bytes of every token by the libraries themselves, whole texts at once."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = alignment.byte_of_symbol()
    for t in text:
        first = a.encode(f" {t or ''}", add_special_tokens=False).ids
        second = b.encode(t or "")
        spell_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in first]
        spell_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second]
        whole = f" {t}".encode()
        yield (first, spell_a, second, spell_b) if t and b"".join(spell_a) == b"".join(spell_b) == whole else ([], [], [], [])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    syllables = ["an", "the", "ing", "qu", "é", "zz", "ß", ".", ",\n", "Th", "42"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    return [*ODD, *(" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(60)), "the the the " * 3000 + "end"]


def test_alignment_matches_a_plain_version(spark, texts):
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, pairs int").repartition(3)
    got = {r.id: tuple(r)[1:] for r in alignment.align(frame).collect()}
    links, rest, counts = {}, {}, collections.Counter()
    for i, (a, a_bytes, b, b_bytes) in enumerate(_tokens(texts)):
        b_at = {int(e): k for k, e in enumerate(np.cumsum([len(x) for x in b_bytes]))}
        groups, links[i], from_a, from_b = [], [], 0, 0
        for k, end in enumerate(np.cumsum([len(x) for x in a_bytes])):
            if int(end) in b_at:
                m = b_at[int(end)]
                groups.append(",".join(map(str, a[from_a : k + 1])) + "|" + ",".join(map(str, b[from_b : m + 1])))
                links[i].append((a[k], b[m]))
                from_a, from_b = k + 1, m + 1
        counts.update(links[i])
        rest[i] = (len(a), len(b), len(groups), ";".join(groups))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, n_groups, groups) in rest.items():
        best = sum(counts[p] == most[p[1]] for p in links[i])
        assert got[i] == (n_a, n_b, n_groups, len(links[i]), best, sum(counts[p] for p in links[i]), groups), texts[i]


def test_pointers_reach_the_end_of_their_group():
    a, b = alignment.group_labels(np.array([2, 4, 6, 7, 9]), np.array([1, 3, 5, 7, 9]))
    assert a.tolist() == [7, 7, 7, 7, 9] and b.tolist() == [7, 7, 7, 7, 9]
    assert [len(x) for x in alignment.group_labels(np.zeros(0, int), np.zeros(0, int))] == [0, 0]


def test_tables_without_tokens(spark):
    frame = spark.createDataFrame([(None, None), (1, "")], "doc_id bigint, text string")
    assert {tuple(r) for r in alignment.align(frame).collect()} == {(i, 0, 0, 0, 0, 0, 0, "") for i in (None, 1)}
    assert alignment.align(frame.limit(0)).count() == 0
