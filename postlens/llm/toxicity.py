"""Toxicity by multiple-instance learning.

Only documents are labelled, but what offends is a sentence. Each sentence gets a
probability from its words; a document's is the noisy-or over its sentences: it is
toxic unless every sentence is harmless. Fitting that to document labels teaches
the sentence scores, which then point out the sentences at fault.

A long text must not become toxic by its length. So sentences without any word or
word beginning known from training take no part, and in scoring the log-odds of
faint sentences fall faster than in fitting: thousands of them add up to nothing.

The model is one weight per known word and per known word beginning. It is fitted
in one task on a bounded sample of the labelled rows; scoring covers every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import text_slices, word_codes, word_hashes

TRAINING_ROWS = 5000  # documents that the model is fitted on, about
BEGINNING = 5  # letters of a word that count as its beginning
LEAST_DOCS = 4  # a feature seen in fewer training documents has no weight
SLICE = 1_000_000  # bytes of text worked on at a time
STEPS = 100
RATE = 0.1
DECAY = 5e-3  # pull of unneeded weights to zero, over the root of the number of documents
PRIOR = -6.0  # log-odds that a sentence starts from before its words are weighed
FAINT, STEEPER = -1.0, 3.0  # log-odds below the first count as so many times further below
MODEL = np.dtype([("feature", "<u8"), ("weight", "<f4")])  # by feature; the first, 0, has the bias


def _features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per distinct piece its two features (0: none) and whether a sentence ends there."""
    bare = pc.utf8_trim(pc.utf8_lower(distinct), ".,;:!?\"'()[]{}<>*-_\n")
    h = np.stack([word_hashes(bare), word_hashes(pc.utf8_slice_codeunits(bare, 0, BEGINNING)) * np.uint64(31)], axis=1)
    h[pc.equal(bare, "").to_numpy(zero_copy_only=False)] = 0
    return h, pc.match_substring_regex(distinct, "[.!?\\n]").to_numpy(zero_copy_only=False)


def sentences(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text_of_sentence, sentence_of_word, features_of_word)`` for a batch of texts.

    A word that repeats within a sentence counts once there. With ``known``, sorted
    features that begin with 0, features are given as places in it, others as 0.
    """
    marked = pc.replace_substring(pc.fill_null(texts, ""), "\n", " . ")
    starts, codes, distinct = word_codes(marked)
    features, ends = _features(distinct)
    if known is not None:
        place = np.searchsorted(known, features, "right") - 1
        features = np.where(known[place] == features, place, 0)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    new = np.ones(len(codes), bool)
    new[1:] = ends[codes[:-1]] | (text[1:] != text[:-1])
    word = np.unique((np.cumsum(new) - 1) * max(1, len(distinct)) + codes)
    return text[new], word // max(1, len(distinct)), features[word % max(1, len(distinct))]


def _chance(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _noisy_or(logit: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """log of the probability that no sentence of each text is toxic."""
    return np.bincount(text, weights=-np.logaddexp(0, logit), minlength=n)


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """The model (``MODEL``) of labelled texts."""
    sentence_texts, slices = [np.zeros(0, np.int64)], [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    at_text = at_sentence = 0
    for s in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE):
        text, sentence, features = sentences(s.column("text"))
        distinct, feature = np.unique(features.ravel(), return_inverse=True)
        word, n = np.repeat(sentence, 2), max(1, len(distinct))
        seen = np.bincount(np.unique(text[word] * n + feature) % n, minlength=len(distinct))  # in so many texts
        slices.append(((word + at_sentence).astype(np.int32), feature.astype(np.int32), distinct, seen))
        sentence_texts.append(text + at_text)
        at_text, at_sentence = at_text + s.num_rows, at_sentence + len(text)
    distinct, place = np.unique(np.concatenate([x[2] for x in slices]), return_inverse=True)
    known = np.bincount(place, weights=np.concatenate([x[3] for x in slices]), minlength=len(distinct)) >= LEAST_DOCS
    known &= distinct > 0
    place = np.split(np.where(known, np.cumsum(known), 0)[place], np.cumsum([len(x[2]) for x in slices])[:-1])
    found = [(word, to[feature]) for (word, feature, _, _), to in zip(slices, place)]
    slices.clear()
    word, feature = (np.concatenate([x[i][x[1] > 0] for x in found]) for i in (0, 1))
    found.clear()
    first = np.diff(word, prepend=-1) > 0  # words are in the order of their sentences
    text = np.concatenate(sentence_texts)[word[first]]
    word = np.cumsum(first) - 1
    model = np.zeros(known.sum() + 1, MODEL)
    model["feature"][1:] = distinct[known]
    weights, mean, spread = np.zeros((3, len(model)))
    weights[0] = PRIOR
    decay = DECAY / np.sqrt(max(1, len(labels)))
    for step in range(1, STEPS + 1 if len(text) else 1):
        logit = weights[0] + np.bincount(word, weights=weights[feature], minlength=len(text))
        clean = _noisy_or(logit, text, len(labels))
        toxic = -np.expm1(np.minimum(clean, -1e-9))
        pull = np.where(labels > 0, np.exp(clean) / toxic, -1.0)
        slope = pull[text] * _chance(logit) / len(labels)
        gradient = np.bincount(feature, weights=slope[word], minlength=len(model)) - decay * np.sign(weights)
        gradient[0] = slope.sum()
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
        move[0] *= 0.1
        weights += move
    model["weight"] = weights
    return model


def training_sample(examples: DataFrame, text_col: str, label_col: str, rows: int) -> DataFrame:
    """About ``rows`` of the different pairs of ``text`` and ``label``, drawn by a hash of the text.

    Copies count once, so a text that is repeated very often cannot fill the sample.
    """
    labelled = examples.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, rows / max(1, labelled.count()))
    place = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = labelled.where(place < share).distinct().count()  # with copies, fewer than wanted
    return labelled.where(place < min(1.0, rows * share / max(1, drawn))).distinct()


def train(examples: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on about ``rows`` different ones of the labelled ``examples``.

    Rows with a NULL label are left out. Without examples every score is low.
    """
    sample = training_sample(examples, text_col, label_col, rows)

    def one_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("label", pa.int32())])).combine_chunks()
        texts = pa.concat_arrays(table["text"].chunks) if table.num_rows else pa.array([], pa.string())
        found = fit(texts, table["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["weights"])

    fitted = sample.repartition(1).mapInArrow(one_fit, "weights binary").first()
    return np.frombuffer(fitted[0], MODEL) if fitted else np.array([(0, PRIOR)], MODEL)  # no rows, no task


def _document_scores(texts: pa.Array, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of a batch of texts, and the text and log-odds of each sentence."""
    text, sentence, features = sentences(texts, np.ascontiguousarray(model["feature"]))
    w = model["weight"].astype(float)
    bias, w[0] = w[0], 0.0
    logit = bias + np.bincount(sentence, weights=w[features].sum(axis=1), minlength=len(text))
    logit = np.where(logit < FAINT, FAINT + STEEPER * (logit - FAINT), logit)
    logit[np.bincount(sentence, weights=features.any(axis=1), minlength=len(text)) == 0] = -np.inf
    return np.clip(-np.expm1(_noisy_or(logit, text, len(texts))), 0, 1), text, logit


def keep_below(docs: DataFrame, weights: np.ndarray, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, all columns kept.

    Rows are filtered where they lie, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        column = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(_document_scores(s.column("text"), shared.value)[0] for s in text_slices(column, "text", SLICE))]))

    return docs.where(scores(F.col(text_col)) < limit)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1), ``sentence`` (number of the worst sentence, from 0;
    NULL without words) and ``sentence_score`` for every row of ``docs``.

    NULL and empty texts score 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "text", SLICE)):
            total, text, logit = _document_scores(batch.column("text"), shared.value)
            n = batch.num_rows
            order = np.lexsort((np.arange(len(text)), -logit, text))
            there, first = np.unique(text[order], return_index=True)
            worst, value = np.full(n, -1), np.zeros(n)
            worst[there] = order[first] - np.searchsorted(text, there)
            value[there] = _chance(logit[order[first]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total), pa.array(worst, mask=worst < 0), pa.array(value)],
                ["id", "score", "sentence", "sentence_score"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scored, f"id {kind}, score double, sentence bigint, sentence_score double")
