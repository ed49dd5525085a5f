"""Words of whole batches of texts as integer codes.

Texts reach Python as Arrow arrays. Splitting and dictionary encoding run in
Arrow's own code, so per-word Python work is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of anything but space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Texts are worked on in slices of about this many bytes, so a task's memory does
# not depend on how many long texts meet in one Arrow batch.
SLICE_BYTES = 8_000_000


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose texts add up to about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.diff(slot, prepend=-1)) if len(slot) else []
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(starts, codes, distinct)``: text i has the words
    ``distinct[codes[starts[i]:starts[i + 1]]]``; NULL has none."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), "[\\x09-\\x0D]", " ")
    lists = pc.split_pattern(spaced, " ")
    offsets = lists.offsets.to_numpy()
    pieces = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    codes = pieces.indices.to_numpy()
    real = pc.greater(pc.binary_length(pieces.dictionary), 0).to_numpy(zero_copy_only=False)
    keep = real[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(keep)])
    return before[offsets - offsets[0]], codes[keep], pieces.dictionary


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number (splitmix64's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, equal on every machine."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` successive words of one text, given its word
    hashes; a shorter text is one shingle, an empty one has none."""
    n = len(hashes)
    if n == 0:
        return hashes
    w = min(width, n)
    out = np.full(n - w + 1, w, np.uint64)
    for k in range(w):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n - w + 1 + k]
    return mix(out)
