"""Token ids of whole batches of texts by a public tokenizer file.

Both kinds of vocabulary used here never join symbols across a space, so a text's
ids are those of its space-separated pieces in order. Each distinct piece is
encoded once by the ``tokenizers`` library and then looked up; the worker process
keeps a bounded table of pieces between batches and tasks. Texts where a space
stands between other white space, or that may hold a special token, are encoded
whole.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECES_KEPT = 1_000_000
_WHITE = "[\\s\\x0B\\x1C-\\x1F\\x{85}\\p{Z}]"
_WHOLE = f"{_WHITE} (?:{_WHITE}|$)|^ |<\\|"


class PieceEncoder:
    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, texts: list[str]) -> pa.Array:
        lists = []
        for i in range(0, len(texts), 20_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i : i + 20_000], add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1])
            lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
        return pa.concat_arrays(lists) if lists else self.ids.slice(0, 0)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """``(starts, take, lists)``: text i's ids are those of ``lists[take[j]]`` for j from
        ``starts[i]`` to ``starts[i + 1]``; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(whole), "", texts)
        lists = pc.split_pattern(cut, " ")
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        flat = lists.values.slice(lists.offsets[0].as_py(), int(offsets[-1]))
        first = offsets[:-1]  # a text has at least one piece, and its first follows no space
        pieces = flat.dictionary_encode()
        place = pc.index_in(pieces.dictionary, value_set=self.known)
        if place.null_count and len(self.known) + place.null_count > PIECES_KEPT:
            self.known, self.ids = self.known.slice(0, 0), self.ids.slice(0, 0)
            place = pa.nulls(len(place), pa.int32())
        missing = pc.is_null(place).to_numpy(zero_copy_only=False)
        place = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        if missing.any():
            new = pieces.dictionary.filter(pa.array(missing))
            place[missing] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = pa.concat_arrays([self.ids, self._encode([f" {w}" for w in new.to_pylist()])])
        take = place[pieces.indices.to_numpy()]
        heads = flat.take(pa.array(first)).to_pylist()
        heads = [t if w else h for w, h, t in zip(whole, heads, texts.to_pylist())] if whole.any() else heads
        take[first] = len(self.ids) + np.arange(len(first))
        return offsets.astype(np.int64), take, pa.concat_arrays([self.ids, self._encode(heads)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(starts, ids)``: text i has ``ids[starts[i]:starts[i + 1]]``; NULL counts as empty."""
        offsets, take, lists = self.look_up(texts)
        found = lists.take(pa.array(take))
        ends = found.offsets.to_numpy() - found.offsets[0].as_py()
        return ends[offsets].astype(np.int64), found.flatten().to_numpy()


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for one tokenizer file."""
    return PieceEncoder(path)
