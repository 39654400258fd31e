"""Token ids of whole texts, for tokenizers that lower-case and drop white space.

Such a tokenizer splits a text at white space and between a letter and a mark
such as a full stop, whatever stands around. So each distinct piece of a batch
is encoded once, frequent pieces once per worker, and the ids are put together
for all texts at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from vocalytics.llm import texts as T

WORD_TOKENIZER = "word_bpe_49k.json"
SLICE_BYTES = 500_000
#: Pieces whose ids a Python worker keeps. Frequent ones come early.
KEPT_PIECES = 700_000
_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_MARK = np.isin(_CODES, [ord(c) for c in ".,!%$#&*|"])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions of marks that follow a letter: A-Z, a-z or U+00C0 to U+00FF,
    whose UTF-8 form is 0xC3 and a second byte, but for the two signs there."""
    at = np.flatnonzero(_MARK[data])
    at = at[at > 1]
    last, first = data[at - 1], data[at - 2]
    return at[_LETTER[last] | ((first == 0xC3) & (last != 0x97) & (last != 0xB7))]


class Encoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._sizes = np.zeros(1, np.int64)
        self._starts = np.zeros(1, np.int64)
        self._ids = np.empty(0, "<u4")

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [c.ids for c in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Plain a-z words go straight to the vocabulary's merges."""
        merge = self._tokenizer.model.tokenize
        coded = [[t.id for t in merge(p.lower().decode())] if p.isascii() and p.isalpha() else None for p in pieces]
        others = [k for k, c in enumerate(coded) if c is None]
        for k, c in zip(others, self._plain([pieces[k].decode() for k in others]), strict=True):
            coded[k] = c
        return coded

    def _pieces(self, words: T.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of ids of each word, where they start, and all ids."""
        own, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, own)
        at[at == len(self._hashes)] = 0
        new = np.flatnonzero(self._hashes[at] != own)
        sizes, starts, ids = self._sizes[at], self._starts[at], self._ids
        if len(new):
            raw, a, b = words.data.tobytes(), words.starts[first[new]].tolist(), words.ends[first[new]].tolist()
            coded = self._new_pieces([raw[i:j] for i, j in zip(a, b, strict=True)])
            sizes[new] = [len(c) for c in coded]
            starts[new] = len(ids) + np.cumsum(sizes[new]) - sizes[new]
            ids = np.concatenate([ids, np.array([i for c in coded for i in c], "<u4")])
            if len(self._hashes) < KEPT_PIECES:
                order = np.searchsorted(self._hashes, own[new])
                self._hashes = np.insert(self._hashes, order, own[new])
                self._sizes = np.insert(self._sizes, order, sizes[new])
                self._starts = np.insert(self._starts, order, starts[new])
                self._ids = ids
        return sizes[place], starts[place], ids

    def _slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict]]:
        """For some rows at a time: what ``_pieces`` returns, the rows' bounds
        in it, and the ids of rows that may hold special tokens."""
        for data, offsets in T.slices(texts, SLICE_BYTES):
            special = {}
            raw = data.tobytes()
            at = raw.find(b"<|")
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                special[row] = self._plain([raw[offsets[row] : offsets[row + 1]].decode()])[0]
                at = raw.find(b"<|", int(offsets[row + 1]))
            words = T.split_words(data, offsets, cuts=_cuts(data))
            yield *self._pieces(words), words.bounds, special

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        for sizes, starts, ids, bounds, special in self._slices(texts):
            sums = np.concatenate([[0], np.cumsum(sizes)])
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                if i in special:
                    yield np.array(special[i], "<u4")
                else:
                    shift = np.repeat(starts[a:b] - sums[a:b], sizes[a:b])
                    yield ids[shift + np.arange(sums[a], sums[b])]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        parts = [np.zeros(0, np.int64)]
        for sizes, _, _, bounds, special in self._slices(texts):
            counts = np.diff(np.concatenate([[0], np.cumsum(sizes)])[bounds])
            for i, ids in special.items():
                counts[i] = len(ids)
            parts.append(counts)
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
