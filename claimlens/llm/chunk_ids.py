"""Token ids of whole texts, with each distinct piece of text encoded once.

Tokenizers that split text at spaces before they merge treat ``" word"`` alike
wherever it stands. Texts are therefore cut before such spaces, and between an
ASCII letter and the punctuation after it; the distinct pieces are encoded, and
the ids put together again. The result equals encoding each text whole, for
split patterns in which a space only opens a match (as those of byte-level BPE
vocabularies) or is dropped.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from claimlens.llm.text_arrays import Texts, sums

#: Pieces whose ids a worker remembers; beyond it, it starts anew.
REMEMBERED = 1_000_000
#: Text encoded at once; a worker holds about forty times as much meanwhile.
TEXT_BYTES = 4 << 20


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for a, b in ranges:
        out[a : b + 1] = True
    return out


_LETTER = _table((0x41, 0x5A), (0x61, 0x7A))
_MARK = _table((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: Bytes that cannot open a white-space character.
_SOLID = _table((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


def piece_starts(texts: Texts) -> np.ndarray:
    data = texts.data
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
    cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    first = texts.offsets[:-1]
    cut[first[first < len(data)]] = True
    return np.flatnonzero(cut)


class ChunkIds:
    """Encodes texts with ``encode``, which gives the ids of each of a list of strings."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        #: Where the ids of each known piece begin; the last is where they end.
        self.begins = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        found = self.encode(pieces)
        ends = self.used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.begins = np.concatenate([self.begins, ends])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : ends[-1]] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(ends[-1]) - self.used)
        self.used = int(ends[-1])

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and how many each text has."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = piece_starts(texts)
        ends = np.append(starts, len(texts.data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(texts.data))).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self._forget()
        if new := [x for x in distinct if x not in self.known]:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        place = place[pieces.indices.to_numpy()]
        begins = self.begins[place]
        sizes = self.begins[place + 1] - begins
        out = self.ids[ragged(begins, sizes)]
        return out, sums(sizes, np.searchsorted(starts, texts.offsets))


def ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places ``begin, begin + 1, ...`` of each run, one run after another."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def with_end(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with the id ``end`` after each text."""
    return np.insert(ids, np.cumsum(counts), end), counts + 1


@functools.lru_cache(maxsize=2)
def file_tokenizer(path: str) -> ChunkIds:
    """For a file of the tokenizers library; strings of special tokens in texts are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return ChunkIds(lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])
