"""Words and word windows of whole text columns as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return; as these are ASCII, words can be found in UTF-8 directly.
Every function takes a :class:`Texts`, a slice of an Arrow string column, so a
task needs memory for one slice and not for its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


class Texts:
    """``data``: UTF-8 of all texts, one after another; ``offsets``: where each begins, and the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> memoryview:
        return memoryview(self.data)[self.offsets[i] : self.offsets[i + 1]]


def texts_of(column: pa.Array) -> Texts:
    """An Arrow string column without copying its bytes; null becomes empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(body[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts a batch so that each part holds at most ``most`` bytes of text, or one row."""
    texts = texts_of(batch.column(column))
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(texts.offsets, texts.offsets[row] + most, "right")) - 1)
        at = texts.offsets[row : end + 1]
        yield batch.slice(row, end - row), Texts(texts.data[at[0] : at[-1]], at - at[0])
        row = end


class Words:
    """Where the words of a slice begin and end, and the range of words of each text; ``members`` says which bytes words are made of."""

    def __init__(self, texts: Texts, members: np.ndarray = _IS_WORD):
        inside = members[texts.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        first = texts.offsets[:-1]
        first = first[first < len(inside)]
        begins[first] = inside[first]
        first = first[first > 0]
        ends[first - 1] = inside[first - 1]
        self.texts, self.inside = texts, inside
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.begins, texts.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.begins):
            return np.zeros(0, np.uint64)
        body = self.texts.data[self.inside]
        sizes = self.ends - self.begins
        at = np.cumsum(sizes) - sizes
        return mixed(spans_hash(body, at, sizes, seed))

    def windows(self, n: int, words: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``n`` words within one text: its first word, and a 64-bit hash."""
        last = np.repeat(self.bounds[1:], self.counts) - n
        starts = np.flatnonzero(np.arange(len(words)) <= last)
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        return starts, mixed(rolled(words, n, _odd(seed + 100))[starts])


def spans_hash(body: np.ndarray, at: np.ndarray, sizes: np.ndarray, seed: int, void: int | None = None) -> np.ndarray:
    """Polynomial hash of adjoining, non-empty spans that cover ``body``; a closing byte ``void`` doesn't count."""
    rng = np.random.default_rng(seed)
    letters = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if void is not None:
        letters[void] = 0
    powers = np.cumprod(np.full(int(sizes.max()), _odd(seed), np.uint64))
    place = np.arange(len(body)) - np.repeat(at, sizes)
    return np.add.reduceat(letters[body] * powers[place], at)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each bound and the next."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def covered(starts: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``n`` from one of ``starts``."""
    edge = np.bincount(starts, minlength=length + n + 1) - np.bincount(starts + n, minlength=length + n + 1)
    return np.cumsum(edge)[:length] > 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _odd(seed: int) -> np.uint64:
    return np.uint64(int(np.random.default_rng(seed + 1000).integers(1 << 60, 1 << 62)) * 4 + 3)


def rolled(x: np.ndarray, n: int, factor: np.uint64) -> np.ndarray:
    """Hash of the ``n`` values from each place on, by joining runs of doubling length; the last n - 1 are void."""
    with np.errstate(over="ignore"):
        out, done, run, size = None, 0, x, 1
        step = factor
        while n:
            if n & 1:
                out = run.copy() if out is None else _joined(run, out, size, _power(factor, done))
                done += size
            n >>= 1
            if n:
                run, step, size = _joined(run, run, size, step), step * step, size * 2
        return out


def _joined(left: np.ndarray, right: np.ndarray, shift: int, factor: np.uint64) -> np.ndarray:
    out = left * factor
    if shift < len(out):
        out[: len(out) - shift] += right[shift:]
    return out


def _power(x: np.uint64, n: int) -> np.uint64:
    return np.uint64(pow(int(x), n, 1 << 64))
