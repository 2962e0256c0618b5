"""Byte-level BPE from a table of ranks, in two tiers.

A piece of text (one match of the split pattern) that is a token as a whole is
found by a minimal perfect hash of the vocabulary. Any other is merged from
its bytes: they form a linked list, and a heap gives the pair of lowest rank,
leftmost first, until no pair is a token.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.chunk_ids import ChunkIds, ragged
from claimlens.llm.text_arrays import slices

_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15
#: Pairs of tokens whose merged id a worker remembers.
REMEMBERED_PAIRS = 1_000_000


class PerfectHash:
    """Gives each of ``n`` keys its own slot below ``n``: keys share buckets, and a bucket's shift parts them."""

    def __init__(self, keys: list[bytes]):
        n = self.n = len(keys)
        self.buckets = max(1, n // 3)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        bucket = hashes % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket.astype(np.int64), minlength=self.buckets)
        begins = np.cumsum(sizes) - sizes
        free = np.ones(n, bool)
        shifts = np.zeros(self.buckets, np.int64)
        for b in np.argsort(-sizes, kind="stable"):
            own = hashes[order[begins[b] : begins[b] + sizes[b]]]
            if sizes[b] < 2:
                break
            first = 0
            while True:
                tries = np.arange(first, first + 64, dtype=np.uint64)
                slots = np.sort(_slots(own[None, :], tries[:, None], n), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(np.argmax(fits))
                    shifts[b] = first + k
                    free[slots[k]] = False
                    break
                first += 64
        # A bucket of one key names its slot outright.
        alone = np.flatnonzero(sizes == 1)
        shifts[alone] = -1 - np.flatnonzero(free)[: len(alone)]
        self.shifts = shifts.tolist()
        self.keys: list[bytes] = [b""] * n
        self.ids = [0] * n
        for k, key in enumerate(keys):
            slot = self.slot(key)
            self.keys[slot], self.ids[slot] = key, k

    def slot(self, key: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % self.buckets]
        return -1 - shift if shift < 0 else (((h + shift * _FACTOR & _MASK) * _FACTOR & _MASK) >> 32) % self.n

    def find(self, key: bytes) -> int:
        """The place of ``key`` in the list it was built from, or -1."""
        slot = self.slot(key)
        return self.ids[slot] if self.keys[slot] == key else -1


def _slots(hashes: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    factor = np.uint64(_FACTOR)
    return (((hashes + shifts * factor) * factor >> np.uint64(32)) % np.uint64(n)).astype(np.int64)


class ByteBpe:
    """``tokens`` in the order of their ranks, which are their ids."""

    def __init__(self, tokens: list[bytes], pattern: str):
        self.tokens, self.pattern = tokens, pattern
        self.whole = PerfectHash(tokens)
        self.single = [self.whole.find(bytes([b])) for b in range(256)]
        self.pairs: dict[int, int] = {}

    def merged(self, left: int, right: int) -> int:
        """The token that two tokens join to, or -1."""
        key = left << 32 | right
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            found = self.pairs[key] = self.whole.find(self.tokens[left] + self.tokens[right])
        return found

    def piece(self, text: bytes) -> list[int]:
        if (known := self.whole.find(text)) >= 0:
            return [known]
        n = len(text)
        token = [self.single[b] for b in text]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, k, token[k], token[k + 1]) for k in range(n - 1) if (rank := self.merged(token[k], token[k + 1])) >= 0]
        heapq.heapify(heap)
        while heap:
            rank, k, left, right = heapq.heappop(heap)
            follower = after[k]
            if token[k] != left or follower >= n or token[follower] != right:
                continue  # one of the two has been merged since
            token[k], token[follower] = rank, -1
            follower = after[k] = after[follower]
            if follower < n:
                before[follower] = k
                if (joined := self.merged(rank, token[follower])) >= 0:
                    heapq.heappush(heap, (joined, k, rank, token[follower]))
            if (leader := before[k]) >= 0 and (joined := self.merged(token[leader], rank)) >= 0:
                heapq.heappush(heap, (joined, leader, token[leader], rank))
        return [t for t in token if t >= 0]

    def encode(self, texts: list[str]) -> list[list[int]]:
        split, piece = regex.compile(self.pattern).findall, self.piece
        return [[i for m in split(text) for i in piece(m.encode())] for text in texts]

    def decoder(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes on end, where each begins, and its size."""
        sizes = np.array([len(t) for t in self.tokens])
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank in each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


_WORKER: dict[int, ChunkIds] = {}


def encoded_documents(docs: DataFrame, tokens: list[bytes], pattern: str, id_column: str = "doc_id", text_column: str = "text", digests: bool = False) -> DataFrame:
    """One row per input row: id, n_tokens, and ``ids`` (little-endian, 32 bits each) with ``decoded``, the bytes they stand for.

    With ``digests``, the SHA-256 of both takes their place. ``tokens`` must
    hold all single bytes. Null text counts as empty and gives no ids; rows and
    ids may repeat; other columns are ignored, whatever their names; an empty
    table gives no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokens, pattern))  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        if id(bpe) not in _WORKER:
            _WORKER.clear()
            _WORKER[id(bpe)] = ChunkIds(bpe.encode)
        encoder, (letters, begins, sizes) = _WORKER[id(bpe)], bpe.decoder()
        form = (lambda x: hashlib.sha256(x).hexdigest()) if digests else bytes
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                ids, counts = encoder(texts)
                ends = np.cumsum(counts)
                body = letters[ragged(begins[ids], sizes[ids])]
                byte_ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, ends)]
                raw, told = memoryview(ids.astype("<u4")).cast("B") if len(ids) else memoryview(b""), memoryview(np.ascontiguousarray(body))
                spans = list(zip((ends - counts).tolist(), ends.tolist()))
                columns = [[form(raw[4 * a : 4 * b]) for a, b in spans], [form(told[a:b]) for a, b in zip(byte_ends[:-1].tolist(), byte_ends[1:].tolist())]]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(counts), *(pa.array(c, pa.string() if digests else pa.binary()) for c in columns)], names=["id", "n_tokens", *names])

    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, n_tokens long, {', '.join(f'{n} {"string" if digests else "binary"}' for n in names)}").withColumnRenamed("id", id_column)
