"""Packs documents into training sequences by multiway differencing.

Documents are tokenised and cut into pieces: full sequences first, then what is
left in halves of halves, as small pieces even out what large ones leave. Pieces are packed a tray at
a time, by Karmarkar-Karp: partial partitions are merged so that the fullest
window of one meets the emptiest of the other, which leaves near-equal windows.
Where the fullest would exceed a sequence, the tray gets one window more.
"""

from __future__ import annotations

import functools
import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.chunk_ids import TEXT_BYTES, file_tokenizer, ragged, with_end
from claimlens.llm.text_arrays import slices

SEQUENCE = 2048
#: Windows filled together, and tokens left free in each on average so that differencing succeeds.
TRAY_WINDOWS = 32
SLACK = 12
#: Rests of documents are halved down to about this many tokens.
SMALLEST = 32


def differenced(sizes: list[int], windows: int) -> list[list[int]]:
    """Deals items into windows of near-equal sum; returns the items' places by window."""
    # A partial partition: its spread, and per window (sum, items as nested pairs), fullest first.
    order = iter(range(2 * len(sizes) + 1))
    empty = [(0, None)] * (windows - 1)
    heap = [(-size, next(order), [(size, k), *empty]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x[0] + y[0], (x[1], y[1]) if x[1] is not None and y[1] is not None else y[1] if x[1] is None else x[1]) for x, y in zip(a, reversed(b))]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(order), merged))
    return [_flat(items) for _, items in heap[0][2]] if heap else []


def _flat(items) -> list[int]:
    out, rest = [], [items]
    while rest:
        x = rest.pop()
        if isinstance(x, tuple):
            rest += x
        elif x is not None:
            out.append(x)
    return sorted(out)


def packed(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as differencing allows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = differenced(sizes, windows)
        if all(sum(sizes[k] for k in w) <= capacity for w in dealt):
            return [w for w in dealt if w]
        windows += 1


@functools.lru_cache(maxsize=4)
def _halvings(sequence: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each rest below ``sequence``: its pieces, each half of what is left; where they begin in the list, and how many."""
    sizes: list[int] = []
    counts = []
    for rest in range(sequence):
        before = len(sizes)
        while rest > 2 * SMALLEST:
            sizes.append(rest - rest // 2)
            rest //= 2
        sizes += [rest] * (rest > 0)
        counts.append(len(sizes) - before)
    n = np.array(counts)
    return np.array(sizes, np.int64), np.cumsum(n) - n, n


def cuts(counts: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts each document: which document a piece is of, where it starts there, and its length."""
    sizes, begins, pieces = _halvings(sequence)
    full, rest = counts // sequence, counts % sequence
    n = full + pieces[rest]
    document = np.repeat(np.arange(len(counts)), n)
    k = ragged(np.zeros(len(counts), np.int64), n) - full[document]
    length = np.where(k < 0, sequence, sizes[np.minimum(begins[rest[document]] + np.maximum(k, 0), len(sizes) - 1)])
    before = np.cumsum(length) - length
    return document, before - (np.cumsum(counts) - counts)[document], length


def _pieces(path: str, end: int, sequence: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", TEXT_BYTES):
                ids, counts = with_end(*file_tokenizer(path)(texts), end)
                ids = ids.astype("<u4")
                document, start, length = cuts(counts, sequence)
                begin = (np.cumsum(counts) - counts)[document] + start
                raw = memoryview(ids).cast("B")
                spans = [raw[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
                columns = [part.column("id").take(pa.array(document)), pa.array(start), pa.array(length), pa.array([zlib.crc32(x) for x in spans], pa.int64()), pa.array(counts[document])]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns.append(pa.array([bytes(x) for x in spans], pa.binary()))
                    names.append("ids")
                for k in range(0, len(document), 20_000):
                    yield pa.RecordBatch.from_arrays([c.slice(k, 20_000) for c in columns], names=names)

    return cut


def _trays(sequence: int):
    def place(batch: pa.RecordBatch, rows: list[int], windows: list[list[int]], first: int) -> pa.RecordBatch:
        length = batch.column("length").to_numpy()
        order = [rows[k] for w in windows for k in w]
        number = np.repeat(np.arange(len(windows)) + first, [len(w) for w in windows])
        sizes = length[order]
        before = np.cumsum(sizes) - sizes
        opens = np.searchsorted(number, number)
        out = batch.take(pa.array(order, pa.int64()))
        return pa.RecordBatch.from_arrays([*out.columns, pa.array(number), pa.array(before - before[opens])], names=[*batch.schema.names, "sequence_id", "offset"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        room = TRAY_WINDOWS * (sequence - SLACK)
        held: pa.RecordBatch | None = None
        for batch in batches:
            held = batch if held is None or not held.num_rows else pa.concat_batches([held, batch])
            length = held.column("length").to_numpy()
            full = np.flatnonzero(length == sequence).tolist()
            if full:
                yield place(held, full, [[k] for k in range(len(full))], number)
                number += len(full)
            held = held.take(pa.array(np.flatnonzero(length != sequence)))
            total = np.cumsum(held.column("length").to_numpy())
            row = 0
            while len(total) and total[-1] - (total[row - 1] if row else 0) > room:
                stop = int(np.searchsorted(total, (total[row - 1] if row else 0) + room, "right"))
                sizes = held.column("length").slice(row, stop - row).to_pylist()
                windows = packed(sizes, sequence)
                yield place(held, list(range(row, stop)), windows, number)
                number, row = number + len(windows), stop
            held = held.slice(row)
        if held is not None and held.num_rows:
            windows = packed(held.column("length").to_pylist(), sequence)
            yield place(held, list(range(held.num_rows)), windows, number)

    return fill


def packed_sequences(docs: DataFrame, tokenizer: str, end: int, sequence: int = SEQUENCE, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset, and its ids if asked for.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read; ``end`` closes each document. ``ids`` holds little-endian unsigned
    32-bit integers. Each id lies in one piece; the pieces of a sequence adjoin.

    Null and empty texts are a piece of the closing id alone. Repeated rows and
    ids are packed as documents of their own. Other columns are ignored,
    whatever their names; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    pieces = rows.mapInArrow(_pieces(tokenizer, end, sequence, with_ids), schema)
    # The order within a partition is fixed, so a task that runs again packs alike.
    dealt = pieces.repartition(F.xxhash64("id", "start", "ids_crc32")).sortWithinPartitions(F.xxhash64("start", "id"), "id", "start", "ids_crc32")
    return dealt.mapInArrow(_trays(sequence), schema + ", sequence_id long, offset long").withColumnRenamed("id", id_column)
