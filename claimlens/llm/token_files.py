"""Token files: ids of a corpus under one canonical, length-limited Huffman code.

A token file set is two Parquet tables. ``codebook`` gives the code length of
each id, from counts over the whole corpus; canonical codes follow from it.
``blocks`` holds the documents in ascending order, a few thousand at a time:
their ids and token counts, the code bits, and the bit offset of every 128th
token. A block is decoded by itself, from all its offsets at once, by looking
up the next ``max_bits`` bits in a table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.chunk_ids import TEXT_BYTES, file_tokenizer, with_end
from claimlens.llm.text_arrays import slices
from claimlens.llm.work import written

#: Longest code; raised where there are too many distinct ids for it.
MAX_BITS = 16
CHECKPOINT = 128
_BLOCK = "part long, block long, doc_ids array<long>, counts array<long>"


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Lengths of an optimal prefix code for positive counts in ascending order, none above ``most`` (package-merge)."""
    n = len(counts)
    if n == 1:
        return np.ones(1, np.int64)
    if n > 1 << most:
        raise ValueError(f"{n} symbols don't fit codes of {most} bits")
    weights, is_leaf = counts.astype(np.float64), [np.ones(n, bool)]
    level = weights
    for _ in range(most - 1):
        even = len(level) // 2 * 2
        both = np.concatenate([weights, level[0:even:2] + level[1:even:2]])
        order = np.argsort(both, kind="stable")
        level = both[order]
        is_leaf.append(order < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        leaves = int(leaf[:take].sum())
        lengths[:leaves] += 1
        take = 2 * (take - leaves)
    return lengths


class Codebook:
    """Canonical codes of ids: shorter codes first, equal lengths by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(self.lengths[-1]) if len(ids) else 1
        # Each code fills a run of the table of all ``bits``-bit words.
        self.spans = np.left_shift(1, self.bits - self.lengths)
        self.codes = (np.cumsum(self.spans) - self.spans) >> (self.bits - self.lengths)

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        code, length = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64), np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        code[self.ids], length[self.ids] = self.codes, self.lengths
        return code, length

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        pad = (1 << self.bits) - int(self.spans.sum())
        fill = lambda x, dtype: np.concatenate([np.repeat(x, self.spans), np.zeros(pad, np.int64)]).astype(dtype)
        return fill(self.ids, np.uint32), fill(self.lengths, np.int64)


def encoded(ids: np.ndarray, code: np.ndarray, length: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The code bits of ids, and the bit offset of every 128th."""
    size = length[ids]
    ends = np.cumsum(size)
    at = ends - size
    word = at >> 5
    bits = code[ids] << (64 - (at & 31) - size).astype(np.uint64)
    n = int(ends[-1] >> 5) + 2 if len(ids) else 1
    # A code lies in one or two words of 32 bits; sums of disjoint bits are exact in doubles.
    words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), n) + np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return words.astype(">u4").tobytes(), at[::CHECKPOINT]


def decoded(payload: bytes, offsets: np.ndarray, n: int, symbol: np.ndarray, length: np.ndarray, bits: int) -> np.ndarray:
    """The ``n`` ids of a block; every checkpoint is followed at the same time."""
    raw = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    out = np.zeros((CHECKPOINT, len(offsets)), np.uint32)
    at = offsets.astype(np.int64)
    for k in range(CHECKPOINT):
        if k == (n - 1) % CHECKPOINT + 1:
            at = at[:-1]  # the last run is over
        if not len(at):
            break
        word = (window[at >> 3] >> (32 - bits - (at & 7)).astype(np.uint32)) & np.uint32((1 << bits) - 1)
        out[k, : len(at)] = symbol[word]
        at = at + length[word]
    return out.T.ravel()[:n]


#: Number of the row in which a task tells how often it saw each id: ``doc_ids`` has the ids, ``counts`` how often.
_SEEN = -1


def _tokenised(path: str, end: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, seen = TaskContext.get().partitionId(), 0, np.zeros(1, np.int64)
        for batch in batches:
            for rows, texts in slices(batch, "text", TEXT_BYTES):
                ids, counts = with_end(*file_tokenizer(path)(texts), end)
                yield _row(part, block, rows.column("id"), pa.array(counts), ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes())
                block += 1
                found = np.bincount(ids)
                if len(found) > len(seen):
                    seen, found = found, seen
                seen[: len(found)] += found
        yield _row(part, _SEEN, pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0]), b"")

    return tokenise


def _row(part: int, block: int, doc_ids: pa.Array, counts: pa.Array, ids: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([block]), _one(doc_ids), _one(counts), pa.array([ids])], names=["part", "block", "doc_ids", "counts", "ids"])


def _one(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _coded(code: np.ndarray, length: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                raw, n = row.column("ids")[0].as_buffer(), int(row.column("counts").flatten().to_numpy().sum())
                payload, offsets = encoded(np.frombuffer(raw, f"<u{len(raw) // n}"), code, length)
                columns = [*(row.column(c) for c in ("part", "block", "doc_ids", "counts")), pa.array([payload]), _one(pa.array(offsets.astype(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "doc_ids", "counts", "bits", "checkpoints"])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes the ids of all documents, each closed by ``end``, in ascending order of their ids.

    Null text counts as empty and gives the closing id alone; null ids come
    first; rows with the same id follow each other in the order of their texts.
    Other columns are ignored, whatever their names. An empty table gives an
    empty file set.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ids = written(ordered.mapInArrow(_tokenised(tokenizer, end), f"{_BLOCK}, ids binary"), "ids")
    # One row per id of the vocabulary at most.
    seen = ids.where(F.col("block") == _SEEN).select(F.explode(F.arrays_zip("doc_ids", "counts")).alias("seen"))
    counts = seen.groupBy(F.col("seen.doc_ids").alias("id")).agg(F.sum("seen.counts").alias("n")).orderBy("n", "id").toPandas()
    bits = max(max_bits, int(len(counts)).bit_length())
    lengths = code_lengths(counts["n"].to_numpy(), bits) if len(counts) else np.zeros(0, np.int64)
    code, length = Codebook(counts["id"].to_numpy(), lengths).encoder()
    spark.createDataFrame(pa.table({"id": pa.array(counts["id"], pa.int64()), "length": pa.array(lengths, pa.int64())})).coalesce(1).write.parquet(f"{path}/codebook")
    ids.where(F.col("block") != _SEEN).mapInArrow(_coded(code, length), f"{_BLOCK}, bits binary, checkpoints array<long>").write.option("compression", "none").parquet(f"{path}/blocks")


def _documents(book: Codebook):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, length = book.decoder()
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                counts = row.column("counts").flatten().to_numpy()
                ids = decoded(row.column("bits")[0].as_py(), row.column("checkpoints").flatten().to_numpy(), int(counts.sum()), symbol, length, book.bits)
                before = np.cumsum(counts) - counts
                raw = memoryview(ids.astype("<u4")).cast("B")
                texts = [bytes(raw[4 * a : 4 * (a + n)]) for a, n in zip(before.tolist(), counts.tolist())]
                same = lambda c: pa.array(np.full(len(counts), row.column(c)[0].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("block"), row.column("doc_ids").flatten(), pa.array(before), pa.array(counts), pa.array([zlib.crc32(x) for x in texts], pa.int64()), pa.array(texts, pa.binary())],
                    names=["part", "block", "doc_id", "before", "n_tokens", "ids_crc32", "ids"],
                )

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids (little-endian, 32 bits each)."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks")
    held = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = held.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part_start = parts.select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = held.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("block_start")).join(part_start, "part")
    schema = "part long, block long, doc_id long, before long, n_tokens long, ids_crc32 long, ids binary"
    documents = blocks.mapInArrow(_documents(Codebook(book["id"].to_numpy(), book["length"].to_numpy())), schema)
    return documents.join(starts, ["part", "block"]).select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
