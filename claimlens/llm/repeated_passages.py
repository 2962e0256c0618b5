"""Removes passages that an earlier text already has.

A passage is a window of 20 words. Few windows repeat, so a count-min sketch
sorts out which may: documents are dealt into buckets, each bucket sketches its
windows, and the sketches are merged a range of cells at a time. A count from
it is never too low. Only windows whose smallest count exceeds one are then
grouped exactly, by a 96-bit hash; so none that repeats is lost. Sketch and
messages grow with the corpus and are spread over all tasks; nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.llm.chunk_ids import ragged
from claimlens.llm.text_arrays import Texts, Words, covered, mixed, slices, sums

WINDOW = 20
BUCKET_BYTES = 8 << 20
#: Rows of the sketch; cells a row, at least, for each byte of text; cells merged by one group.
DEPTH = 2
CELLS_PER_BYTE = 1
BLOCK_BITS = 24


class Bucket:
    """The windows of a bucket of documents, which are sorted so that earlier ones come first."""

    def __init__(self, table: pa.Table, window: int):
        self.rows = table.combine_chunks().sort_by([("id", "ascending"), ("tie", "ascending")])
        # Null ids sort last in Arrow, which all buckets and the exact grouping keep to.
        documents, starts, first, second, row = [], [], [], [], 0
        for part, words in self.slices():
            hashes = words.hashes()
            at, one = words.windows(window, hashes, 1)
            text = np.searchsorted(words.bounds, at, "right") - 1
            documents.append(text + row)
            starts.append(at - words.bounds[text])
            first.append(one)
            second.append(words.windows(window, hashes, 2)[1])
            row += part.num_rows
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.document, self.start, self.first, self.second = map(join, (documents, starts, first, second))
        #: The earliest window of each distinct content.
        self.distinct = np.unique(self.first, return_index=True)[1]

    def slices(self) -> Iterator[tuple[pa.RecordBatch, Words]]:
        for batch in self.rows.to_batches():
            for part, texts in slices(batch, "text"):
                yield part, Words(texts)

    def cells(self, row: int, width: int) -> np.ndarray:
        """The cell of each distinct window in a row of the sketch."""
        return (mixed(self.first[self.distinct] + np.uint64(row + 1)) & np.uint64(width - 1)).astype(np.int64)


def _packed(sorted_cells: np.ndarray) -> bytes:
    """Gaps between sorted cells, the bytes of equal weight together, which compresses well."""
    return np.diff(sorted_cells, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64))


def _sketches(window: int, width: int):
    def sketch(key: tuple, table: pa.Table) -> pa.Table:
        bucket, found = Bucket(table, window), []
        for row in range(DEPTH):
            cells = np.sort(bucket.cells(row, width))
            blocks, begins = np.unique(cells >> BLOCK_BITS, return_index=True)
            for block, part in zip(blocks.tolist(), np.split(cells, begins[1:])):
                found.append((key[0].as_py(), row, block, _packed(part - (block << BLOCK_BITS))))
        return _table(found, _CELLS)

    return sketch


_CELLS = pa.schema([("bucket", pa.int64()), ("row", pa.int32()), ("block", pa.int64()), ("cells", pa.binary())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def _merged(table: pa.Table) -> pa.Table:
    """Adds up the sketches of a block of cells and tells each bucket which of its cells count over one."""
    once, twice = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
    for raw in table.column("cells"):
        cells = _unpacked(raw.as_py())
        twice[cells[once[cells]]] = True
        twice[cells[1:][cells[1:] == cells[:-1]]] = True
        once[cells] = True
    masks = [np.packbits(twice[_unpacked(raw.as_py())]).tobytes() for raw in table.column("cells")]
    return table.set_column(table.schema.get_field_index("cells"), "cells", pa.array(masks, pa.binary()))


def _repeated(window: int, width: int):
    def pick(key: tuple, documents: pa.Table, masks: pa.Table) -> pa.Table:
        bucket = Bucket(documents, window)
        may = np.ones(len(bucket.distinct), bool)
        held = {(r["row"], r["block"]): r["cells"] for r in masks.to_pylist()}
        for row in range(DEPTH):
            cells = bucket.cells(row, width)
            order = np.argsort(cells)
            blocks, sizes = np.unique(cells >> BLOCK_BITS, return_counts=True)
            flags = [np.unpackbits(np.frombuffer(held[row, b], np.uint8), count=n) for b, n in zip(blocks.tolist(), sizes.tolist())]
            if flags:
                may[order] &= np.concatenate(flags).astype(bool)
        at = bucket.distinct[may]
        document = bucket.document[at]
        return pa.table({
            "first": bucket.first[at].view(np.int64), "second": bucket.second[at].astype(np.uint32).view(np.int32), "id": bucket.rows.column("id").take(pa.array(document, pa.int64())),
            "bucket": np.full(len(at), key[0].as_py(), np.int64), "document": document.astype(np.int32), "start": bucket.start[at].astype(np.int32),
        })

    return pick


def _kept_words(texts: Texts, words: Words, removed: np.ndarray, spacing: bool) -> pa.Array:
    """The words not removed of each text, joined by single spaces; with ``spacing``, the text without the removed words and the white space after each."""
    if spacing:
        gone = np.flatnonzero(removed)
        text = np.searchsorted(words.bounds, gone, "right") - 1
        follows = np.minimum(np.append(words.begins[1:], len(texts.data))[gone], texts.offsets[text + 1])
        edge = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(edge, words.begins[gone], 1)
        np.add.at(edge, follows, -1)
        stays = np.cumsum(edge)[:-1] == 0
        body, offsets = texts.data[stays], np.append(0, np.cumsum(stays))[texts.offsets]
    else:
        kept = np.flatnonzero(~removed)
        text = np.searchsorted(words.bounds, kept, "right") - 1
        last = np.append(text[1:] != text[:-1], True)[: len(kept)]
        sizes = (words.ends - words.begins)[kept] + ~last
        body = np.append(texts.data, np.uint8(32))[ragged(words.begins[kept], sizes)]
        ends = np.cumsum(sizes)
        body[ends[~last] - 1] = 32
        offsets = np.append(0, ends)[np.searchsorted(kept, words.bounds)]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(body))).cast(pa.string())


def _without(window: int, spacing: bool):
    def remove(documents: pa.Table, repeats: pa.Table) -> pa.Table:
        bucket = Bucket(documents, window)
        again = np.ones(len(bucket.first), bool)
        again[bucket.distinct] = False
        document = np.concatenate([bucket.document[again], repeats.column("document").to_numpy()]).astype(np.int64)
        start = np.concatenate([bucket.start[again], repeats.column("start").to_numpy()]).astype(np.int64)
        order = np.argsort(document, kind="stable")
        document, start = document[order], start[order]
        out, row = [], 0
        for part, words in bucket.slices():
            a, b = np.searchsorted(document, [row, row + part.num_rows])
            removed = covered(words.bounds[document[a:b] - row] + start[a:b], window, len(words.begins))
            columns = [part.column("row"), pa.array(words.counts), pa.array(sums(removed, words.bounds)), _kept_words(words.texts, words, removed, spacing)]
            out.append(pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "n_removed", "kept_text"]))
            row += part.num_rows
        return pa.Table.from_batches(out)

    return remove


def without_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = (), spacing: bool = False) -> DataFrame:
    """One row per input row: the id, n_words, n_removed, ``kept_text``, and the columns in ``carry``.

    A word goes if a window over it has the same words as one that starts
    earlier, in a text of smaller id or before it in the same text. All windows
    are judged on the input. Kept words are joined by single spaces, or keep their
    white space if ``spacing`` is set; a text that repeats nothing then stays as it is.

    Null text counts as empty; texts shorter than a window stay whole. Which of
    several rows with the same id is earlier is fixed by a hash of id and text;
    null ids are later than all others. Other columns are ignored, whatever their names;
    an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 1
    width = 1 << max(BLOCK_BITS, int(size * CELLS_PER_BYTE - 1).bit_length())
    key = F.xxhash64(F.col(id_column), text)
    rows = docs.select(
        F.pmod(key, F.lit(1 + size // BUCKET_BYTES)).alias("bucket"), F.col(id_column).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"),
        F.struct(F.col(id_column).alias("id"), *(F.col(c) for c in carry)).alias("row"),
    )
    buckets = rows.groupBy("bucket")
    cells = "bucket long, row int, block long, cells binary"
    masks = buckets.applyInArrow(_sketches(window, width), cells).groupBy("row", "block").applyInArrow(_merged, cells)
    kind = rows.schema["id"].dataType.simpleString()
    maybe = buckets.cogroup(masks.groupBy("bucket")).applyInArrow(_repeated(window, width), f"first long, second int, id {kind}, bucket long, document int, start int")
    order = Window.partitionBy("first", "second").orderBy(F.col("id").asc_nulls_last(), "bucket", "document", "start")
    repeats = maybe.withColumn("nth", F.row_number().over(order)).where("nth > 1").select("bucket", "document", "start")
    shape = StructType([rows.schema["row"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    out = buckets.cogroup(repeats.groupBy("bucket")).applyInArrow(_without(window, spacing), shape)
    return out.select(F.col("row.id").alias(id_column), "n_words", "n_removed", "kept_text", *(F.col("row")[c].alias(c) for c in carry))
