"""Benchmark decontamination by a positional inverted index of the corpus.

The index is written in segments, each of a few megabytes of text: every word
of the segment with the places where it stands. A phrase of a benchmark item is
looked up from its rarest word on: the places of the others, shifted by their
distance in the phrase, must meet it. With ``slop``, the shifted places may
differ by so many, so words may be swapped or have others between them.

Items are searched for in blocks of bounded size, each sent to all tasks, so
texts are read once and never shuffled. Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.chunk_ids import ragged
from claimlens.llm.text_arrays import Texts, Words, slices, texts_of
from claimlens.llm.work import written

WINDOW = 10
SEGMENT_BYTES = 4 << 20
#: Text of the benchmark items that are searched for at once.
BLOCK_BYTES = 4 << 20
#: Places looked at in one go.
ANCHORS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_MEMBERS = np.zeros(256, bool)
_MEMBERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_NEVER = np.iinfo(np.int64).max


def words_of(texts: Texts) -> Words:
    """Runs of letters, digits and bytes beyond ASCII; A to Z count as lower case."""
    return Words(Texts(_LOWER[texts.data], texts.offsets), _MEMBERS)


def _packed(values: np.ndarray) -> bytes:
    """Gaps between values, the bytes of equal weight together, which compresses well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(raw: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(raw.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each segment: its documents, and its words with their places."""
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part, texts in slices(batch, "text", SEGMENT_BYTES):
            words = words_of(texts)
            hashes = words.hashes()
            places = np.argsort(hashes, kind="stable").astype(np.uint32)
            terms, begins = np.unique(hashes[places], return_index=True)
            row = {
                "segment": pa.array([segment]),
                "documents": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.StructArray.from_arrays([part.column("id"), pa.array(words.counts)], ["id", "n_words"])),
                "terms": pa.array([_packed(terms)], pa.binary()),
                "begins": pa.array([_packed(begins.astype(np.uint32))], pa.binary()),
                "places": pa.array([_packed(places)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(row)
            segment += 1


def positional_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes the index of all texts, null ones as empty; a row for each segment."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(_indexed, f"segment long, documents array<struct<id: {kind}, n_words: long>>, terms binary, begins binary, places binary"), "index")


class Phrases:
    """The distinct windows of a block of items, and the items that hold each."""

    def __init__(self, items: pa.Table, window: int):
        words = words_of(texts_of(items.column("text").combine_chunks()))
        self.vocabulary, index = np.unique(words.hashes(), return_inverse=True)
        sizes = np.minimum(words.counts, window)
        each = np.where(words.counts > 0, words.counts - sizes + 1, 0)
        starts = ragged(words.bounds[:-1], each)
        place = starts[:, None] + np.arange(window)
        inside = np.arange(window) < np.repeat(sizes, each)[:, None]
        # -1: the phrase has no such word.
        rows = np.where(inside, np.append(index, 0)[np.minimum(place, len(index))], -1).astype(np.int32)
        whole = np.ascontiguousarray(rows).view(np.dtype((np.void, 4 * window))).ravel()
        _, first, which = np.unique(whole, return_index=True, return_inverse=True)
        self.windows = rows[first]
        order = np.argsort(which, kind="stable")
        self.bounds = np.searchsorted(which[order], np.arange(len(first) + 1))
        self.items = np.repeat(np.arange(items.num_rows), each)[order]
        self.ids = items.column("item").combine_chunks()

    def holders(self, windows: np.ndarray) -> pa.Array:
        """Ids of the items that hold any of these windows, each once."""
        rows = np.unique(self.items[ragged(self.bounds[windows], self.bounds[windows + 1] - self.bounds[windows])])
        return self.ids.take(pa.array(rows)).drop_null().unique()


class Segment:
    """A segment of the index: ``terms`` ascending, and ``keys``, each a term's number and a place, ascending too."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.bounds = np.append(0, np.cumsum(row["documents"].values.field("n_words").to_numpy()))
        self.terms = _unpacked(row["terms"], np.uint64)
        places = _unpacked(row["places"], np.uint32).astype(np.int64)
        self.begins = np.append(_unpacked(row["begins"], np.uint32), len(places)).astype(np.int64)
        self.sizes = np.diff(self.begins)
        self.keys = (np.repeat(np.arange(len(self.terms)), self.sizes) << 32) | places

    def matches(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(window, first place, last place) of each match."""
        if not (len(self.terms) and len(phrases.vocabulary)):
            return
        at = np.minimum(np.searchsorted(self.terms, phrases.vocabulary), len(self.terms) - 1)
        known = np.append(self.terms[at] == phrases.vocabulary, True)
        live = np.flatnonzero(known[phrases.windows].all(axis=1))
        if not len(live):
            return
        frequency = np.append(self.sizes[at], _NEVER)[phrases.windows[live]]
        order = np.argsort(frequency, axis=1, kind="stable")
        term = np.take_along_axis(np.append(at, -1)[phrases.windows[live]], order, axis=1)
        share = np.cumsum(frequency.min(axis=1)) // ANCHORS
        for rows in np.split(np.arange(len(live)), np.flatnonzero(np.diff(share)) + 1):
            yield from self._meeting(live[rows], term[rows], order[rows], slop)

    def _meeting(self, window: np.ndarray, term: np.ndarray, order: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts from all places of each window's rarest word, and keeps those where one word after the other stands as it should."""
        rare = term[:, 0]
        row = np.repeat(np.arange(len(window)), self.sizes[rare])
        anchor = self.keys[ragged(self.begins[rare], self.sizes[rare])] & 0xFFFFFFFF
        document = np.searchsorted(self.bounds, anchor, "right") - 1
        # Where the phrase would begin at the earliest, for each way to spend the slop on its rarest word.
        row, document = np.repeat(row, slop + 1), np.repeat(document, slop + 1)
        begin = (anchor[:, None] - np.arange(slop + 1)).ravel() - order[row, 0]
        first, last = np.full(len(row), _NEVER), np.full(len(row), -1)
        for k in range(term.shape[1]):
            wanted = term[row, k]
            absent = wanted < 0
            low = np.maximum(begin + order[row, k], self.bounds[document])
            high = np.minimum(begin + order[row, k] + slop, self.bounds[document + 1] - 1)
            key = self.keys[np.minimum(np.searchsorted(self.keys, (wanted << 32) | low), len(self.keys) - 1)]
            place = key & 0xFFFFFFFF
            stay = absent | ((key >> 32 == wanted) & (low <= place) & (place <= high))
            first, last = np.where(absent, first, np.minimum(first, place)), np.where(absent, last, np.maximum(last, place))
            row, document, begin, first, last = (x[stay] for x in (row, document, begin, first, last))
        if len(row):
            yield window[row], first, last


def _runs(marked: np.ndarray) -> np.ndarray:
    """Begin and end of each run of marked places."""
    return np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))).reshape(-1, 2)


def _searched(held, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = held.value
        for batch in batches:
            for k in range(batch.num_rows):
                segment = Segment({name: batch.column(name)[k] for name in ("documents", "terms", "begins", "places")})
                edge = np.zeros(int(segment.bounds[-1]) + 1, np.int64)
                pairs = [np.zeros(0, np.int64)]
                for window, first, last in segment.matches(phrases, slop):
                    np.add.at(edge, first, 1)
                    np.add.at(edge, last + 1, -1)
                    document = np.searchsorted(segment.bounds, first, "right") - 1
                    pairs.append(np.unique((document << 32) | window))
                marked = np.cumsum(edge)[:-1] > 0
                pairs = np.unique(np.concatenate(pairs))
                documents, begins = np.unique(pairs >> 32, return_index=True)
                found = [
                    {"segment": batch.column("segment")[k].as_py(), "place": int(d), "spans": _runs(marked[segment.bounds[d] : segment.bounds[d + 1]]).ravel().tolist(), "items": phrases.holders(w & 0xFFFFFFFF).to_pylist()}
                    for d, w in zip(documents, np.split(pairs, begins[1:]))
                ]
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(phrases.ids.type))]))

    return search


def _united(table: pa.Table) -> pa.Table:
    """What the blocks of items found in one document, as one row."""
    spans = np.concatenate([np.asarray(s.values).reshape(-1, 2) for s in table.column("spans")])
    edge = np.zeros(int(spans.max()) + 1, np.int64)
    np.add.at(edge, spans[:, 0], 1)
    np.add.at(edge, spans[:, 1], -1)
    items = pa.chunked_array([c.flatten() for c in table.column("items").chunks]).unique()
    kinds = {name: table.schema.field(name).type for name in ("spans", "items")}
    row = {"spans": pa.array([_runs(np.cumsum(edge) > 0).ravel().tolist()], kinds["spans"]), "items": pa.array([items.to_pylist()], kinds["items"])}
    return pa.table({"segment": table.column("segment")[:1], "place": table.column("place")[:1], **row})


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``spans`` and ``items``.

    A phrase is ``window`` consecutive words of an item, or all of an item that
    has fewer. ``spans`` are the word ranges (begin, end, begin, end, ...) that
    phrases cover, ``items`` the ids of the items that the phrases come from.

    Null texts have no words. Rows and ids may repeat, each row is judged by
    itself; items with the same id count as one, those without an id mark words
    but aren't listed. Other columns are ignored, whatever their names; an empty
    corpus gives no rows, and an empty benchmark rows without spans.
    """
    spark = docs.sparkSession
    index = positional_index(docs, id_column, text_column)
    text = F.coalesce(F.col(item_text_column).cast("string"), F.lit(""))
    items = benchmark.select(F.col(item_column).alias("item"), text.alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    kind = items.schema["item"].dataType.simpleString()
    shape = f"segment long, place int, spans array<int>, items array<{kind}>"
    found = spark.createDataFrame([], shape)
    for block in range(blocks):
        phrases = Phrases(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow(), window)
        held = spark.sparkContext.broadcast(phrases)  # windows of about BLOCK_BYTES of text
        found = found.unionByName(written(index.mapInArrow(_searched(held, slop), shape), "matches"))
        held.unpersist()
    united = found.groupBy("segment", "place").applyInArrow(_united, shape)
    rows = index.select("segment", F.posexplode("documents").alias("place", "document"))
    none = lambda name: F.coalesce(name, F.array().cast(united.schema[name].dataType)).alias(name)
    return rows.join(united, ["segment", "place"], "left").select(F.col("document.id").alias(id_column), "document.n_words", none("spans"), none("items"))
