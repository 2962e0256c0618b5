"""Near-duplicate join: texts whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Texts whose MinHash values agree in a whole band are candidates. Within each
connected group of candidates, pairs are compared 16 MinHash values at a time;
a pair is dropped once the posterior probability that its similarity reaches
the threshold falls below a tolerance. What is left is verified on the shingles
themselves. Equal texts are joined once, and links are counted, not listed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.chunk_ids import ragged
from claimlens.llm.text_arrays import Texts, Words, mixed, slices
from claimlens.llm.work import salted_join, written
from claimlens.operators.graph import components

SHINGLE = 5
THRESHOLD = 0.8
#: A pair at the threshold misses all bands with a probability of (1 - 0.8**4)**32, or 5e-8.
BANDS, BAND_ROWS = 32, 4
STEP = 16
TOLERANCE = 1e-6
#: Groups of more texts, or shingles, than this are compared in blocks, each pair of blocks by itself.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 4_000_000


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each shingle, by text; one of fewer than five words is a shingle as a whole."""
    words = Words(texts)
    hashes = words.hashes()
    found = []
    for n in range(1, SHINGLE + 1):
        starts, values = words.windows(n, hashes)
        text = np.searchsorted(words.bounds, starts, "right") - 1
        if n < SHINGLE:
            short = words.counts[text] == n
            text, values = text[short], values[short]
        found.append((text, values))
    text, values = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return text[order], values[order]


@functools.lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    n = BANDS * BAND_ROWS
    return rng.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, n, np.uint32)


def signatures(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each run of shingles."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * a + b, begins) for a, b in zip(*_functions())], axis=1)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            text, values = shingles(texts)
            if not len(text):
                continue
            worded, begins = np.unique(text, return_index=True)
            signed = signatures(values, begins).reshape(len(begins), BANDS, BAND_ROWS).astype(np.uint64)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signed.shape[:2])
            for k in range(BAND_ROWS):
                band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, k])
            rows = part.select(["node"]).take(pa.array(worded))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(np.arange(len(band) + 1, dtype=np.int32) * BANDS, band.ravel().view(np.int64))], names=["node", "bands"])


@functools.lru_cache(maxsize=None)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among those compared at which a pair stays.

    With a uniform prior, the posterior probability that the similarity
    reaches the threshold after k matches in n is P(Binomial(n + 1, threshold) <= k).
    """
    total = 0.0
    for k in range(compared + 1):
        total += math.comb(compared + 1, k) * threshold**k * (1 - threshold) ** (compared + 1 - k)
        if total >= tolerance:
            return k
    return compared


def surviving(left: np.ndarray, right: np.ndarray, alive: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signature rows that no posterior rules out; ``alive`` says which pairs to look at."""
    matches = np.zeros(alive.shape, np.uint8)
    for k in range(STEP):
        matches += left[:, k, None] == right[None, :, k]
    a, b = np.nonzero(alive & (matches >= least_matches(STEP, threshold, tolerance)))
    count = matches[a, b].astype(np.int64)
    for k in range(STEP, left.shape[1], STEP):
        count += (left[a, k : k + STEP] == right[b, k : k + STEP]).sum(axis=1)
        stay = count >= least_matches(k + STEP, threshold, tolerance)
        a, b, count = a[stay], b[stay], count[stay]
    return a, b


def linked(table: pa.Table, first: int, second: int, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row, how many documents its links in this pair of blocks reach, and the smallest row it is connected to."""
    block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    begins = np.cumsum(sizes) - sizes
    values = np.concatenate(sets)
    signed = signatures(values, begins)
    known, ids = np.unique(values, return_inverse=True)
    mark = np.zeros(len(known), bool)
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    rows, others = np.flatnonzero(block == first), np.flatnonzero(block == second)
    for at in range(0, len(rows), 128):
        own = rows[at : at + 128]
        small, large = np.minimum(sizes[own][:, None], sizes[others]), np.maximum(sizes[own][:, None], sizes[others])
        alive = small >= threshold * large
        if first == second:
            alive &= own[:, None] < others
        a, b = surviving(signed[own], signed[others], alive, threshold, tolerance)
        for k, found in zip(*_runs(a, b)):
            row, near = own[k], others[found]
            mark[ids[begins[row] : begins[row] + sizes[row]]] = True
            shared = np.add.reduceat(mark[ids[ragged(begins[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            mark[ids[begins[row] : begins[row] + sizes[row]]] = False
            near = near[shared >= threshold * (sizes[row] + sizes[near] - shared) - 1e-9]
            if len(near):
                links[row] += copies[near].sum()
                links[near] += copies[row]
                roots = np.unique(root[np.append(near, row)])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
    return links, root


def _runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    rows, begins = np.unique(a, return_index=True)
    return rows, np.split(b, begins[1:]) if len(rows) else []


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            text, values = shingles(texts)
            order = np.lexsort((values, text))
            text, values = text[order], values[order]
            new = np.append(True, (text[1:] != text[:-1]) | (values[1:] != values[:-1]))[: len(text)]
            text, values = text[new], values[new]
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            sets = [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sets, pa.binary()), pa.array(np.diff(ends))], names=[*names, "shingles", "n"])


def _compared(threshold: float, tolerance: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        # Sorted by id, so that the smallest row connected is the smallest id.
        table = table.combine_chunks().sort_by("node")
        _, first, second, blocks = (k.as_py() for k in key)
        links, root = linked(table, first, second, threshold, tolerance)
        node = table.column("node")
        return pa.table({"node": node, "root": node.take(pa.array(root)), "links": links, "blocks": np.full(len(links), blocks, np.int64)})

    return compare


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: the id, ``class_id``, ``n_links``, and the columns in ``carry``.

    ``n_links`` is the number of other rows whose text is similar enough, copies
    included. Rows connected by links form a class, named by its smallest id.

    Texts without words, null ones included, link to nothing. Repeated rows are
    copies of each other. A class whose ids are all null has a null name. Other
    columns are ignored, whatever their names; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))
    copies = rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))

    banded = written(rows.select("node", "text").mapInArrow(_banded, "node long, bands array<long>"), "bands")
    bands = banded.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").drop("high")
    # A copied text brings no new edge, so each task passes on one.
    groups = written(components(bands.join(shared, "band").where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))), "groups")

    texts = rows.groupBy("node").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    members = texts.join(groups, "node").select("node", "root", "copies", "text").mapInArrow(_shingled, "node long, root long, copies long, shingles binary, n long")
    members = written(members, "members")
    size = members.groupBy("root").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = members.join(size, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "blocks", "node", "copies", "block", "shingles")
    found = written(pairs.groupBy("root", "i", "j", "blocks").applyInArrow(_compared(threshold, tolerance), "node long, root long, links long, blocks long"), "links")

    # Groups compared in one block are settled; the parts of others are connected over their blocks.
    settled = found.where("blocks = 1").select("node", "root")
    joined = components(found.where("blocks > 1").select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = settled.unionByName(joined).join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
    told = copies.join(classes, "node", "left").select("node", "copies", "least", F.coalesce("root", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    told = written(told, "classes")
    names = told.groupBy("class").agg(F.min("least").alias("class_id"))
    nodes = told.join(names, "class").select("node", "class_id", (F.col("copies") - 1 + F.col("links")).alias("n_links"))
    row = F.struct(F.col(id_column).alias("id"), *(F.col(c) for c in carry)).alias("row")
    out = salted_join(docs.select(row, F.xxhash64(text).alias("node"), text.rlike("[^\\x20\\x09-\\x0D]").alias("worded")), nodes, "node")
    told = lambda c, alone: F.when(F.col("worded"), F.col(c)).otherwise(alone).alias(c)
    return out.select(F.col("row.id").alias(id_column), told("class_id", F.col("row.id")), told("n_links", F.lit(0)), *(F.col("row")[c].alias(c) for c in carry))
