"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes.

Each n-gram that a text holds counts once, scaled by the log ratio of its share
of toxic texts to its share of others; logistic regression then weighs the
scaled n-grams. Both are learnt from a bounded number of labelled texts, as many
toxic ones as others where there are enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text_arrays import Texts, mixed, rolled, slices
from claimlens.llm.work import written

SIZES = (3, 4, 5)
BUCKETS = 1 << 19
#: An n-gram is used if so many labelled texts hold it and its ratio is at least this far from even.
MIN_TEXTS = 5
MIN_RATIO = 1.0
#: Labelled texts that a model is fitted on, half of them toxic if there are so many.
FITTED_TEXTS = 30_000
SMOOTHING = 1.0
PENALTY = 1e-3
STEPS = 300

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _lower(text: str) -> str:
    """Lower case, letter by letter: one for one, and whatever the letters around it."""
    return text.replace("İ", "i").replace("Σ", "σ").replace("ς", "σ").lower()


def grams(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram that a text holds, each once; ``wanted`` says which buckets matter."""
    chars = np.frombuffer(_lower(texts.data.tobytes().decode("utf-8", "replace")).encode("utf-32-le"), np.uint32).astype(np.uint64)
    opens = (texts.data & 0xC0) != 0x80
    ends = np.append(0, np.cumsum(opens))[texts.offsets]
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(ends))
    left = ends[1:][text] - np.arange(len(chars))
    found = []
    for n in SIZES:
        bucket = (mixed(rolled(chars, n, _FACTOR) + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int64)
        use = left >= n
        if wanted is not None:
            use &= wanted[bucket]
        found.append(text[use] * BUCKETS + bucket[use])
    keys = np.unique(np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts_seen = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        for part, texts in slices(batch, "text"):
            label = part.column("label").to_numpy().astype(np.int64)
            text, bucket = grams(texts)
            for k in (0, 1):
                counts[k] += np.bincount(bucket[label[text] == k], minlength=BUCKETS)
                texts_seen[k] += int((label == k).sum())
    held = np.flatnonzero(counts.sum(axis=0))
    columns = [np.append(held, -1), *(np.append(counts[k][held], texts_seen[k]) for k in (0, 1))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "clean", "toxic"])


def _featured(wanted: np.ndarray):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                text, bucket = grams(texts, wanted)
                offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(offsets, bucket.astype(np.int32))], names=["label", "grams"])

    return features


class Model:
    """``weights`` by bucket, ratios included; ``wanted``: buckets that have one."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.wanted, self.bias = weights, weights != 0, bias

    def score(self, texts: Texts) -> np.ndarray:
        text, bucket = grams(texts, self.wanted)
        total = self.bias + np.bincount(text, self.weights[bucket], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fitted(text: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, features: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by Adam; returns a weight for each feature and the bias."""
    weights = np.zeros(features + 1)  # the last is the bias
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))  # both labels weigh the same
    for step in range(1, STEPS + 1):
        margin = weights[-1] + np.bincount(text, value * weights[feature], len(label))
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label) * share
        slope = np.append(np.bincount(feature, value * error[text], features) + PENALTY * weights[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", most: int = FITTED_TEXTS) -> DataFrame:
    """Writes the texts of at most ``most`` labelled rows, half of each label, picked by a hash of their ids.

    Picked ids are few enough to send to all tasks, so the texts of a corpus stay where they are.
    """
    ids = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropDuplicates()
    first = lambda label: ids.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most // 2)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return written(rows.join(F.broadcast(first(0).unionByName(first(1))), "id").select("text", F.col("label").alias(label_column)), "labelled")


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learns from texts labelled 1 (toxic) or 0; rows with other labels are left out, null text counts as empty.

    ``labelled`` must be of bounded size, as :func:`labelled_texts` returns it.
    Repeated rows count once. Without both labels the model scores every text by
    the share of toxic ones.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), F.col(label_column).cast("int").alias("label")).distinct()
    # At most a row per bucket comes to the driver.
    counts = rows.mapInArrow(_counted, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas().set_index("bucket")
    clean, toxic = (int(x) for x in counts.loc[-1]) if -1 in counts.index else (0, 0)
    bias = float(np.log((toxic + SMOOTHING) / (clean + SMOOTHING)))
    held = counts[(counts.index >= 0) & (counts.clean + counts.toxic >= MIN_TEXTS)]
    ratio = np.log((held.toxic + SMOOTHING) / (toxic + 2 * SMOOTHING)) - np.log((held.clean + SMOOTHING) / (clean + 2 * SMOOTHING))
    ratio = ratio[ratio.abs() >= MIN_RATIO]
    weights = np.zeros(BUCKETS)
    if not (clean and toxic and len(ratio)):
        return Model(weights, bias)
    scale = np.zeros(BUCKETS)
    scale[ratio.index] = ratio
    sample = rows.mapInArrow(_featured(scale != 0), "label int, grams array<int>").toArrow()
    lists = sample.column("grams").combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    bucket = lists.flatten().to_numpy()
    used, feature = np.unique(bucket, return_inverse=True)
    learnt, bias = fitted(text, feature, scale[bucket], sample.column("label").to_numpy(), len(used))
    weights[used] = learnt * scale[used]
    return Model(weights, bias)


def toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    Null text counts as empty, and an empty text gets the score of one without
    n-grams. Rows and ids may repeat; other columns are ignored, whatever their
    names; an empty table gives no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)  # a number for each bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                scores = held.value.score(texts)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["id", "score", "predicted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double, predicted int").withColumnRenamed("id", id_column)
