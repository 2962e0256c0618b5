"""Quality rules: how far a text's make-up lies from that of its language.

Two histograms describe a text: its characters by class, and its words by the
most common words of the language. Each is compared with the language's reference, by
the Jensen-Shannon distance (0 to 1); as a text may quote another language, the
closest mixture with one other counts. The reference is the mean histogram of the
language's distinct texts that pass the base rules, so copies don't shift it.
Languages without a word list are judged by characters alone, and never mixed into
others. Texts without a language, or in one with few texts, are only compared with
all texts, and all letters count as one class then, so no alphabet is at a disadvantage.
Texts too short for a histogram to mean much are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text_arrays import Texts, Words, covered, mixed, slices, spans_hash, sums
from claimlens.llm.work import written

#: The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it was for on are as with his they at be this from have or by one had not but what all were when we there can an your which their said if",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son aux d'un cette elle mais nous leur on tout être ont",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son",
}
#: Character classes by their ASCII members; the last two are other ASCII and all other letters.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r", ".,;:'\"!?()-", "#*$%&|<>")
SYMBOLS = "#*$%&|<>"
#: Classes that differ from script to script: small, capital and other letters, and the space.
_SCRIPT = (0, 1, 3, len(CLASSES) + 1)

MIN_WORDS = 20
#: Distinct texts that a language's reference takes.
MIN_TEXTS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A histogram of fewer characters or words than this is not compared.
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 50
MAX_CHAR_DISTANCE = 0.3
#: A short text strays from its language by chance: its bound grows by WORD_SLACK over the root of its length.
MAX_WORD_DISTANCE = 0.165
WORD_SLACK = 1.5
#: Shares of another language that a text is compared at.
MIXTURES = (0.2, 0.4, 0.6, 0.8, 1.0)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(members: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members.encode())] = True
    return out


def _char_class() -> np.ndarray:
    out = np.full(256, len(CLASSES), np.int64)
    for k, members in enumerate(CLASSES):
        out[_table(members)] = k
    out[0xC0:] = len(CLASSES) + 1
    out[0x80:0xC0] = len(CLASSES) + 2  # inside a character: counted apart, then dropped
    return out


_CLASS, _SYMBOL, _WIDTH = _char_class(), _table(SYMBOLS), len(CLASSES) + 3


def _bins() -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all common words, sorted, with the bin of each; a word and its capitalised form share one."""
    words = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    forms = [(form, k) for k, w in enumerate(words) for form in {w, w.capitalize()}]
    hashes = np.concatenate([Words(_single(form)).hashes() for form, _ in forms])
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in forms])[order], len(words)


def _single(word: str) -> Texts:
    body = np.frombuffer(word.encode(), np.uint8)
    return Texts(body, np.array([0, len(body)]))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ranked = np.sort(keys)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    if not len(texts.data):
        return np.zeros(len(texts), np.int64)
    starts = np.union1d(texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1)
    starts = starts[starts < len(texts.data)]
    sizes = np.diff(np.append(starts, len(texts.data)))
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    worded = np.diff(np.searchsorted(words.begins, np.append(starts, len(texts.data)))) > 0
    keys = mixed(spans_hash(texts.data, starts, sizes, 7, void=10) ^ mixed(text.astype(np.uint64) + np.uint64(1)))[worded]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text[worded][again], minlength=len(texts))


def measure(texts: Texts, bins: tuple[np.ndarray, np.ndarray, int]) -> dict[str, np.ndarray]:
    """Per text: the counts of :data:`COUNTS`, and the two histograms as rows of a matrix."""
    words, n = Words(texts), len(texts)
    hashes = words.hashes()
    starts, windows = words.windows(REPEAT_WINDOW, hashes)
    text = np.repeat(np.arange(n), words.counts)
    twice = _repeated(windows ^ mixed(text[starts].astype(np.uint64) + np.uint64(1)))
    chars = np.bincount(np.repeat(np.arange(n) * _WIDTH, np.diff(texts.offsets)) + _CLASS[texts.data], minlength=n * _WIDTH)
    known, which, size = bins
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    bin_of = np.where(known[at] == hashes, which[at], size)
    return {
        "n_words": words.counts,
        "word_chars": sums(words.inside & ((texts.data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": sums(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": _repeated_lines(texts, words),
        "n_repeat_words": sums(covered(starts[twice], REPEAT_WINDOW, len(hashes)), words.bounds),
        "chars": chars.reshape(n, _WIDTH)[:, :-1],
        "words": np.bincount(text * (size + 1) + bin_of, minlength=n * (size + 1)).reshape(n, size + 1),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bins = _bins()
    for batch in batches:
        for part, texts in slices(batch, "text"):
            found = measure(texts, bins)
            columns = [c for k, c in enumerate(part.columns) if part.schema.names[k] != "text"]
            names = [c for c in part.schema.names if c != "text"]
            columns += [pa.array(found[c].astype(np.int64)) for c in COUNTS]
            columns += [pa.array(_base_failed(found)), _rows(found["chars"]), _rows(found["words"])]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *COUNTS, "base_failed", "chars", "words"])


def _base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def _shares(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def _rows(matrix: np.ndarray) -> pa.Array:
    """Each histogram as an array of shares."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], _shares(matrix).ravel())


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of ``p`` from the same row of ``q``: 0 when equal, 1 when they share nothing."""
    half = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / half), 0) + np.where(q > 0, q * np.log2(q / half), 0)
    return np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))


def closest(shares: np.ndarray, language: np.ndarray, usual: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each text from its language's reference, or from its closest mixture with one of ``others``."""
    own = usual[language]
    mixtures = [own] + [own * (1 - part) + other * part for other in others for part in MIXTURES]
    return np.min([jensen_shannon(shares, m) for m in mixtures], axis=0)


def _any_script(shares: np.ndarray) -> np.ndarray:
    """Histograms of characters with all letters and the space in one class."""
    return np.hstack([shares[:, _SCRIPT].sum(axis=1, keepdims=True), np.delete(shares, _SCRIPT, axis=1)])


class References:
    """What texts usually look like, from the mean histograms of each language and the number of texts behind them."""

    def __init__(self, means: list[tuple[str | None, int, list[float], list[float]]]):
        known = [m for m in means if m[0] is not None and m[1] >= MIN_TEXTS]
        self.place = {language: k for k, (language, *_) in enumerate(known)}
        self.chars, self.words = (np.array([m[k] for m in known]) for k in (2, 3))
        self.listed = [k for language, k in self.place.items() if language in COMMON_WORDS]
        self.all = _any_script(np.average([m[2] for m in means], axis=0, weights=[m[1] for m in means])[None]) if means else None

    def distances(self, language: list[str | None], n_words: np.ndarray, word_chars: np.ndarray, chars: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By characters and by words; NaN where a text isn't judged."""
        by_char, by_word = np.full(len(n_words), np.nan), np.full(len(n_words), np.nan)
        place = np.array([self.place.get(x, -1) for x in language], np.int64)
        own, listed = place >= 0, np.isin(place, self.listed)
        if own.any():
            by_char[own] = closest(chars[own], place[own], self.chars, self.chars[self.listed])
        if listed.any():
            by_word[listed] = closest(words[listed], place[listed], self.words, self.words[self.listed])
        if self.all is not None and not own.all():
            by_char[~own] = jensen_shannon(_any_script(chars[~own]), self.all)
        by_char[word_chars < MIN_CHARS_TO_COMPARE] = np.nan
        by_word[n_words < MIN_WORDS_TO_COMPARE] = np.nan
        return by_char, by_word


def _near(chars: np.ndarray, words: np.ndarray, n_words: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
    return ~((chars > bounds[0]) | (words > bounds[1] + WORD_SLACK / np.sqrt(np.maximum(n_words, 1))))


def _judged(references: References, bounds: tuple[float, float]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n_words, word_chars = (batch.column(c).to_numpy() for c in ("n_words", "word_chars"))
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            shares = (batch.column(c).flatten().to_numpy().reshape(len(failed), -1) for c in ("chars", "words"))
            chars, words = references.distances(batch.column("language").to_pylist(), n_words, word_chars, *shares)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(batch.column(c) for c in COUNTS), pa.array(chars, from_pandas=True), pa.array(words, from_pandas=True), pa.array(failed), pa.array(~failed & _near(chars, words, n_words, bounds))],
                names=["id", *COUNTS, "char_distance", "word_distance", "base_failed", "kept"],
            )

    return judge


def _measurements(docs: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("language"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_measured, f"id {rows.schema['id'].dataType.simpleString()}, language string, text_hash long, {counts}, base_failed boolean, chars array<double>, words array<double>")


def _references(measured: DataFrame) -> References:
    """Brings a row for each language to the driver."""
    sizes = {"chars": _WIDTH - 1, "words": _bins()[2] + 1}
    means = [F.array(*(F.avg(F.col(c)[k]) for k in range(n))).alias(c) for c, n in sizes.items()]
    distinct = measured.where("not base_failed").select("language", "text_hash", *sizes).dropDuplicates(["language", "text_hash"])
    return References([tuple(r) for r in distinct.groupBy("language").agg(F.count(F.lit(1)).alias("texts"), *means).collect()])


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", max_char_distance: float = MAX_CHAR_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """One row per input row: its counts, both distances and the verdict.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in 8-word
    runs that the text holds twice. ``kept``: not base_failed, and each
    distance either within its bound or not judged.

    Null text counts as empty and fails; repeated rows and ids each get their own
    row; other columns are ignored, whatever their names; an empty table gives no rows.
    """
    measured = written(_measurements(docs, id_column, text_column, language_column), "quality")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    kind = measured.schema["id"].dataType.simpleString()
    judged = measured.mapInArrow(_judged(_references(measured), (max_char_distance, max_word_distance)), f"id {kind}, {counts}, char_distance double, word_distance double, base_failed boolean, kept boolean")
    return judged.withColumnRenamed("id", id_column)


def good_documents(docs: DataFrame, text_column: str = "text", language_column: str = "lang", max_char_distance: float = MAX_CHAR_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """The rows that :func:`quality_rules` keeps, with all their columns, whatever their names.

    Texts are read twice, for the references and to be judged, and never shuffled or joined.
    """
    references = _references(_measurements(docs.select(F.lit(0).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")), "id", "text", "language"))
    names = [f"c{k}" for k in range(len(docs.columns))]
    text, language = (names[docs.columns.index(c)] for c in (text_column, language_column))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _bins()
        for batch in batches:
            for part, texts in slices(batch, text):
                found = measure(texts, bins)
                distances = references.distances(part.column(language).to_pylist(), found["n_words"], found["word_chars"], _shares(found["chars"]), _shares(found["words"]))
                yield part.filter(pa.array(~_base_failed(found) & _near(*distances, found["n_words"], (max_char_distance, max_word_distance))))

    rows = docs.toDF(*names)
    return rows.mapInArrow(keep, rows.schema).toDF(*docs.columns)
