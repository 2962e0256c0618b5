"""Phrases of benchmark items found in a corpus, against a search word by word; all texts are made up here."""

from __future__ import annotations

import random
import re

import pytest

from claimlens.llm import decontamination
from claimlens.llm.decontamination import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, segment string, place string, items string"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "É", "é", "don't", "x9", "naïve", *(f"w{k}" for k in range(40))]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(k, text(rng.choice([12, 25]))) for k in range(12)] + [(12, "the of"), (13, "w1"), (14, ""), (15, None), (16, "?!"), (None, text(15)), (3, text(14))]
    items += [(17, items[0][1]), (17, items[0][1])]
    shared = lambda k, a, b: " ".join(words(items[k][1])[a:b])
    docs = [text(rng.choice([5, 60])) for _ in range(20)]
    docs += [f"{text(8)} {shared(k, 1, 11)} {text(3)}" for k in (0, 1, 2, 17, 18)] + [f"{text(8)} {shared(k, 0, 9)} {text(3)}" for k in (0, 4)]
    # A phrase must not run from one text into the next, and may repeat within one.
    docs += [shared(5, 0, 6), shared(5, 6, 12), shared(6, 0, 12).upper() * 3, f"{shared(7, 0, 12)} {shared(7, 0, 12)}", "", None, "...", "the " * 3000]
    docs.append(docs[20])
    return items, docs, spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame([(k, t, "a", "b", "c") for k, t in enumerate(docs)], COLUMNS).repartition(3)


def found_by_hand(items: list[tuple], docs: list[str | None], window: int) -> list[tuple]:
    phrases = {}
    for k, t in items:
        w = words(t)
        for at in range(max(1, len(w) - window + 1)) if w else ():
            phrases.setdefault(tuple(w[at : at + window]), set()).add(k)
    out = []
    for k, t in enumerate(docs):
        w, hit, held = words(t), set(), set()
        for phrase, holders in phrases.items():
            for at in range(len(w) - len(phrase) + 1):
                if tuple(w[at : at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    held |= holders
        out.append((k, len(w), sorted(hit), sorted(held - {None})))
    return out


def told(frame) -> list[tuple]:
    inside = lambda spans: [p for a, b in zip(spans[::2], spans[1::2]) for p in range(a, b)]
    return sorted((r.doc_id, r.n_words, inside(r.spans), sorted(r["items"])) for r in frame.collect())


@pytest.mark.parametrize("block,anchors,segment", [(4 << 20, 1 << 20, 4 << 20), (150, 7, 300)])
def test_exact_phrases(tables, monkeypatch, block, anchors, segment):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    monkeypatch.setattr(decontamination, "ANCHORS", anchors)
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", segment)
    items, docs, item_table, doc_table = tables
    want = found_by_hand(items, docs, 10)
    assert told(contaminated_documents(doc_table, item_table)) == want
    assert sum(bool(hit) for _, _, hit, _ in want) > 8


def test_words_near_their_place(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    texts = ["alpha beta gamma delta", "alpha beta x gamma delta", "x alpha x beta x gamma x delta", "beta alpha gamma delta", "alpha beta gamma", "delta gamma beta alpha"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    near = lambda slop: {r.doc_id: list(r.spans) for r in contaminated_documents(docs, items, window=4, slop=slop).collect() if r.spans}
    assert near(0) == {0: [0, 4]}
    assert near(1) == {0: [0, 4], 1: [0, 5]}
    assert near(2).keys() == {0, 1, 3}
    assert near(3) == {0: [0, 4], 1: [0, 5], 2: [1, 8], 3: [0, 4]}
    assert near(6).keys() == {0, 1, 2, 3, 5}


def test_nothing_to_search(tables):
    items, docs, item_table, doc_table = tables
    assert contaminated_documents(doc_table.where("false"), item_table).count() == 0
    assert told(contaminated_documents(doc_table, item_table.where("false"))) == [(k, len(words(t)), [], []) for k, t in enumerate(docs)]
