"""Each stage of the corpus pipeline against plain Python; all documents are made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimlens.llm.quality import COMMON_WORDS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Among them names that the operators use for their own columns.
COLUMNS = "text string, doc_id long, lang string, source string, n_chars long, row_key string, n_words int, n_removed int, kept_text string, row string, key string, document string, others string, place string"


def document(text: str | None, doc_id: int | None, source: str = "s") -> tuple:
    return (text, doc_id, "en", source, None if text is None else len(text), "a", 1, 2, "b", "c", "d", "e", "f", "g")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    common, rare = COMMON_WORDS["en"].split(), [f"{a}{b}{c}en" for a in "bdfgkm" for b in "aeiou" for c in "lnrst"]
    prose = lambda n: "".join(rng.choice(common if rng.random() < 0.5 else rare) + rng.choice([" ", " ", " ", "\n    "]) for _ in range(n))
    texts = ["    " + prose(300) for _ in range(40)]
    passage = prose(60)
    near = texts[3].split(" ")
    near[70] = "changed"
    out = [document(t, k) for k, t in enumerate(texts)]
    out += [document(prose(150) + passage + prose(150), k) for k in (50, 51, 52)]
    out += [document(texts[1], 60), document(texts[1], 60, "other"), document(texts[1], 60), document(texts[2], None), document(texts[2], None, "other")]
    out += [document(" ".join(near), 61), document(" ".join(near), None, "third")]
    out += [document("$$$ 123 " * 100, 70), document("", 71), document(None, 72), document("too short", 73)]
    return out


@pytest.fixture(scope="module")
def stages(spark, rows):
    """What each stage returns, the documents first."""
    tables = [spark.createDataFrame(rows, COLUMNS).repartition(3)]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(corpus_pipeline.written(stage(spark, tables[-1], ""), "test"))
    return tables


def given(table) -> Counter:
    return Counter(map(tuple, table.collect()))


def test_columns_stay(stages):
    assert all(t.columns == stages[0].columns and t.dtypes == stages[0].dtypes for t in stages[1:-1])


def test_quality_drops_junk_alone(stages):
    assert given(stages[1]) == Counter({r: n for r, n in given(stages[0]).items() if r[1] not in (70, 71, 72, 73)})


def test_one_of_equal_texts_stays(stages):
    before, after = given(stages[1]), given(stages[2])
    assert Counter(r[0] for r in after.elements()) == Counter({r[0]: 1 for r in before})
    assert not after - before
    largest = {}
    for r in before:
        largest[r[0]] = max(largest.get(r[0], -1), -1 if r[1] is None else r[1])
    assert all((-1 if r[1] is None else r[1]) == largest[r[0]] for r in after)


def test_one_of_near_texts_stays(stages):
    before, after = given(stages[2]), given(stages[3])
    shingles = lambda r: {tuple(w[k : k + 5]) for w in [WORD.findall(r[0])] for k in range(len(w) - 4)}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    rows = sorted(before, key=lambda r: (r[1] is None, r[1] or 0))
    want, kept = [], []
    for r in rows:  # near texts here link directly to the first of their class
        if not any(alike(shingles(r), s) for s in kept):
            want.append(r)
            kept.append(shingles(r))
    assert after == Counter(want) and len(want) < len(rows)


def test_repeated_passages_go_and_layout_stays(stages):
    seen, want = set(), {}
    for r in sorted(stages[3].collect(), key=lambda r: r["doc_id"]):
        words = list(WORD.finditer(r["text"]))
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(m.group() for m in words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        text, at = "", 0
        for k, m in enumerate(words):
            after = words[k + 1].start() if k + 1 < len(words) else len(r["text"])
            text += r["text"][at : m.start()] if k == 0 else ""
            text += "" if gone[k] else r["text"][m.start() : after]
        want[r["doc_id"]] = text
    got = {r["doc_id"]: r for r in stages[4].collect()}
    assert {k: r["text"] for k, r in got.items()} == want
    assert all(r["n_chars"] == len(r["text"]) and r["row"] == "c" for r in got.values())
    assert sum(t.startswith("    ") for t in want.values()) > 30 and any(len(want[k]) < len(want[50]) - 100 for k in (51, 52))


def test_packing_holds_every_token(stages):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {r["doc_id"]: len(tokenizer.encode(r["text"], add_special_tokens=False).ids) + 1 for r in stages[4].collect()}
    got = Counter()
    for r in stages[5].collect():
        got[r["doc_id"]] += r["length"]
    assert got == want


def test_empty_table_passes_through(spark, stages):
    docs = stages[0].where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""), "test")
        assert docs.count() == 0
