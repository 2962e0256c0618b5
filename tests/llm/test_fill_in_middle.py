"""Fill-in-the-middle examples against plain Python; all texts are made up here."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from claimlens.llm.fill_in_middle import fill_in_middle, restored_text

TEXTS = [
    "one line", "a\nb\nc\n", "a\n\n\nb", "\n", "\n\n", "é\n😀 two\r\nthree", "", None, "holds <S> already\nand more", "$1 \\E \\Q $\n{2}\n(x)+",
    "x" * 200_000 + "\n" + "y", "".join(f"line {k}\n" for k in range(50_000)), "<\nP>\n<\nS>\n",
]


def expected(key: str, text: str | None, percent: int, suffix_first: int) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent,suffix_first", [(100, 50), (60, 0), (100, 100)])
def test_equals_plain_python(spark, percent, suffix_first):
    rows = [(k, t, "x", "y", "z") for k, t in enumerate(TEXTS * 6)] + [(None, "no\nid\n", "x", "y", "z"), (1, "a\nb\nc\n", "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, digest string, n string")
    made = fill_in_middle(docs, percent=percent, suffix_first=suffix_first)
    got = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    want = sorted((str(k), *map(str, expected("" if k is None else str(k), t, percent, suffix_first)), t or "") for k, t, *_ in rows)
    assert sorted((str(r.doc_id), str(r.n), r.form, str(r.prefix_chars), str(r.middle_chars), r.output, r.restored) for r in got) == want
    assert {r.form for r in got} == ({"plain", "psm", "spm"} if suffix_first == 50 else {"plain", "psm" if suffix_first == 0 else "spm"})


def test_other_units_and_marks(spark):
    docs = spark.createDataFrame([(k, "abcdefgh" * k) for k in range(30)], "doc_id long, text string")
    made = fill_in_middle(docs, unit="(?s:.)", marks=("[$1]", "[\\]", "[mid]"))
    got = made.withColumn("restored", restored_text(F.col("output"), F.col("form"), ("[$1]", "[\\]", "[mid]"))).collect()
    assert all(r.restored == "abcdefgh" * r.doc_id and r.n == 8 * r.doc_id for r in got)
    assert fill_in_middle(docs.where("false")).count() == 0
    for marks in (("<P>", "<P>x", "<M>"), ("", "a", "b"), ("aba", "c", "d")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)
