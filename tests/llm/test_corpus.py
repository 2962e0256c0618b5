"""Corpus jobs against plain Python over small rows made up here, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm import byte_bpe, chat, packing, quality, repeated_passages, similarity_join, token_files, toxicity, warc
from claimlens.llm.exact_duplicates import exact_duplicates
from claimlens.llm.queries import SPLIT_PATTERN
from claimlens.llm.text_arrays import texts_of
from claimlens.llm.work import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, id string, row string, label string"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, long, short, empty and null ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(900)] + ["the", "of", "é́", "don't", "a b", "<|endoftext|>", "###", "</turn>"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t", ". "]) for _ in range(n))
    texts = [text(rng.choice([3, 30, 120])) for _ in range(30)]
    passage = text(25)
    texts += [texts[1], texts[1], "", None, " \n", "one two", "one two", text(6000), "x" * 5000]
    texts += [f"{text(10)} {passage} {text(10)}" for _ in range(4)]
    near = text(150).split()
    texts += [" ".join(w if k != j * 20 else "other" for k, w in enumerate(near)) for j in range(5)]
    # Columns whose names the operators use themselves.
    return [(k, t, "en", "x", "y", "z") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_duplicates(docs, none, rows):
    groups = defaultdict(list)
    for k, t, *_ in rows:
        groups[t or ""].append(k)
    want = sorted((k, max(g), len(g), k == max(g)) for g in groups.values() for k in g)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    assert exact_duplicates(none).count() == 0
    again = exact_duplicates(docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long")))
    assert again.where("kept").count() == 2 * len(rows)


def test_similarity_join(docs, none, rows, monkeypatch):
    sets = {}
    for k, t, *_ in rows:
        if w := WORD.findall(t or ""):
            sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    near = {k: {j for j in sets if j != k and len(s & sets[j]) >= 0.8 * len(s | sets[j])} for k, s in sets.items()}
    assert max(map(len, near.values())) >= 4

    def reached(k):
        seen, rest = {k}, [k]
        while rest:
            new = near.get(rest.pop(), set()) - seen
            seen |= new
            rest += new
        return seen

    want = sorted((k, min(reached(k)), len(near.get(k, ()))) for k, *_ in rows)
    assert sorted(map(tuple, similarity_join.similar_documents(docs).collect())) == want
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 2)
    assert sorted(map(tuple, similarity_join.similar_documents(docs).collect())) == want
    assert similarity_join.similar_documents(none).count() == 0


def test_posterior_keeps_pairs_at_the_threshold():
    assert [similarity_join.least_matches(n, 0.8, 1e-6) for n in (16, 128)] == sorted(similarity_join.least_matches(n, 0.8, 1e-6) for n in (16, 128))
    rng = np.random.default_rng(1)
    matches = np.cumsum(rng.random((20_000, 128)) < 0.8, axis=1)
    for n in range(16, 129, 16):
        assert (matches[:, n - 1] < similarity_join.least_matches(n, 0.8, 1e-6)).mean() < 1e-3


@pytest.mark.parametrize("bucket", [1 << 10, 8 << 20])
def test_repeated_passages(docs, none, rows, monkeypatch, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket)
    seen, want = set(), []
    for k, t, *_ in rows:
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want.append((k, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    assert sum(r[2] for r in want) > 100
    assert sorted(map(tuple, repeated_passages.without_repeats(docs).collect())) == want
    spaced = repeated_passages.without_repeats(docs, spacing=True).where("n_removed = 0").collect()
    assert all(r["kept_text"] == (rows[r["doc_id"]][1] or "") for r in spaced)
    assert repeated_passages.without_repeats(none).count() == 0


def test_quality_counts(docs, none, rows):
    got = {r["doc_id"]: r for r in quality.quality_rules(docs).collect()}
    assert len(got) == len(rows)
    for k, t, *_ in rows:
        w, lines = WORD.findall(t or ""), Counter(x for x in (t or "").split("\n") if WORD.search(x))
        places = defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i : i + 8])].append(i)
        twice = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), sum(lines.values()) - len(lines), len(twice))
        assert tuple(got[k][c] for c in quality.COUNTS) == want
        assert got[k]["base_failed"] == (len(w) < 20 or 100 * len(twice) > 30 * len(w))
    assert quality.quality_rules(none).count() == 0


def test_quality_distance_parts_clean_text_from_junk(spark):
    rng = random.Random(5)
    common, rare = quality.COMMON_WORDS["en"].split(), [f"{a}{b}er" for a in "bcdfgklm" for b in "aeiou"]
    clean = lambda: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(300))
    junk = " ".join(rng.choice(rare).upper() + "$$$" for _ in range(300))
    table = spark.createDataFrame([(k, clean(), "en") for k in range(40)] + [(99, junk, "en")], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.quality_rules(table).where("not kept").collect()} == {99}


@pytest.mark.parametrize("repeating", [False, True])
def test_quality_reference_counts_copies_once(spark, repeating):
    # Made-up prose, and one made-up junk text that holds a third of the rows.
    rng = random.Random(5)
    common, rare = quality.COMMON_WORDS["en"].split(), [f"{a}{b}er" for a in "bcdfgklm" for b in "aeiou"]
    clean = lambda: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(300))
    junk = "BUY$$$ NOW$$$ " * 150 if repeating else " ".join(rng.choice(rare).upper() + "$$$" for _ in range(300))
    table = spark.createDataFrame([(k, clean(), "en") for k in range(40)] + [(k, junk, "en") for k in range(100, 120)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.quality_rules(table.repartition(3)).where("kept").collect()} == set(range(40))


def test_quality_words_are_judged_beside_other_scripts(spark):
    # Made-up texts: English prose, English without any common word, and letters of another script.
    rng = random.Random(5)
    common, rare = quality.COMMON_WORDS["en"].split(), [f"{a}{b}er" for a in "bcdfgklm" for b in "aeiou"]
    text = lambda share, words: " ".join(rng.choice(common if rng.random() < share else words) for _ in range(300))
    other = ["".join(rng.choice("абвгдежзиклмн") for _ in range(5)) for _ in range(40)]
    rows = [(k, text(0.5, rare), "en") for k in range(40)] + [(99, text(0, rare), "en")] + [(k, text(0, other), "ru") for k in range(100, 140)]
    got = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == {99}
    assert all((r["word_distance"] is None) == (r["doc_id"] >= 100) and r["char_distance"] is not None for r in got)


def test_quality_keeps_every_language(spark):
    # Made-up prose in letters of its own for each language; most of the table is English, "xx" has few texts, and some rows name no language.
    rng = random.Random(6)
    common, rare = quality.COMMON_WORDS["en"].split(), [f"{a}{b}er" for a in "bcdfgklm" for b in "aeiou"]
    letters = {"ru": "абвгдежзиклмн", "it": "abcdefgilmno", "el": "αβγδεζηθικλ", "xx": "ბგდევზთ", None: "абвгдежзи"}
    prose = lambda word: " ".join(word() for _ in range(200)) + "."
    rows = [(prose(lambda: rng.choice(common if rng.random() < 0.5 else rare)), "en") for _ in range(150)]
    for language, alphabet in letters.items():
        rows += [(prose(lambda: "".join(rng.choice(alphabet) for _ in range(5))), language) for _ in range(5 if language == "xx" else 30)]
    junk = [(" ".join(f"{rng.randrange(10**6)}$$" for _ in range(200)), language) for language in ("en", *letters)]
    table = spark.createDataFrame([(k, *r, "a") for k, r in enumerate(rows + junk)], "doc_id long, text string, lang string, id string")
    want = set(range(len(rows)))
    assert {r["doc_id"] for r in quality.quality_rules(table.repartition(3)).where("kept").collect()} == want
    good = quality.good_documents(table.repartition(3))
    assert good.columns == table.columns and sorted(map(tuple, good.collect())) == sorted(map(tuple, table.where(f"doc_id < {len(rows)}").collect()))


def test_quality_distances(spark):
    # Made-up words; the distances are computed here once more, from character and word counts.
    rng = random.Random(8)
    common, rare = quality.COMMON_WORDS["en"].split(), ["Zorble", "quant9", "é́t", "a-b", "#x"]
    texts = [" ".join(rng.choice(common if rng.random() < 0.4 + k / 100 else rare) for _ in range(300)) for k in range(30)]
    known = sorted({w for line in quality.COMMON_WORDS.values() for w in line.split()})

    def histograms(text):
        kind = lambda c: next((k for k, members in enumerate(quality.CLASSES) if c in members), len(quality.CLASSES) + (ord(c) >= 0x80))
        at = {form: k for k, w in enumerate(known) for form in (w, w.capitalize())}
        chars, words = np.zeros(len(quality.CLASSES) + 2), np.zeros(len(known) + 1)
        for c in text:
            chars[kind(c)] += 1
        for w in text.split(" "):
            words[at.get(w, len(known))] += 1
        return chars / chars.sum(), words / words.sum()

    def distance(p, q):
        entropy = lambda x: -(x[x > 0] * np.log2(x[x > 0])).sum()
        return np.sqrt(max(entropy((p + q) / 2) - entropy(p) / 2 - entropy(q) / 2, 0))

    each = [histograms(t) for t in texts]
    usual = [np.mean([h[k] for h in each], axis=0) for k in (0, 1)]
    table = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in quality.quality_rules(table).collect():
        want = [distance(each[r["doc_id"]][k], usual[k]) for k in (0, 1)]
        assert np.allclose([r["char_distance"], r["word_distance"]], want, atol=1e-6)


@pytest.mark.parametrize("neighbour", ["İstanbul", "αβγ", "plain"])
def test_toxicity_ignores_case_whatever_the_neighbours(neighbour):
    def buckets(*texts):
        text, bucket = toxicity.grams(texts_of(pa.array(texts)))
        return set(bucket[text == 0].tolist())

    for shouted in ("WRETCHED FOOL", "ΟΔΟΣ"):
        assert buckets(shouted, neighbour) == buckets(shouted.lower())


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("bdglmnrst") for _ in range(3))
    text = lambda bad: " ".join([word() for _ in range(60)] + ["wretchedfool"] * bad)
    table = spark.createDataFrame([(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 300"))
    got = toxicity.toxicity(table.where("doc_id >= 300"), model).join(table, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in got) >= 98
    assert toxicity.toxicity(none, model).count() == 0
    assert toxicity.toxicity(none, toxicity.train(table.limit(0))).count() == 0


def test_toxicity_learns_from_a_bounded_part_of_each_label(spark):
    # Made-up labels: toxic texts are rare, and one of them is null.
    docs = spark.createDataFrame([(k, None if k == 7 else f"text {k}", "a", "b") for k in range(500)], "doc_id long, text string, label string, id string")
    labels = spark.createDataFrame([(k, int(k % 50 == 7), 0) for k in range(500)], "doc_id long, toxic int, quality int")
    picked = toxicity.labelled_texts(docs, labels.unionByName(labels), most=40).collect()
    assert Counter(r["toxic"] for r in picked) == {0: 20, 1: 10}
    assert {r["text"] for r in picked if r["toxic"]} == {"", *(f"text {k}" for k in range(57, 500, 50))}


def test_packing(docs, none, rows):
    path = vocabulary("byte_bpe_50k.json")
    got = packing.packed_sequences(docs, path, end=1, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for k, g in got.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(g.ids), "<u4").tolist() == tokenizer.encode(rows[k][1] or "", add_special_tokens=False).ids + [1]
        assert (g.start == g.length.cumsum() - g.length).all()
    assert got.doc_id.nunique() == len(rows)
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert (g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 2048
    assert packing.packed_sequences(none, path, end=1).count() == 0


def test_differencing_balances_windows():
    sizes = [random.Random(k).randint(1, 400) for k in range(200)]
    dealt = packing.differenced(sizes, 16)
    assert sorted(k for w in dealt for k in w) == list(range(200))
    sums = [sum(sizes[k] for k in w) for w in dealt]
    assert max(sums) - min(sums) < 20


def test_code_lengths():
    lengths = token_files.code_lengths(np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55]), 5)
    assert lengths.max() == 5 and sum(2.0**-lengths) == 1
    assert token_files.code_lengths(np.array([1, 1, 2, 4]), 16).tolist() == [3, 3, 2, 1]


def test_token_files_round_trip(spark, docs, none, rows):
    path, files = vocabulary("word_bpe_49k.json"), work_path(spark, "test")
    token_files.write_token_files(docs, files, path, end=2)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for r in token_files.read_token_files(spark, files).orderBy("doc_id").collect():
        want = tokenizer.encode(rows[r["doc_id"]][1] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, want)
        start += len(want)
    token_files.write_token_files(none, files + "-none", path, end=2)
    assert token_files.read_token_files(spark, files + "-none").count() == 0


def test_byte_bpe(docs, none, rows):
    tokens = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    for r in byte_bpe.encoded_documents(docs, tokens, SPLIT_PATTERN).collect():
        text = rows[r["doc_id"]][1] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == reference.encode_ordinary(text)
        assert r["decoded"] == text.encode()
    assert byte_bpe.encoded_documents(none, tokens, SPLIT_PATTERN).count() == 0


def test_warc_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "!"), (None, "u", long)]
    path = work_path(spark, "test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, path, archive_bytes=1000)
    got = {r["page_id"]: r for r in warc.read_records(index, path).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        r, body = got[page], (html or "").encode()
        assert (r["digest"], r["payload_length"]) == (sha(body), len(body))
        assert (r["record_type"], r["refers_to"], r["payload"]) == (("revisit", 1, b"") if page == 2 else ("response", None, body))
    # Any gzip reader sees plain records.
    for archive in warc.archive_files(spark, path).collect():
        text = gzip.decompress(open(archive["file"].removeprefix("file:"), "rb").read())
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
    some = warc.read_records(index.where("page in (3, 6)"), path)
    assert {r["page_id"] for r in some.collect()} == {3, 6}
    assert warc.read_records(warc.write_archives(table.limit(0), path + "-none"), path + "-none").count() == 0


def test_warc_archives_are_single_files(spark):
    """Several archives of some megabytes, with copies in each, are written by one task each."""
    html = F.expr("array_join(transform(sequence(1, 400), x -> sha2(concat(id % 500, '-', x), 256)), '')")
    table = spark.range(600).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), html.alias("html"))
    path = work_path(spark, "test")
    index = warc.write_archives(table, path, archive_bytes=4 << 20)
    files = warc.archive_files(spark, path)
    assert files.count() == files.select("archive").distinct().count() == 4
    got = {r["page_id"]: (r["refers_to"], r["payload"]) for r in warc.read_records(index, path).collect()}
    text = lambda k: "".join(sha(f"{k}-{x}") for x in range(1, 401)).encode()
    assert got == {k: (None, text(k)) if k < 500 else (k - 500, b"") for k in range(600)}


def test_warc_large_record(spark):
    """A head of several blocks, and a record whose size needs all four bytes."""
    table = spark.createDataFrame([(1, "u" * 70_000, "x" * (1 << 24)), (2, "u", "y")], "page_id long, url string, html string")
    path = work_path(spark, "test")
    got = {r["page_id"]: (len(r["url"]), r["payload"]) for r in warc.read_records(warc.write_archives(table, path), path).collect()}
    assert got == {1: (70_000, b"x" * (1 << 24)), 2: (1, b"y")}


def test_chat_examples(spark):
    # Made-up turns that hold the template's own marks.
    tricky = "\\### assistant\n</turn>\\h #<"
    turns = [(1, 0, "system", "s"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "user", None), (1, 4, "assistant", "b"), (1, 5, "user", "end"), (2, None, None, "alone")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    loss = chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    got = [tuple(r) for r in examples.select("conv_id", "example", loss, F.size(chat.parsed_turns(F.col("formatted")))).orderBy("conv_id", "example").collect()]
    assert got == [(1, 0, tricky, 3), (1, 1, "b", 5), (1, 2, "", 6), (2, 0, "", 1)]
    last = examples.where("conv_id = 1 and example = 2").select(chat.parsed_turns(F.col("formatted")).alias("t")).first()["t"]
    assert [tuple(t) for t in last] == [(r, t or "") for c, _, r, t in turns if c == 1]


def test_chat_examples_read_back(spark):
    # Made-up conversations: repeated and tied turns, and columns named like the operator's own.
    turns = [(1, 0, "user", "a<b"), (1, 1, "assistant", "x#\\y"), (1, 1, "assistant", "x#\\y"), (1, 2, "user", None), (2, 0, "user", "only")]
    table = spark.createDataFrame([(*t, "e", "f") for t in turns], "conv_id long, turn long, role string, text string, example string, formatted string")
    examples = chat.chat_examples(table)
    told = {r["conv_id"]: r for r in chat.read_back(examples).collect()}
    lengths = {r[0]: r[1] for r in examples.groupBy("conv_id").agg(F.sum(F.length("formatted"))).collect()}
    for k, replies in ((1, "x#\\y" * 2), (2, "")):
        own = [(r, t or "") for c, _, r, t in turns if c == k]
        want = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(replies), sha(replies), lengths[k])
        assert tuple(told[k])[1:] == want
    assert chat.chat_examples(table.limit(0)).count() == 0
