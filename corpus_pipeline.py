"""Raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote. All but the last return the
columns of the documents table, whatever other columns it has. A null text is
an empty one. Rows repeated whole count as copies of each other; of copies with
the same id, or without one, a hash of the whole row decides which stays. An
empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import quality
from claimlens.llm.exact_duplicates import exact_duplicates
from claimlens.llm.packing import packed_sequences
from claimlens.llm.repeated_passages import without_repeats
from claimlens.llm.similarity_join import similar_documents
from claimlens.llm.work import written


def _rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct beside its text, id and ``key``, a 128-bit hash that tells different rows apart."""
    key = F.struct(F.xxhash64(*docs.columns).alias("a"), F.xxhash64(F.lit(1), *docs.columns).alias("b"))
    return docs.select(F.struct(*docs.columns).alias("document"), "text", "doc_id", key.alias("key"))


def _with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with these keys, rows repeated whole once."""
    return rows.select("document", "key").join(keys, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what the quality rules reject."""
    return quality.good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of equal texts, that of the largest id."""
    rows = _rows(docs)
    found = exact_duplicates(rows.select("text", F.struct("doc_id", "key").alias("place")), id_column="place")
    return _with_keys(rows, found.where("kept").select("place.key"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each class of near duplicates, that of the smallest id."""
    rows = _rows(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key").alias("place")
    found = similar_documents(rows.select("text", place), id_column="place")
    return _with_keys(rows, found.where("place = class_id").select("place.key"))


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages that an earlier document has; a document keeps its row even if nothing is left."""
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    left = without_repeats(rows, carry=("others",), spacing=True)
    text = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        text["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return left.select(*(text.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=1)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("repeated passages", unrepeated_text),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``, writing each stage's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
