"""Runnable jobs over a folder of tables: ``(spark, folder) -> DataFrame``, each over whole tables and texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import exact_duplicates as exact
from claimlens.llm import byte_bpe, decontamination, fill_in_middle, packing, quality, repeated_passages, similarity_join, token_files, toxicity, warc, whitening
from claimlens.llm.work import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: How the vocabularies of rank files split text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.packed_sequences(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), end=1)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and tells what is read back of each."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"), end=2)
    return token_files.read_token_files(spark, path).drop("ids")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes each document by the many-language byte vocabulary."""
    tokens = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encoded_documents(_table(spark, folder, "documents"), tokens, SPLIT_PATTERN, digests=True)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's usual text, and verdict of each document."""
    return quality.quality_rules(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    docs = _table(spark, folder, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact.exact_duplicates(docs, carry=("text_sha256",))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones have already said, and a digest of the rest."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same, by class, and how many each is linked to."""
    return similarity_join.similar_documents(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by a model that has not seen the labels of every fifth one."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(toxicity.labelled_texts(docs, _table(spark, folder, "labels").where(~held_out)))
    return toxicity.toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives and tells what each record, read back, says of its page."""
    path = work_path(spark, "archives")
    index = warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_records(index, path)
    kept = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(kept, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(kept, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"), "record_type", "refers_to",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in phrases of benchmark items, and of which items."""
    found = decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    spans, names = F.col("spans"), F.array_sort(F.transform("items", lambda x: x.cast("string")))
    # Ends of spans count up, begins count down.
    hit = F.aggregate(F.transform(spans, lambda x, k: F.when(k % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size(spans) > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the 16 leading principal components, in standard deviations."""
    return whitening.whitened(_table(spark, folder, "embeddings"))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at lines for filling in its middle, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
