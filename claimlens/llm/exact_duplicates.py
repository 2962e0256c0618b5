"""Exact duplicates by progressive refinement.

Texts are equal when their bytes are. Lengths are compared first; where one
recurs, a hash of the first bytes; and only where that recurs too is the whole
text hashed. Every comparison that decides is one of SHA-256 digests of whole
texts. What recurs is told to all tasks as a bitmap of fixed size, so texts are
never shuffled, however often one is copied; keys that share a bit by chance
only cause a digest too many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.work import salted_join, written

PREFIX_CHARS = 256
#: Bits of the bitmap (16 MB), and those of one of its rows.
BITS, ROW_BITS = 1 << 27, 1 << 15


def _bit(keys: tuple[str, ...]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BITS))


def _recurring(rows: DataFrame, *keys: str) -> DataFrame:
    """Bitmap of the keys that several rows share."""
    shared = rows.groupBy(*keys).count().where("count > 1").select(_bit(keys).alias("bit"))
    return shared.groupBy(F.floor(F.col("bit") / ROW_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits"))


def _marked(rows: DataFrame, bitmap: DataFrame, name: str, *keys: str) -> DataFrame:
    """``rows`` with a column that is true where other rows may have the same keys."""
    at = _bit(keys) % ROW_BITS
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("part", F.floor(_bit(keys) / ROW_BITS)).join(F.broadcast(bitmap), "part", "left")
    return found.withColumn(name, is_set).drop("part", "bits")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: the id, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept``, and the columns in ``carry``.

    Null text counts as empty; empty texts equal each other. Rows with the
    largest id of their group are kept, so a row repeated with the same id is
    kept as often as it occurs; a null id is less than any other, and where
    all ids of a group are null all its rows stay. Columns other than those
    named are ignored, whatever their names; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.struct(F.col(id_column).alias("id"), *(F.col(c) for c in carry)).alias("row"), F.octet_length(text).alias("length"), text.alias("body"))
    prefix = F.when(F.col("same_length"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS))).alias("prefix")
    sized = _marked(rows, _recurring(rows, "length"), "same_length", "length").select("*", prefix)
    opened = _marked(sized, _recurring(sized.where("same_length").select("length", "prefix"), "length", "prefix"), "same_prefix", "length", "prefix")
    table = written(opened.select("row", F.when(F.col("same_length") & F.col("same_prefix"), F.unhex(F.sha2("body", 256))).alias("digest")), "digests")
    groups = table.where("digest is not null").groupBy("digest").agg(F.max("row.id").alias("keep"), F.count(F.lit(1)).alias("size")).where("size > 1")
    found = salted_join(table.where("digest is not null"), groups, "digest").select("row", F.when(F.col("size") > 1, F.lit(True)).alias("of"), "keep", "size")
    single = table.where("digest is null").select("row", *(F.lit(None).cast(t).alias(c) for c, t in found.dtypes[1:]))
    keep = F.when(F.col("of").isNotNull(), F.col("keep")).otherwise(F.col("row.id"))
    return found.unionByName(single).select(
        F.col("row.id").alias(id_column), keep.alias("keep_id"), F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.col("row.id").eqNullSafe(keep).alias("kept"), *(F.col("row")[c].alias(c) for c in carry),
    )
