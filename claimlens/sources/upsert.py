"""Tables that batches are merged into by key, rewriting only the parts they touch.

Rows are dealt into parts by a hash of their key. A merge reads the parts that
its batch has keys of and writes them anew, as one version of the table:
``<target>/of=<parts>/version=<n>/part=<k>``. The table is the newest version of
every part. A version is written aside and renamed into place once it is whole,
so a merge that fails leaves the table as it was. Versions of which no part is
in use any more are moved into ``_replaced``; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.relational import top_per_key
from claimlens.sources import storage

#: Parts of a new table. Choose so many that a part fits into one task.
PARTS = 64


def _layout(spark: SparkSession, target: str, parts: int) -> tuple[str, int]:
    """Folder of the table's versions and its number of parts, which is fixed by the first merge."""
    known = storage.children(spark, f"{target}/of=*")
    parts = int(known[0].rpartition("=")[2]) if known else parts
    return f"{target}/of={parts}", parts


def newest_parts(spark: SparkSession, target: str) -> dict[int, int]:
    """The version in use of each part."""
    newest: dict[int, int] = {}
    for path in storage.children(spark, f"{target.rstrip('/')}/of=*/version=*/part=*"):
        version, part = (int(name.rpartition("=")[2]) for name in path.rsplit("/", 2)[1:])
        newest[part] = max(version, newest.get(part, -1))
    return newest


def _read(spark: SparkSession, folder: str, parts: dict[int, int]) -> DataFrame:
    return spark.read.parquet(*(f"{folder}/version={version}/part={part}" for part, version in sorted(parts.items())))


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The table as the merges so far have left it."""
    target = target.rstrip("/")
    return _read(spark, _layout(spark, target, PARTS)[0], newest_parts(spark, target))


def merge_by_key(
    spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str], order: Sequence[Column] = (), version: int | None = None, parts: int = PARTS
) -> list[int]:
    """Merge ``batch`` into the table at ``target`` and return the parts it rewrote.

    New keys are inserted. Where a key is there already, the first row under
    ``order`` stays, or the incoming one without it or in a tie. So merging a
    batch again, or batches in another order, gives the same table, as long as
    every delivery of a key carries the same row or ``order`` tells them apart.

    A batch that comes with a ``version`` already merged changes nothing; such
    numbers must rise from batch to batch.
    """
    target = target.rstrip("/")
    folder, parts = _layout(spark, target, parts)
    newest = newest_parts(spark, target)
    last = max(newest.values(), default=-1)
    if version is not None and version <= last:
        return []
    version = last + 1 if version is None else version
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
    incoming = batch.select("*", part, F.lit(True).alias("_new"))
    touched = sorted(r.part for r in incoming.select("part").distinct().collect())
    if not touched:
        return []
    there = {k: newest[k] for k in touched if k in newest}
    rows = incoming
    if there:
        rows = incoming.unionByName(_read(spark, folder, there).select("*", part, F.lit(False).alias("_new")))
    # Rows of a key share a part, so one shuffle serves both the choice and the files.
    best = top_per_key(rows.repartition("part"), ["part", *keys], [*order, F.col("_new").desc(), F.xxhash64(*batch.columns)])
    staging = f"{target}/_staging/{storage.run_id()}"
    best.drop("_new").write.partitionBy("part").parquet(staging)
    storage.rename(spark, staging, f"{folder}/version={version}")
    used = {version} | {v for k, v in newest.items() if k not in touched}
    for old in set(newest.values()) - used:
        storage.rename(spark, f"{folder}/version={old}", f"{target}/_replaced/version-{old}")
    return touched


def merge_batches(spark: SparkSession, target: str, batches: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    for b in batches:
        merge_by_key(spark, target, b, keys)
    return read_merged(spark, target)
