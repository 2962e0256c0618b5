"""Dated full copies of marts, one dataset per mart partitioned by
``snapshot_date``.

A run writes the day's copy to staging and then swaps that one partition
folder into place, so a rerun on the same day replaces only that day.  When
the mart is empty the day's old copy is moved aside and no new one is
written, so the day is cleared rather than left stale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources import storage


def snapshot_table(df: DataFrame, dataset: str, snapshot_date: dt.date) -> int:
    """Replace ``snapshot_date``'s copy of ``df`` in ``dataset``; returns its rows."""
    spark = df.sparkSession
    run = storage.run_id()
    part = f"{dataset.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}"
    staging = storage.staging_path(part, run)
    rows = storage.materialize(df, staging)
    if rows == 0:
        storage.retire(spark, part, run)
        return 0
    storage.replace_with(spark, staging, part, run)
    return rows


def snapshot_counts(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """Rows stored per mart and snapshot date."""
    frames = []
    for name, path in datasets.items():
        if not storage.exists(spark, path):
            continue
        frames.append(
            spark.read.schema("snapshot_date date").parquet(path)  # a cleared mart has no file to tell its columns
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("mart_name"), F.col("snapshot_date").cast("date"), "row_count")
        )
    if not frames:
        return spark.createDataFrame([], "mart_name string, snapshot_date date, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def snapshot_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str, snapshot_date: dt.date) -> DataFrame:
    """Snapshot every mart for ``snapshot_date`` and report what is stored."""
    datasets = {}
    for name, df in marts.items():
        path = f"{root.rstrip('/')}/{name}"
        snapshot_table(df, path, snapshot_date)
        datasets[name] = path
    return snapshot_counts(spark, datasets)
