"""Where jobs write, and how a written table replaces the previous one.

Writers never delete.  A new version is written to a staging folder first;
only when the write has succeeded is the old folder renamed aside (into a
``_replaced`` folder next to it, hidden from readers by its leading
underscore) and the staging folder renamed into place.  A failed write leaves
the previous version untouched.  Retention of replaced versions is left to
the operator.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_WORK_SUBDIR = "claimlens"


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh private folder
    (and the setting is filled in for it), as tests do.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = os.path.dirname(current.rstrip("/")) if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="claimlens-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return f"{root.rstrip('/')}/{_WORK_SUBDIR}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back: computed once, and safe when executors are lost."""
    path = f"{work_root(df.sparkSession)}/tables/{name}-{run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that a glob pattern matches; none if there is no such folder."""
    fs, p = _path(spark, pattern)
    return [str(f.getPath()) for f in fs.globStatus(p) or []]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def retire(spark: SparkSession, target: str, run: str) -> str | None:
    """Move ``target`` aside into the ``_replaced`` folder beside it."""
    if not exists(spark, target):
        return None
    parent, name = target.rstrip("/").rsplit("/", 1)
    aside = f"{parent}/_replaced/{name}-{run}"
    rename(spark, target, aside)
    return aside


def replace_with(spark: SparkSession, staging: str, target: str, run: str) -> None:
    """Swap a fully written staging folder into place."""
    aside = retire(spark, target, run)
    try:
        rename(spark, staging, target)
    except Exception:
        if aside:
            rename(spark, aside, target)
        raise


def staging_path(target: str, run: str) -> str:
    parent, name = target.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging/{name}-{run}"


def materialize(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> int:
    """Write ``df`` as the new version of ``target`` and return its row count.

    The count is observed during the write (no second pass over the data).
    ``sort_within`` orders rows inside each output file (no global sort), so
    readers filtering on those columns can skip row groups.
    """
    spark = df.sparkSession
    run = run_id()
    staging = staging_path(target, run)
    obs = Observation(f"rows_{run}")
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    rows = int(obs.get["rows"])
    replace_with(spark, staging, target, run)
    return rows
