"""Tables that a job writes on its way, in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.storage import work_root, written

__all__ = ["salted_join", "work_path", "written"]


def work_path(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def salted_join(many: DataFrame, one: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """Left join of ``many`` to ``one``, which has a row per key at most; the rows of a frequent key are spread over ``parts`` tasks."""
    copies = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(*many.columns), F.lit(parts)).cast("int"))
    return dealt.join(copies, [key, "_part"], "left").drop("_part")
