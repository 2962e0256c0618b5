"""Landing: copy raw tables into the lake, check them, and keep them compact.

* :func:`ingest_tables` is the full refresh: each raw table is read with its
  declared schema, its column names are normalised, and the landed copy is
  replaced (staging, then swap).  Row counts are observed during the write.
* :func:`ingest_to_catalog` does the same into catalog tables, bucketed by
  claim id, so claim-keyed reports read co-located data.
* :func:`validate_landed` checks landed tables against their promises and
  quarantines rows that break the key or flag rules.
* :func:`compact_table` rewrites a table into files near a target size.
* :func:`read_database_table` reads a relational table in parallel ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import code
from claimlens.sources import storage
from claimlens.sources.tables import RAW_TABLES, TABLE_SCHEMAS, conform, read_table


class ColumnCollisionError(ValueError):
    """Two source columns normalise to the same name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names with spaces replaced by underscores."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ColumnCollisionError(f"columns {seen[new]!r} and {orig!r} both become {new!r}")
        seen[new] = orig
    return df.toDF(*names)


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole relational table over JDBC.

    With a numeric ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` ranges read in parallel by the executors.  Credentials
    and driver settings come from ``options``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return reader.load()


def ingest_tables(
    spark: SparkSession,
    reader: Callable[[str], DataFrame],
    target_root: str,
    tables: Iterable[str] = tuple(TABLE_SCHEMAS),
    fmt: str = "parquet",
) -> DataFrame:
    """Full refresh of the landed copies; one output row per table with the
    number of rows landed.

    ``reader(name)`` returns the raw table.  Each is conformed to its declared
    schema (missing required columns fail the run, extra columns are kept),
    its names are normalised, and the landed copy is replaced.  Nothing is
    filtered: repeated rows land as they came.
    """
    counts = []
    for name in tables:
        raw = normalize_columns(reader(name))
        declared = conform(raw, name)
        extras = [c for c in raw.columns if c not in set(declared.columns)]
        landed = declared.select("*", *[F.col(f"`{c}`") for c in extras]) if extras else declared
        rows = storage.materialize(landed, f"{target_root.rstrip('/')}/{name}", fmt)
        counts.append((name.lower(), rows))
    return spark.createDataFrame(counts, "table_name string, rows_landed bigint")


# Tables keyed by claim: landed bucketed by claim id so that claim-keyed
# aggregates and joins between them need no shuffle.
CLAIM_BUCKETED = (
    "claim_versions", "claim_parties", "job_components", "reserves", "payments", "recoveries",
    "invoice_lines", "negotiations", "complaints", "tasks",
)


def ingest_to_catalog(
    spark: SparkSession,
    reader: Callable[[str], DataFrame],
    database: str,
    location: str,
    buckets: int = 64,
    tables: Iterable[str] = tuple(TABLE_SCHEMAS),
    bucketed: Iterable[str] = CLAIM_BUCKETED,
) -> DataFrame:
    """Full refresh of landed copies as external catalog tables.

    Claim-scoped tables are bucketed and sorted by ``claim_id`` into
    ``buckets`` files per table, so reports reading them through
    ``Tables(spark, database=...)`` group and join by claim without a
    shuffle.  Each table is written as a new staging table at a new location;
    the previous table is then dropped from the catalog (its files stay, as it
    is external) and the staging table renamed into place.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    keyed = set(bucketed)
    counts = []
    for name in tables:
        raw = normalize_columns(reader(name))
        declared = conform(raw, name)
        extras = [c for c in raw.columns if c not in set(declared.columns)]
        landed = declared.select("*", *[F.col(f"`{c}`") for c in extras]) if extras else declared
        run = storage.run_id()
        staging = f"{database}.{name}__staging_{run}"
        obs = Observation(f"rows_{name}_{run}")
        writer = (
            landed.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.format("parquet")
            .option("path", f"{location.rstrip('/')}/{name}-{run}")
        )
        if name in keyed:
            writer = writer.bucketBy(buckets, "claim_id").sortBy("claim_id")
        writer.saveAsTable(staging)
        target = f"{database}.{name}"
        if spark.catalog.tableExists(target):
            spark.sql(f"DROP TABLE {target}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
        counts.append((name.lower(), int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows_landed bigint")


def parquet_reader(spark: SparkSession, root: str) -> Callable[[str], DataFrame]:
    """Raw tables stored as ``<root>/<table>.parquet``, read as they are."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

    return read


def read_landed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")


# ---------------------------------------------------------------- compaction


def _content_bytes(spark: SparkSession, path: str) -> int:
    fs, p = storage._path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def compact_table(
    spark: SparkSession, source: str, target: str, file_mb: int = 128, fmt: str = "parquet"
) -> DataFrame:
    """Rewrite ``source`` into ``target`` as files of about ``file_mb`` each.

    Rows are spread evenly over the files (a round-robin shuffle, so no file is
    much smaller than the others).  Small files store the same rows in more
    bytes, so the number of files that their size suggests is only a first
    guess; where the bytes really written call for fewer, the staged copy is
    rewritten once.  Rows, repeats, nulls, column names, order and types are
    unchanged.  The copy is swapped into place only after all writes succeed; a
    first copy that was rewritten stays in ``_staging``.
    """
    wanted = file_mb * 1024 * 1024
    files = max(1, math.ceil(_content_bytes(spark, source) / wanted))
    run = storage.run_id()
    staging = storage.staging_path(target, run)
    spark.read.format(fmt).load(source).repartition(files).write.format(fmt).save(staging)
    needed = max(1, round(_content_bytes(spark, staging) / wanted))
    if needed < files:
        storage.materialize(spark.read.format(fmt).load(staging).repartition(needed), target, fmt)
    else:
        storage.replace_with(spark, staging, target, run)
    return spark.read.format(fmt).load(target)


# ---------------------------------------------------------------- validation

CLAIM_SCOPED = tuple(t for t in RAW_TABLES if t not in ("providers", "staff", "claim_versions"))


def repeated_rows(df: DataFrame) -> int:
    """Rows identical in every column to an earlier row (copies beyond the first).

    Identical rows share the first (key) column, so keys are counted first —
    a shuffle of one column, with partial counts before it — and whole rows
    are compared only for keys that occur more than once (NULL keys
    included).
    """
    key = df.columns[0]
    k = F.col(f"`{key}`")
    repeated = df.groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_k")
    suspects = df.join(repeated, k.eqNullSafe(F.col("_k")), "left_semi")
    copies = suspects.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return int(copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0])


def validate_landed(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_root: str,
) -> DataFrame:
    """Check each table against its promises.

    Rules: ``null_key`` (first column NULL), ``repeated_row`` (every copy of
    an identical row beyond the first), ``orphan_claim`` (claim id not among
    the claim versions' claim ids; not checked for fixed reference tables) and
    ``bad_flag`` (current flag not Y or N after trimming and upper-casing, or
    NULL).  Rows breaking ``null_key`` or ``bad_flag`` are written to a
    quarantine table and left out of the clean copy; orphans and repeats are
    only reported.  Returns one row per table and rule that some row breaks.
    """
    claim_ids = (
        tables["claim_versions"].select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
        .withColumn("_known", F.lit(True))
    )
    results = []
    quarantine_parts = []
    for name, df in tables.items():
        key = df.columns[0]
        null_key = F.col(key).isNull()
        bad_flag = F.coalesce(~code("current_flag").isin("Y", "N"), F.lit(True))
        check_orphans = name in CLAIM_SCOPED and "claim_id" in df.columns
        if check_orphans:
            marked = df.join(claim_ids, "claim_id", "left")
            orphan = F.col("claim_id").isNotNull() & F.col("_known").isNull()
        else:
            marked = df
            orphan = F.lit(False)
        stats = marked.agg(
            F.count(F.when(null_key, 1)).alias("null_key"),
            F.count(F.when(orphan, 1)).alias("orphan_claim"),
            F.count(F.when(bad_flag, 1)).alias("bad_flag"),
        ).first().asDict()
        stats["repeated_row"] = repeated_rows(df)
        for rule in ("null_key", "repeated_row", "orphan_claim", "bad_flag"):
            if stats[rule]:
                results.append((name, rule, int(stats[rule])))
        flagged = df.withColumn("_null_key", null_key).withColumn("_bad_flag", bad_flag)
        bad = flagged.where(F.col("_null_key") | F.col("_bad_flag"))
        clean = flagged.where(~(F.col("_null_key") | F.col("_bad_flag"))).drop("_null_key", "_bad_flag")
        storage.materialize(clean, f"{out_root.rstrip('/')}/clean/{name}")
        q = bad.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("_null_key"), F.lit("null_key")),
                        F.when(F.col("_bad_flag"), F.lit("bad_flag")),
                    )
                )
            ).alias("rule"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row_json"),
        )
        quarantine_parts.append(q)
    if quarantine_parts:
        quarantine = quarantine_parts[0]
        for q in quarantine_parts[1:]:
            quarantine = quarantine.unionByName(q)
        storage.materialize(quarantine, f"{out_root.rstrip('/')}/quarantine")
    return spark.createDataFrame(results, "table_name string, rule string, bad_rows bigint")


def landed_tables(spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


__all__ = [
    "TABLE_SCHEMAS",
    "compact_table",
    "ingest_tables",
    "landed_tables",
    "normalize_columns",
    "parquet_reader",
    "read_database_table",
    "read_landed",
    "validate_landed",
]
