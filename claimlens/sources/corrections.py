"""Corrections that staff ask for, applied to the landed tables so that every report sees them.

A correction sets or clears one column of a claim's newest row in a table, or
removes that row. Landed tables stay as they are: corrected copies are written
beside a log with the old and new values, and :func:`corrected_tables` puts the
copies in the place of the originals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from claimlens.operators.relational import classify
from claimlens.sources import storage
from claimlens.sources.tables import Tables

#: What a table of corrections holds. A null ``new_value`` clears the column; later ones, by ``made_at`` and then key, win.
CORRECTION_SCHEMA = "correction_key bigint, made_at timestamp_ntz, table_name string, claim_id bigint, column_name string, new_value string, removes boolean"
LOG = "correction_log"


def _fits(table: DataFrame) -> Column:
    """Whether the new value has the type of the column it is for; null for a column that the table doesn't have."""
    value = F.col("new_value")
    checks = []
    for field in table.schema.fields:
        fits = F.lit(True) if isinstance(field.dataType, StringType) else value.try_cast(field.dataType).isNotNull()
        if isinstance(field.dataType, NumericType):
            fits = fits & value.rlike(r"\A-?[0-9]+\z")
        checks.append((F.col("column_name") == field.name, value.isNull() | fits))
    return classify(checks, F.lit(None).cast("boolean"))


def _judged(name: str, table: DataFrame, corrections: DataFrame) -> DataFrame:
    """The corrections for one table with the row each is about, and what becomes of it."""
    key = table.columns[0]
    asked = corrections.where(F.col("table_name") == name)
    newest = table.join(asked.select("claim_id").distinct(), "claim_id", "left_semi").groupBy("claim_id").agg(F.max(key).alias("row_key"))
    found = asked.join(newest, "claim_id", "left").withColumn("fits", _fits(table)).withColumn("turn", F.struct("made_at", "correction_key"))
    removes = F.coalesce("removes", F.lit(False))
    last_removal = F.max(F.when(removes, F.col("turn"))).over(Window.partitionBy("row_key"))
    last_value = F.max(F.when(~removes & F.col("fits"), F.col("turn"))).over(Window.partitionBy("row_key", "column_name"))
    result = classify(
        [
            (F.col("row_key").isNull(), "NO ROW"),
            (~removes & F.col("fits").isNull(), "NO COLUMN"),
            (~removes & ~F.col("fits"), "BAD VALUE"),
            (F.col("turn").eqNullSafe(F.when(removes, last_removal).when(last_removal.isNull(), last_value)), "APPLIED"),
        ],
        "SUPERSEDED",
    )
    return found.select("correction_key", "table_name", "row_key", "column_name", "new_value", removes.alias("removes"), result.alias("result"))


def _corrected(table: DataFrame, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table with all applied corrections, and the rows that they change, as they were."""
    key = table.columns[0]
    # One applied correction per column at most, so a row's changes are few.
    changes = judged.where("result = 'APPLIED'").groupBy(F.col("row_key").alias("_key")).agg(
        F.bool_or("removes").alias("_removed"),
        F.map_from_entries(F.collect_list(F.when(~F.col("removes"), F.struct("column_name", "new_value")))).alias("_new"),
    )
    both = table.join(changes, F.col(key) == F.col("_key"), "left")
    changed = lambda f: F.when(F.map_contains_key("_new", f.name), F.col("_new")[f.name].try_cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
    return both.where("_removed is null or not _removed").select(*map(changed, table.schema.fields)), table.join(changes, F.col(key) == F.col("_key"), "left_semi")


def apply_corrections(tables: dict[str, DataFrame], corrections: DataFrame, target: str) -> DataFrame:
    """Write corrected copies of ``tables`` (by name) below ``target``, and a log; returns the log, a row per correction.

    Results: NO ROW where the claim has no row, NO COLUMN where the table lacks the
    column, BAD VALUE where the value has another type, SUPERSEDED where the row
    is removed or a later correction sets the same column, else APPLIED.
    """
    target = target.rstrip("/")
    logs = []
    for name, table in tables.items():
        judged = storage.written(_judged(name, table, corrections), "corrections")
        corrected, before = _corrected(table, judged)
        storage.materialize(corrected, f"{target}/{name}")
        key = table.columns[0]
        values = F.map_from_arrays(F.array(*(F.lit(c) for c in table.columns)), F.array(*(F.col(c).cast("string") for c in table.columns)))
        old = before.groupBy(F.col(key).alias("row_key")).agg(F.first(values).alias("_old"))
        applied = F.col("result") == "APPLIED"
        logs.append(judged.join(old, "row_key", "left").select(
            "correction_key", F.when(F.col("result") != "NO ROW", F.col("table_name")).alias("target_table"), "row_key", "column_name",
            F.when(applied & ~F.col("removes"), F.try_element_at("_old", "column_name")).alias("old_value"), F.when(applied, F.col("new_value")).alias("new_value"),
            F.when(applied & F.col("removes"), F.col("_old")).alias("removed_row"), "result",
        ))
    log = logs[0]
    for more in logs[1:]:
        log = log.unionByName(more)
    storage.materialize(log, f"{target}/{LOG}")
    return corrections.sparkSession.read.parquet(f"{target}/{LOG}")


def corrected_tables(src: Tables, target: str, names: tuple[str, ...]) -> Tables:
    """``src`` with the corrected copies of the named tables, for any report."""
    for name in names:
        src = src.with_table(name, src.spark.read.parquet(f"{target.rstrip('/')}/{name}"))
    return src
