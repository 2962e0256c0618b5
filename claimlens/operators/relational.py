"""Generic table operators: version selection, top-1 per key, reductions.

Top-1 picks are ``row_number() == 1`` windows.  Spark plans them with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most one row per key, and an explicit tie-breaker keeps them deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    ``order`` must end in a unique column so the pick is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def lookup(df: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """Left join of ``one``, which has a row per ``key`` at most, to ``df``.

    Rows without a key find nothing, but a plain join would send them all to one
    task; here a hash of the row spreads them. A key that many rows share is
    split by Spark's adaptive execution.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0))
    # Always 0, but not a constant: the optimizer would take that out of the join's keys.
    nowhere = F.pmod(F.xxhash64(key), F.lit(1))
    found = df.withColumn("_spread", spread).join(one.withColumn("_spread", nowhere), [key, "_spread"], "left")
    return found.select(*df.columns, *(c for c in one.columns if c != key))


# Ids in a range of this width are numbered together.
RANGE_WIDTH = 100_000


def number_within(df: DataFrame, keys: Sequence[str], order: str, name: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Number rows 1..n within each key group, ascending by the unique id ``order``.

    Ids are cut into ranges of ``width``; rows are numbered within (key,
    range), and each range adds the row count of the key's earlier ranges. So
    no group, that of NULL keys included, meets in one task, and every group is
    treated alike.  NULL ids come first.
    """
    piece = F.coalesce(F.floor(F.col(order) / width), F.lit(-(2**62)))
    pieced = df.withColumn("_piece", piece)
    local = pieced.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy(F.col(order).asc())))
    before = Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieced.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_piece").alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    same = F.col("_piece") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    numbered = local.join(offsets, same, "left")
    return numbered.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).select(*df.columns, name)


def classify(rules: Iterable[tuple[Column, Column | str | int | None]], default=None) -> Column:
    """Ordered rules; the first true condition wins and a NULL condition falls through."""
    rules = list(rules)
    if not rules:
        return F.lit(default)
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def sum_or_zero(c: Column, scale_type: str = "decimal(28,2)") -> Column:
    """``sum`` that gives 0 rather than NULL for an empty or all-NULL group."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(scale_type)


def bucket_sums(
    category: Column,
    buckets: Sequence[tuple[str, Sequence[str]]],
    measures: Sequence[tuple[str, Column]],
    other: str | None = "other",
    other_includes: dict[str, Sequence[str]] | None = None,
    empty_as_zero: bool = True,
    out_type: str = "decimal(28,2)",
) -> list[Column]:
    """Aggregate expressions that pivot measures into named category buckets.

    A NULL category lands in no bucket.  The remainder bucket ``other`` takes
    every non-NULL category not in any bucket; for a measure ``prefix`` listed
    in ``other_includes``, it also takes the rows of the named buckets (which
    are then counted twice).  Column names are ``{prefix}_{bucket}``.
    """
    known = [v for _, vals in buckets for v in vals]
    out: list[Column] = []
    for prefix, measure in measures:
        for name, vals in buckets:
            s = F.sum(F.when(category.isin(*vals), measure))
            out.append((F.coalesce(s, F.lit(0)) if empty_as_zero else s).cast(out_type).alias(f"{prefix}_{name}"))
        if other:
            excluded = known
            if other_includes and prefix in other_includes:
                keep_in = set(other_includes[prefix])
                excluded = [v for bname, vals in buckets if bname not in keep_in for v in vals]
            cond = category.isNotNull() & ~category.isin(*excluded)
            s = F.sum(F.when(cond, measure))
            out.append((F.coalesce(s, F.lit(0)) if empty_as_zero else s).cast(out_type).alias(f"{prefix}_{other}"))
    return out


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 for none)."""
    return F.count(F.when(cond, F.lit(1)))


def median_per_group(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Exact median of the whole numbers in ``value`` per group, as ``median``.

    Values are counted in ranges of ``width`` first. Only those of the ranges
    that hold the middle ones are then put in order, equal values as one row, so
    no task sorts a whole group. NULL values don't count.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, F.floor(F.col(value) / width).alias("_range"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_rows")).select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_range").alias("_of"), "_rows",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("_all"),
    )
    # The middle rows, counted from 1: the same one twice in groups of odd size.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_rows") >= low)).drop("_rows")
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    upto = F.col("_before") + F.sum("_rows").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    ranked = values.join(middle, same).select(*keys, "_value", (upto - F.col("_rows")).alias("_from"), upto.alias("_upto"), low.alias("_low"), high.alias("_high"))
    holds = lambda place: (F.col("_from") < F.col(place)) & (F.col(place) <= F.col("_upto"))
    at = lambda place: F.max(F.when(holds(place), F.col("_value")))
    return ranked.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias("median"))
