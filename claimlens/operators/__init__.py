"""Generic DataFrame operators used by the claims plans."""

from claimlens.operators.relational import (
    bucket_sums,
    classify,
    count_when,
    lookup,
    median_per_group,
    number_within,
    sum_or_zero,
    top_per_key,
)

__all__ = [
    "bucket_sums",
    "classify",
    "count_when",
    "lookup",
    "median_per_group",
    "number_within",
    "sum_or_zero",
    "top_per_key",
]
