"""Column expressions shared by every operator."""

from claimlens.functions.columns import (
    calendar_days,
    code,
    date_gap,
    elapsed_years,
    is_current,
    joined_text,
    minute_of_day,
    ntz_literal,
    starts_with_any,
    sunday_weeks,
    working_days,
)

__all__ = [
    "calendar_days",
    "code",
    "date_gap",
    "elapsed_years",
    "is_current",
    "joined_text",
    "minute_of_day",
    "ntz_literal",
    "starts_with_any",
    "sunday_weeks",
    "working_days",
]
