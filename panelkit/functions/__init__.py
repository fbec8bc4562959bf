"""Column expressions shared by the analyses."""

from panelkit.functions.dates import DateLike, as_date, days_before, time_bucket
from panelkit.functions.numeric import (
    growth_pct,
    growth_pct_smoothed,
    percent_of,
    ratio,
    round_whole,
)

__all__ = [
    "DateLike",
    "as_date",
    "days_before",
    "time_bucket",
    "growth_pct",
    "growth_pct_smoothed",
    "percent_of",
    "ratio",
    "round_whole",
]
