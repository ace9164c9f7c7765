"""Column-level helpers shared by the operators."""

from txmon.functions.money import (
    exact_sum,
    exact_total,
    mean_of,
    percent,
    round_half_away,
    rounded_total,
)
from txmon.functions.time import parse_minute_time

__all__ = [
    "exact_sum",
    "exact_total",
    "mean_of",
    "percent",
    "round_half_away",
    "rounded_total",
    "parse_minute_time",
]
