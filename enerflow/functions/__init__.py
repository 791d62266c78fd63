"""Column expressions shared by the jobs; all are native Spark expressions."""

from enerflow.functions.columns import (
    exact_mean,
    is_valid_flag,
    month_start,
    normalize_period,
    pct_change,
    round_half_up,
    safe_div,
    strict_date,
    strict_decimal,
)
