"""Column expressions shared by the operators (all JVM-side built-ins)."""

from pitfolio.functions.parsing import month_end, parse_return, strip_ws, valid_date_text
from pitfolio.functions.stats import (
    bias_corrected_kurtosis,
    bias_corrected_skew,
    nan_to_null,
    round_half_even,
    safe_div,
)

__all__ = [
    "bias_corrected_kurtosis",
    "bias_corrected_skew",
    "month_end",
    "nan_to_null",
    "parse_return",
    "round_half_even",
    "safe_div",
    "strip_ws",
    "valid_date_text",
]
