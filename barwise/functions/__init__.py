"""Column expressions shared by the operators. All are native Spark expressions."""

from barwise.functions.columns import (
    advice_label,
    direction_label,
    floor_div,
    iso_date,
    iso_date_strict,
    nan_to_null,
    normalize_signal,
    to_money,
    utc_date,
)
from barwise.functions.lognames import parse_log_name

__all__ = [
    "advice_label",
    "direction_label",
    "floor_div",
    "iso_date",
    "iso_date_strict",
    "nan_to_null",
    "normalize_signal",
    "parse_log_name",
    "to_money",
    "utc_date",
]
