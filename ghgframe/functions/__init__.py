"""Scalar column expressions shared by the operators."""

from ghgframe.functions.dates import month_name, month_start, year_to_date
from ghgframe.functions.text import (
    county_key,
    is_non_numeric,
    name_key,
    nan_to_null,
    number_text,
    state_code,
    strip_space,
    whole_number,
)

__all__ = [
    "county_key", "is_non_numeric", "month_name", "month_start", "name_key", "nan_to_null",
    "number_text", "state_code", "strip_space", "whole_number", "year_to_date",
]
