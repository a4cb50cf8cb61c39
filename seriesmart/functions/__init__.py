"""Typed column expressions over raw strings: dates, numbers, periods and codes."""

from seriesmart.functions.parse import (
    json_number,
    month_floor,
    month_from_key,
    month_key,
    normalized_code,
    parse_dmy,
    period_month,
    plain_decimal,
    strip_ws,
    whole_number,
    year_end,
    year_start,
)

__all__ = [
    "json_number",
    "month_floor",
    "month_from_key",
    "month_key",
    "normalized_code",
    "parse_dmy",
    "period_month",
    "plain_decimal",
    "strip_ws",
    "whole_number",
    "year_end",
    "year_start",
]
