"""Column expressions shared by the loaders, the star build and the reports."""

from stockstar.functions.calendar import (
    date_key,
    month_name,
    quarter_name,
    sunday_week_number,
    year_month,
)
from stockstar.functions.money import divide_half_up, half_up, line_total, percent_of, rounded_quotient
from stockstar.functions.parse import (
    clean_text,
    exact_flag,
    parse_date,
    parse_decimal,
    parse_int,
    trimmed_flag,
)

__all__ = [
    "clean_text",
    "date_key",
    "divide_half_up",
    "exact_flag",
    "half_up",
    "line_total",
    "month_name",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "percent_of",
    "quarter_name",
    "rounded_quotient",
    "sunday_week_number",
    "trimmed_flag",
    "year_month",
]
