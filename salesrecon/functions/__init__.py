"""Column expressions shared by the operators. All are built-in Spark SQL functions."""

from salesrecon.functions.dates import iso_date, month_label
from salesrecon.functions.money import half_up_ratio, money, round_money
from salesrecon.functions.numbers import plain_number, whole_number
from salesrecon.functions.text import blank_to_null, cell, formula_safe, kind, strip_space

__all__ = [
    "blank_to_null",
    "cell",
    "formula_safe",
    "half_up_ratio",
    "iso_date",
    "kind",
    "money",
    "month_label",
    "plain_number",
    "round_money",
    "strip_space",
    "whole_number",
]
