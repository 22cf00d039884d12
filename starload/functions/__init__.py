"""Column expressions shared by all jobs: missing values, exact parsing, amounts."""

from starload.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from starload.functions.parse import (
    parse_decimal,
    parse_timestamp,
    strict_cast,
    to_smallint,
)
from starload.functions.money import line_total, round_money

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "parse_decimal",
    "parse_timestamp",
    "to_smallint",
    "strict_cast",
    "line_total",
    "round_money",
]
