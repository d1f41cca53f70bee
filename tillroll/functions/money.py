"""Exact money: decimal text to `decimal(p, s)`.

Money is never a double: sums of decimals are exact in any order, so a
distributed aggregate gives the same cents as a serial one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import sql_strip, strip

# Plain decimal text: optional sign, digits, optional fraction.
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

MONEY_TYPE = "decimal(14,2)"
SUM_TYPE = "decimal(24,2)"


def parse_money(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Stripped plain decimal text rounded half away from zero to the scale of
    `data_type`; any other text, and values the type cannot hold, become NULL.

    So '58.9' and '58.90' give the same value.
    """
    s = strip(c)
    return F.when(s.rlike(MONEY_PATTERN), s.try_cast(data_type))


def is_plain_decimal(c: Column | str) -> Column:
    """True for plain decimal text after stripping."""
    return strip(c).rlike(MONEY_PATTERN)


def sql_parse_money(expr: str, data_type: str = MONEY_TYPE) -> str:
    """DuckDB spelling of `parse_money`."""
    s = sql_strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{MONEY_PATTERN[1:-1]}') "
        f"THEN TRY_CAST({s} AS {data_type.upper()}) END)"
    )
