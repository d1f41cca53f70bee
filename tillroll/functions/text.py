"""Text column expressions: null tokens, Unicode strip and case rules.

All functions return `Column` expressions built from `pyspark.sql.functions`,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the source systems write in place of a missing value; matched exactly.
NULL_TOKENS = ("", "NA", "N/A", "NULL")

# Characters Python's str.strip() treats as white space, written as one regex
# character class that the Java and RE2 engines read the same way:
# TAB..CR, FS/GS/RS/US, SPACE, NEL, NBSP, OGHAM SPACE, EN QUAD..HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    "[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A cased letter (upper, lower or title case); any other character starts a word.
CASED_LETTER = r"\p{Lu}\p{Ll}\p{Lt}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL where the text equals one of the null tokens exactly, else the text."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    `F.trim` only removes ASCII spaces, so tabs, newlines and no-break spaces
    would survive it.
    """
    return F.regexp_replace(_col(c).cast("string"), STRIP_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case each cased letter that starts the text or follows
    any other character, and lower-case every other letter.

    `F.initcap` alone only starts words at spaces ('Credit_card'); splitting after
    every non-letter first makes 'credit_card' become 'Credit_Card' and
    "d'oeste" become "D'Oeste".
    """
    pieces = F.split(strip(c), f"(?<=[^{CASED_LETTER}])", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def upper_case(c: Column | str) -> Column:
    """Strip, then upper-case."""
    return F.upper(strip(c))


def lower_case(c: Column | str) -> Column:
    """Strip, then lower-case."""
    return F.lower(strip(c))


def blank_or_null(c: Column | str) -> Column:
    """True when the text is NULL or holds only white space."""
    c = _col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def normalize_name(name: str) -> str:
    """Column-name rule: strip, lower-case, each space or hyphen becomes '_'.

    Runs of separators are not collapsed, so 'a  b' gives 'a__b'.
    """
    return name.strip().lower().replace(" ", "_").replace("-", "_")


# DuckDB (RE2) spellings of the same rules, for SQL checks of the queries.
def sql_null_if_token(expr: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"(CASE WHEN ({expr}) IN ({tokens}) THEN NULL ELSE ({expr}) END)"


def sql_strip(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '{STRIP_PATTERN}', '', 'g')"


def sql_title_case(expr: str) -> str:
    pieces = (
        f"regexp_extract_all({sql_strip(expr)}, "
        f"'[{CASED_LETTER}]+|[^{CASED_LETTER}]+')"
    )
    return (
        f"(CASE WHEN ({expr}) IS NULL THEN NULL ELSE array_to_string(list_transform({pieces}, "
        "lambda x: upper(x[1]) || lower(x[2:])), '') END)"
    )


def sql_upper_case(expr: str) -> str:
    return f"upper({sql_strip(expr)})"
