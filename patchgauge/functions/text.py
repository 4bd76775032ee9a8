"""Trimming, word matching and number parsing for hand-edited text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including tabs, line breaks and non-breaking spaces. Spark's trim only strips " ".
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def to_sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal. ``${`` is also escaped to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text``.

    ASCII text bypasses ``lower``, whose first call spends seconds loading case tables on every executor.
    """
    trimmed = trim_whitespace(text)
    is_ascii = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(
        is_ascii, F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    ).otherwise(F.lower(trimmed))


def is_one_of(text: Column, *words: str) -> Column:
    """Check whether ``text`` is one of the ASCII ``words``, ignoring case and outer whitespace. Null is treated as ""."""
    alternation = "|".join(map(re.escape, words))
    return F.coalesce(text, F.lit("")).rlike(full_match_pattern(f"(?i:{alternation})"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return is_one_of(text, "")


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the ASCII ``substring``, ignoring case. Returns false for null."""
    return F.coalesce(text, F.lit("")).rlike(f"(?i){re.escape(substring)}")


def parse_decimal(text: Column) -> Column:
    """Parse text such as ``3``, ``-2.5`` or ``1e1`` as a finite double; null for ``nan``, ``3d``, ``1,204`` etc.

    Values are validated before casting because each failed cast throws an exception inside Spark, which is slow.
    Most values need no trimming, so that case is checked first.
    """
    padded_pattern = full_match_pattern(f"({DECIMAL_PATTERN})")
    numeric_text = F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text).when(
        text.rlike(padded_pattern), F.regexp_extract(text, padded_pattern, 1)
    )
    value = numeric_text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)
