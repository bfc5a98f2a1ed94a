"""Reusable column expressions: white space, numbers in text, rounding, safe ratios.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters a Python-style strip() removes from both ends of
# a text: ASCII controls 9-13 and 28-32, NEL, no-break space and the Unicode
# space separators. Written so that Java and RE2 (DuckDB) read it alike.
SPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_EDGE_SPACE = "^" + SPACE_CLASS + "+|" + SPACE_CLASS + "+$"

# A signed decimal number written with ASCII digits, e.g. "-12" or "3.75".
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines and other Unicode spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def first_number(col: Column) -> Column:
    """The first number written in the text, as a double; null when there is none."""
    return F.nullif(F.regexp_extract(col, NUMBER_PATTERN, 0), F.lit("")).try_cast("double")


def round3(col: Column) -> Column:
    """Round to three decimals, halves to even, on the double value (``rint(x * 1000) / 1000``)."""
    return F.rint(col * F.lit(1000.0)) / F.lit(1000.0)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


#: A date, a time of day and UTC as the zone.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"
#: Starts with a whole date.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}"


def lenient_timestamp(col: Column) -> Column:
    """Parse ISO-8601 text (``...Z`` or ``...+00:00``, with or without fractions) to a timestamp; other text gives null."""
    return F.when(col.rlike(ISO_TIMESTAMP), F.try_to_timestamp(col))


def dated_timestamp(col: Column) -> Column:
    """Text that starts with a whole date, as a timestamp (midnight without a time); other text gives null."""
    return F.when(col.rlike(ISO_DATE), F.try_to_timestamp(col))


def duck_strip(col: str) -> str:
    """DuckDB expression stripping the same white space as ``strip_space`` from column ``col``."""
    return f"regexp_replace({col}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def duck_first_number(col: str) -> str:
    """DuckDB expression for ``first_number``."""
    return f"try_cast(nullif(regexp_extract({col}, '{NUMBER_PATTERN}', 0), '') AS DOUBLE)"


def float_text(col: Column) -> Column:
    """A double printed in plain decimal form with at least one fractional digit ('4.0', '12.5', '10000000.0').

    Spark's own double-to-text switches to exponent form from 1e7; this keeps
    plain digits for magnitudes below 1e20 and falls back to Spark's form beyond.
    """
    plain = col.cast("string").try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    return F.coalesce(plain, col.cast("string"))
