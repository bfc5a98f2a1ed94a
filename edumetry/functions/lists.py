"""Parsing of subject lists written as text, e.g. ``[3, 55, 612, 1408]``.

Accepted: integers, integer-valued floats (``3.0``), quoted integers (``'3'``),
``None`` items (dropped) and one trailing comma. Null, malformed text, a value
that is not a list, or any other item gives an empty list. Repeated items are
kept. All of it is SQL higher-order functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edumetry.functions.columns import strip_space

# One list item: an integer, an integer-valued float, a quoted integer, or None.
ITEM_PATTERN = r"""^\s*([+-]?[0-9]+|[+-]?[0-9]+\.0*|'[+-]?[0-9]+'|"[+-]?[0-9]+"|None)\s*$"""


def parse_subject_list(text: Column) -> Column:
    """``array<int>`` parsed from list text; never null (an empty array when the text is not a valid list)."""
    body = strip_space(text)
    inner = F.regexp_extract(body, r"^\[(.*)\]$", 1)
    parts = F.split(inner, ",")
    # One trailing comma leaves an empty last part; drop it (only when something precedes it).
    last_blank = (F.size(parts) > 1) & (strip_space(F.element_at(parts, -1)) == F.lit(""))
    items = F.when(last_blank, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    valid = F.forall(items, lambda x: x.rlike(ITEM_PATTERN))
    kept = F.filter(items, lambda x: strip_space(x) != F.lit("None"))
    values = F.transform(kept, lambda x: F.regexp_extract(x, r"[+-]?[0-9]+", 0).try_cast("int"))
    empty = F.array().cast("array<int>")
    is_list = body.isNotNull() & body.rlike(r"^\[.*\]$")
    blank_inner = strip_space(inner) == F.lit("")
    parsed = (
        F.when(~is_list | is_list.isNull(), empty)
        .when(blank_inner, empty)
        .when(valid & F.forall(values, lambda v: v.isNotNull()), values)
        .otherwise(empty)
    )
    return parsed


# The same parse in DuckDB SQL, used by the reference queries.
_DUCK_PARTS = r"string_split(regexp_extract(trim({col}), '^\[(.*)\]$', 1), ',')"
_DUCK_ITEMS = (
    "(CASE WHEN len(" + _DUCK_PARTS + ") > 1 AND trim(" + _DUCK_PARTS + "[-1]) = '' "
    "THEN " + _DUCK_PARTS + "[1:-2] ELSE " + _DUCK_PARTS + " END)"
)
_DUCK_ITEM = r"""'\s*([+-]?[0-9]+|[+-]?[0-9]+\.0*|''[+-]?[0-9]+''|"[+-]?[0-9]+"|None)\s*'"""


def subject_list_duckdb(col: str) -> str:
    """DuckDB expression parsing the list text in column ``col`` exactly as ``parse_subject_list``."""
    items = _DUCK_ITEMS.replace("{col}", col)
    return (
        f"(CASE WHEN {col} IS NULL OR NOT regexp_full_match(trim({col}), '\\[.*\\]') THEN []::INTEGER[] "
        f"WHEN trim(regexp_extract(trim({col}), '^\\[(.*)\\]$', 1)) = '' THEN []::INTEGER[] "
        f"WHEN len(list_filter({items}, lambda x: NOT regexp_full_match(x, {_DUCK_ITEM}))) = 0 "
        f"THEN list_transform(list_filter({items}, lambda x: trim(x) <> 'None'), "
        f"lambda x: CAST(regexp_extract(x, '[+-]?[0-9]+', 0) AS INTEGER)) "
        f"ELSE []::INTEGER[] END)"
    )
