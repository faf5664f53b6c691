"""Helpers for building conditional expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` case. Null conditions are treated as false."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def lookup_value(
    key_col: str, mapping: Mapping[str, Any], otherwise: Any = None
) -> Column:
    """Look up a string column in a small mapping. Matching is case- and whitespace-sensitive."""
    column = col(key_col)
    return first_match(
        ((column == key, value) for key, value in mapping.items()), otherwise
    )


def when_platform(platform: str, value: Any, elsewhere: Any) -> Column:
    """Return ``value`` for the given platform and ``elsewhere`` for all other rows, including unknown platforms."""
    return when(col("platform") == platform, value).otherwise(elsewhere)
