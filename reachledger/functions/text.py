"""String parsing helpers for safe casts, strict JSON validation and tag lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    from_json,
    inline,
    json_array_length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType

from reachledger.schemas import COUNT, DATE, NUMBER, TEXT

_NUMERIC_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Matches a pipe and its surrounding spaces. The lookbehind avoids rescanning long runs of spaces.
_TAG_SEPARATOR = r"(?:(?<! ) ++)?\| *+"


def safe_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, giving null for invalid input or NaN.

    Counts may be formatted as whole-number floats such as ``370.0``, which is how DataFrame libraries write
    integer columns with missing values.
    """
    double_sql = f"if({expr} RLIKE r'{_NUMERIC_PATTERN}', double({expr}), NULL)"
    bigint_sql = f"if(contains({expr}, '.'), NULL, try_cast({expr} AS BIGINT))"
    conversions = {
        TEXT: expr,
        NUMBER: double_sql,
        COUNT: f"coalesce({bigint_sql}, if({double_sql} % 1 = 0, try_cast(double({expr}) AS BIGINT), NULL))",
        DATE: f"try_to_date({expr}, 'yyyy-MM-dd')",
    }
    return conversions.get(data_type, f"try_cast({expr} AS {data_type.simpleString()})")


def _parse_wrapped_json(json_col: str, schema: str, allow_nan: bool = False) -> Column:
    """Parse a JSON string column into a struct of ``content`` and ``complete``.

    Spark's parser stops after the first value and returns partial results for malformed input. To detect this,
    the input is wrapped in an object with a trailing sentinel field, ``complete``, which the parser only reaches
    if the JSON is well-formed. ``content`` is null if the value's type does not match ``schema``.
    """
    envelope = concat(lit('{"content":'), json_col, lit(',"complete":true}'))
    options = {**_STRICT_JSON_OPTIONS, "allowNonNumericNumbers": str(allow_nan).lower()}
    return from_json(envelope, f"content {schema}, complete BOOLEAN", options)


def _is_single_json_element(json_col: Column | str, followed_by: int = 0) -> Column:
    """Check that the input parses as one array element. No trailing content is valid in both an array and an object."""
    return (
        json_array_length(concat(lit("["), json_col, lit(",0" * followed_by + "]")))
        == 1 + followed_by
    )


def is_json_object(json_col: str) -> Column:
    """Check whether a string column contains exactly one well-formed JSON object."""
    return (
        col(json_col).rlike(r"^\s*\{")
        & _parse_wrapped_json(json_col, "STRUCT<>")["complete"]
        & _is_single_json_element(json_col)
    )


def parse_json_object_variant(json_col: str) -> Column:
    """Parse a string as a variant if it is exactly one JSON object. This is slower than parsing with a schema."""
    # Check two different suffixes: input that closes the array early cannot have the expected length for both.
    is_single_object = (
        col(json_col).rlike(r"^\s*\{")
        & _is_single_json_element(json_col)
        & _is_single_json_element(json_col, followed_by=1)
    )
    return when(is_single_object, try_parse_json(json_col))


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, *, allow_nan: bool = False
) -> DataFrame:
    """Add ``content`` (the input parsed with ``schema``) and ``complete`` (whether it is exactly one JSON value).

    Both are produced by a single-element generator, because Spark would duplicate a plain expression into every
    downstream filter.
    """
    sanitized_json = (
        regexp_replace(json_col, "NaN|[+-]?(?:Infinity|INF)", "0")
        if allow_nan
        else json_col
    )
    parse_result = struct(
        _parse_wrapped_json(json_col, schema, allow_nan).alias("_parsed"),
        _is_single_json_element(sanitized_json).alias("_alone"),
    )
    parsed_df = df.select("*", inline(array(parse_result)))
    return parsed_df.select(
        *df.columns,
        "_parsed.content",
        F.expr("_parsed.complete AND _alone AS complete"),
    )


def parse_tags(tags: Column | str = "tags") -> Column:
    """Split a ``|``-delimited string into distinct, trimmed, lowercase tags, dropping empty ones."""
    return array_distinct(array_remove(split(trim(lower(tags)), _TAG_SEPARATOR), ""))
