"""Helpers for building small test inputs and comparing results."""

import csv
import io
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachledger.schemas import API_RESPONSES, FACTS
from reachledger.workspace import create_small_df

NOON = datetime(2025, 7, 7, 12, tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: StructType, rows: list[dict], **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows, filling omitted columns from ``defaults`` or with null."""
    merged_rows = [{**defaults, **row} for row in rows]
    unknown_columns = {name for row in merged_rows for name in row} - set(schema.names)
    assert not unknown_columns, f"No such columns: {unknown_columns}"
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in merged_rows], schema
    )


def make_facts_df(spark: SparkSession, rows: list[dict], **overrides) -> DataFrame:
    """Build a facts DataFrame whose rows default to a single YouTube creator and campaign."""
    defaults = {
        "platform": "YouTube",
        "campaign": "spring",
        "creator_handle": "ada",
        "tier": "Mid",
        "funnel_stage": "Awareness",
        "er_flag": "Weak",
        "reach_flag": "Weak",
    }
    return make_df(spark, FACTS, rows, **{**defaults, **overrides})


def response(
    number: int,
    endpoint: str,
    key: str | None,
    items: list,
    seconds: float = 0,
    **changes,
) -> dict:
    """Build a mock successful API response, fetched ``seconds`` after ``NOON``."""
    defaults = (
        number,
        endpoint,
        key,
        NOON + timedelta(seconds=seconds),
        200,
        json.dumps({"items": items}),
    )
    return {**dict(zip(API_RESPONSES.names, defaults)), **changes}


def values(rows: DataFrame, *columns: str) -> list:
    """Collect a single named column as a list of values, otherwise a list of tuples, preserving row order."""
    records = [
        tuple(row.values())
        for row in rows.select(*(columns or rows.columns)).toArrow().to_pylist()
    ]
    return [row[0] for row in records] if len(columns) == 1 else records


def read_exported_rows(folder: Path) -> list[dict[str, str]]:
    """Read a CSV export's part files in filename order, as a downstream consumer would."""
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_file_contents(folder: Path) -> dict[str, bytes]:
    """Return the bytes of every data file under ``folder``, to detect whether a job modified any."""
    return {
        str(path): path.read_bytes()
        for path in folder.rglob("[!._]*")
        if path.is_file()
    }


def final_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a 1e-12 tolerance."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, using ``assert_same_table``."""
    assert_same_table(actual.toArrow(), expected.toArrow())
