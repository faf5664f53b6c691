"""Generate a deliberately corrupted copy of the sample tables. All injected edge cases are synthetic."""

import math
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from reachledger.schemas import TABLES
from reachledger.sources.tables import table_path

# Columns that the source systems always populate.
NON_NULL_COLUMNS = {
    "creator_roster": {"creator_handle"},
    "api_responses": {"endpoint", "fetched_at", "response_id"},
    "youtube_raw": {"channel_id", "snapshot_ts", "video_id"},
    "tiktok_raw": {"snapshot_ts"},
    "video_facts": {"er_flag", "funnel_stage", "platform", "reach_flag"},
    "contracted_rates": {"creator_handle", "platform", "rate_id"},
    "brand_search_interest": {"brand", "fetched_at", "week_start"},
    "holdout_arms": {"test_id"},
    "creator_search_volume": {"brand", "fetched_at", "week_start"},
}
# Columns that identify an ingested record, and tables that never contain duplicate rows.
KEY_COLUMNS = {"response_id", "rate_id", "snapshot_ts", "fetched_at", "week_start"}
TABLES_WITHOUT_DUPLICATES = {"contracted_rates"}

EDGE_CASE_VALUES = {
    pa.string(): ["", " ", "Other", 'say "hi",\r\nthen \\ go ', "Ünï 🧴", "ｚ"],
    pa.int64(): [0, -7, 1, 59, 60, 600, 5_000_000_000],
    pa.int32(): [0, 100, 403],
    pa.float64(): [
        math.nan,
        0.0,
        -0.25,
        0.01,
        0.03,
        0.06,
        0.15,
        0.5,
        1.0,
        1.005,
        0.1234567,
        2675.125,
    ],
    pa.date32(): [
        date(2025, 1, 14),
        date(2025, 1, 15),
        date(2025, 3, 1),
        date(1969, 12, 31),
        date(2031, 5, 5),
    ],
}


def _inject_edge_cases(
    rows: list[dict], schema: pa.Schema, non_null_cols: set[str], rng: random.Random
) -> list[dict]:
    # Redeliveries of a response must stay identical, so duplicates are only added after corrupting the rows.
    corrupted_rows = list({tuple(row.values()): dict(row) for row in rows}.values())
    for column in schema:
        if column.name in KEY_COLUMNS or (
            column.name == "brand" and "brand" in non_null_cols
        ):
            continue
        choices = EDGE_CASE_VALUES[column.type] + (
            [] if column.name in non_null_cols else [None] * 4
        )
        for row in rng.sample(corrupted_rows, len(rows) // 15):
            row[column.name] = rng.choice(choices)
        for row in rng.sample(corrupted_rows, len(rows) // 100):
            row[column.name] = rng.choice(rows)[column.name]
    return corrupted_rows


def write_edge_case_tables(source_dir: str, target_dir: str, seed: int = 7) -> None:
    """Write shuffled table copies with nulls, NaN, empty strings, boundary values, reused keys and duplicates."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        if name in NON_NULL_COLUMNS:
            rows = _inject_edge_cases(rows, table.schema, NON_NULL_COLUMNS[name], rng)
            if name not in TABLES_WITHOUT_DUPLICATES:
                rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(target_dir, name)
        )
