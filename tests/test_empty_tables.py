"""Test that queries handle empty input tables, as they are before a programme starts."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from reachledger.queries import discover_queries
from reachledger.schemas import TABLES
from reachledger.sources.tables import table_path
from tests.support import make_df


def test_queries_return_empty_or_fixed_rows_or_raise_on_missing_snapshot(
    spark, tmp_path
):
    for name, schema in TABLES.items():
        pq.write_table(
            make_df(spark, schema, []).toArrow(), table_path(str(tmp_path), name)
        )

    def run_query(query):
        try:
            return len(query(spark.newSession(), str(tmp_path)).collect())
        except FileNotFoundError:
            return "no snapshot"

    queries = discover_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(queries, pool.map(run_query, queries.values())))
    assert {name: result for name, result in results.items() if result} == {
        "approx_distinct_trend": 1,
        "budget_reallocation": 1,
        "campaign_model_job": "no snapshot",
        "cpe_gap": 1,
        "executive_readout_job": 3,
        "full_refresh_job": 13,
        "platform_kpis": 2,
        "program_totals": 1,
        "read_latest_snapshot": "no snapshot",
        "report_export_job": 8,
    }
