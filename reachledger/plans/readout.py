"""Readout job that builds all metrics and tables for the executive review from a single fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reachledger.operators import readout
from reachledger.operators.scorecard import build_scorecard
from reachledger.operators.shared_totals import build_shared_totals
from reachledger.operators.views import dashboard_views
from reachledger.plans.output import export_tables, run_concurrently
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.sources.csv_files import read_export
from reachledger.workspace import materialize


def deliver_readout(
    facts: DataFrame,
    readout_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    scorecard: DataFrame | None = None,
    read_view: Callable[[str], DataFrame] | None = None,
    sources: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite one CSV per readout section in ``readout_dir``, and read the sections back.

    Pass ``scorecard`` or ``read_view`` to reuse a scorecard or views already written for these facts instead of
    recomputing them. ``sources``, an optional lineage table, is written as the ``data_sources`` section.
    """
    spark = facts.sparkSession
    totals, scorecard = run_concurrently(
        spark,
        {
            "totals": lambda: (
                facts
                if read_view
                else build_shared_totals(facts, rules, creator_months=False)
            ),
            "scorecard": lambda: (
                materialize(build_scorecard(facts, rules))
                if scorecard is None
                else scorecard
            ),
        },
    ).values()

    def get_view(name: str) -> DataFrame:
        definition = dashboard_views(rules)[name]
        return definition.sort(
            read_view(name) if read_view else definition.build(totals)
        )

    formats_df = (
        read_view("vw_format_performance")
        if read_view
        else readout.format_results(totals)
    )
    sections = {
        "program_numbers": readout.program_numbers(totals).coalesce(1),
        "top_performers": readout.top_performers(scorecard),
        "tier_comparison": readout.tier_comparison(get_view("vw_tier_analysis")),
        "top_formats": readout.top_formats(formats_df),
        "funnel_distribution": readout.funnel_distribution(get_view("vw_funnel_stage")),
        "budget_reallocation": readout.budget_reallocation(scorecard),
        "cpe_gap": readout.cpe_gap(scorecard),
    }
    if sources is not None:
        sections["data_sources"] = sources.coalesce(1)
    export_tables(spark, sections, readout_dir)
    return {
        name: read_export(spark, f"{readout_dir}/{name}", df.schema)
        for name, df in sections.items()
    }
