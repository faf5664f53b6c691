"""Reporting jobs that register the dashboard views and export them or the fact table as CSV."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reachledger.operators.normalize import conform_to_schema
from reachledger.operators.shared_totals import Facts, build_shared_totals
from reachledger.operators.views import FACT_VIEW, dashboard_views, register_views
from reachledger.plans.output import run_concurrently, write_counted
from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.schemas import FACTS
from reachledger.sources.csv_files import read_csv_text, read_export
from reachledger.workspace import create_small_df


def export_views(
    facts: DataFrame, export_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Register the eight temp views and overwrite one CSV export per view, in display order.

    Returns the row count of each export. The seven summaries roll up from shared totals, which are computed
    concurrently with the export of the per-video view.
    """
    spark = facts.sparkSession
    definitions = dashboard_views(rules)

    def export_view(name: str, source: Facts) -> int:
        view = definitions[name]
        return write_counted(view.sort(view.build(source)), f"{export_dir}/{name}")

    def export_details() -> dict[str, int]:
        register_views(facts, rules)
        return {
            name: export_view(name, facts)
            for name, view in definitions.items()
            if not view.order
        }

    def export_summaries() -> dict[str, int]:
        totals = build_shared_totals(facts, rules)
        summary_names = (name for name, view in definitions.items() if view.order)
        return run_concurrently(
            spark, {name: partial(export_view, name, totals) for name in summary_names}
        )

    detail_counts, summary_counts = run_concurrently(
        spark, {"details": export_details, "summaries": export_summaries}
    ).values()
    return detail_counts | summary_counts


def write_fact_csv(facts: DataFrame, path: str) -> DataFrame:
    """Export the 26 fact columns as CSV, with NaN and empty strings as null, and read the export back."""
    write_counted(conform_to_schema(facts).replace("", None), path)
    return read_export(facts.sparkSession, path, FACTS)


def export_facts(
    facts: DataFrame, export_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the fact table's CSV export in ``analytics``, register the temp views over it, and return it.

    The export is for downstream dashboards that read files and do their own modelling.
    """
    exported_df = write_fact_csv(facts, f"{export_dir}/{FACT_VIEW}")
    register_views(exported_df, rules)
    return exported_df


def read_view(
    spark: SparkSession, export_dir: str, name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read a view written by ``export_views``. ``rules`` must match those used for the export."""
    schema = (
        dashboard_views(rules)[name].build(create_small_df(spark, [], FACTS)).schema
    )
    return read_export(spark, f"{export_dir}/{name}", schema)


def reconcile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each export's row count, column count and total views from its files. Non-null totals must match."""

    def profile_export(name: str) -> DataFrame:
        df = read_csv_text(spark, f"{export_dir}/{name}")
        views_expr = next(
            (
                column
                for column in ("view_count", "total_views")
                if column in df.columns
            ),
            "NULL",
        )
        return df.selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"sum(bigint({views_expr})) AS total_views",
        )

    profiles = run_concurrently(
        spark, {name: partial(profile_export, name) for name in dashboard_views()}
    )
    return reduce(DataFrame.unionByName, profiles.values())
