"""The eight dashboard views over the fact table. The seven summaries can also be built from ``SharedTotals``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide, when

from reachledger.functions import labels, metrics
from reachledger.functions.numeric import mean, round_half_up, round_sum_half_up
from reachledger.operators.keyed import attach, first_per_key
from reachledger.operators.normalize import conform_to_schema
from reachledger.operators.ordering import Order, category_rank, with_sort_position
from reachledger.operators.shared_totals import Facts, SharedTotals, summarize_facts
from reachledger.operators.trends import creator_monthly_trend
from reachledger.rules import DEFAULT_RULES, FUNNEL_STAGES, TIERS, Rules
from reachledger.schemas import CREATOR

FACT_VIEW = "analytics"
CREATOR_KEYS = (*CREATOR, "tier")
FORMAT_KEYS = ("platform", "content_format", "funnel_stage")


def _rows(facts: Facts) -> DataFrame:
    return facts.rows if isinstance(facts, SharedTotals) else facts


def video_metrics(facts: Facts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add cost per view, share rate, duration bucket and overall performance label to each fact row."""
    return conform_to_schema(_rows(facts)).withColumns(
        {
            "cost_per_view": metrics.cost_per_view(),
            "share_rate": metrics.share_rate(),
            "duration_bucket": labels.duration_bucket(),
            "overall_performance": labels.overall_performance(rules),
        }
    )


def best_format(facts: Facts) -> DataFrame:
    """Return the format with the highest mean engagement rate per creator and platform, breaking ties by name."""
    formats_df = (
        _rows(facts)
        .groupBy(*CREATOR, "content_format")
        .agg(mean("engagement_rate").alias("er"))
    )
    top_format_df = first_per_key(formats_df, CREATOR, [desc("er"), "content_format"])
    return top_format_df.selectExpr(*CREATOR, "content_format AS best_format")


def creator_scorecard(facts: Facts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate metrics by creator, platform and tier, and derive labels from the unrounded means."""
    mean_columns = ("mean_cpe", "mean_er", "mean_reach_ratio")
    summary_df = summarize_facts(
        facts,
        CREATOR_KEYS,
        "audience_size",
        "video_count",
        "total_views",
        "total_engagements",
        "avg_er",
        "avg_reach_ratio",
        "total_spend",
        "avg_cpe",
        "avg_wti",
        "pct_strong_er",
        *mean_columns,
    )
    mean_cpe, mean_er, mean_reach_ratio = map(col, mean_columns)
    scorecard_df = summary_df.withColumns(
        {
            "cpe_efficiency": labels.cpe_efficiency(mean_cpe, rules),
            "recommendation": labels.rule_recommendation(
                mean_er, mean_reach_ratio, rules
            ),
        }
    ).drop(*mean_columns)
    if not rules.documented_views:
        return scorecard_df
    columns = scorecard_df.columns
    columns.insert(columns.index("avg_wti") + 1, "best_format")
    return attach(scorecard_df, best_format(facts), CREATOR).select(*columns)


def funnel_stage(facts: Facts) -> DataFrame:
    """Aggregate volume, engagement and cost by funnel stage and platform."""
    return summarize_facts(
        facts,
        ["funnel_stage", "platform"],
        "video_count",
        "total_views",
        "total_engagements",
        "avg_er",
        "total_spend",
        "avg_cpe",
    )


def platform_trend(facts: Facts) -> DataFrame:
    """Aggregate metrics by platform and month. Months without videos are omitted."""
    return summarize_facts(
        facts,
        ["platform", "period_month"],
        "active_creators",
        "video_count",
        "total_views",
        "total_engagements",
        "avg_er",
        "total_spend",
    )


def format_performance(facts: Facts) -> DataFrame:
    """Aggregate engagement, reach, watch time and cost by platform, content format and funnel stage."""
    return summarize_facts(
        facts,
        FORMAT_KEYS,
        "video_count",
        "avg_er",
        "avg_reach_ratio",
        "avg_wti",
        "avg_cpe",
        "pct_strong_er",
    )


def tier_analysis(facts: Facts) -> DataFrame:
    """Aggregate metrics by platform and creator tier, including views per dollar."""
    tier_df = summarize_facts(
        facts,
        ["platform", "tier"],
        "creator_count",
        "video_count",
        "avg_er",
        "avg_reach_ratio",
        "avg_cpe",
        "total_spend",
        "total_views",
        "spend",
    )
    spend = col("spend")
    return tier_df.withColumn(
        "views_per_dollar",
        when(spend > 0, round_half_up(col("total_views") / spend, 2)),
    ).drop(spend)


def incrementality_proxy(facts: Facts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate engagement and reach by campaign phase. This is a pre/post comparison, not an experiment."""
    keys = ["platform", "campaign_phase"]
    return summarize_facts(
        facts,
        keys,
        "video_count",
        "avg_er",
        "avg_reach_ratio",
        "total_views",
        rules=rules,
    )


def alerts(facts: Facts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign an alert status by comparing each creator's monthly engagement rate with their previous active month."""
    current_er = col("period_er")
    prior_er = col("prior_er")
    return (
        creator_monthly_trend(facts)
        .filter(prior_er.isNotNull())
        .select(
            *CREATOR,
            "period_month",
            F.round(current_er, 5).alias("current_er"),
            F.round(prior_er, 5).alias("prior_er"),
            round_sum_half_up(
                try_divide(current_er - prior_er, prior_er) * 100, 1
            ).alias("er_pct_change"),
            labels.alert_status(current_er, prior_er, rules).alias("alert_status"),
        )
    )


def format_order() -> list[Column | str]:
    """Return the sort order for formats: mean engagement rate descending, with the keys as tiebreakers."""
    return [desc("avg_er"), *FORMAT_KEYS]


@dataclass(frozen=True)
class View:
    """A dashboard view's definition and display order."""

    build: Callable[[Facts], DataFrame]
    order: Callable[[], Order] | None = None

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` in the view's display order, if it has one."""
        return df.orderBy(*self.order()) if self.order else df

    def with_positions(self, facts: DataFrame) -> DataFrame:
        """Build the view with its display order in ``sort_position``, for tools that do not preserve row order."""
        df = self.build(facts)
        return with_sort_position(df, self.order()) if self.order else df


def dashboard_views(rules: Rules = DEFAULT_RULES) -> dict[str, View]:
    """Return the view definitions, keyed by the names used to register and export them."""

    def label_rank(column: str, categories: tuple[str, ...]) -> Column:
        return category_rank(column, categories, unknown_first=rules.documented_views)

    return {
        "vw_creator_video_metrics": View(lambda facts: video_metrics(facts, rules)),
        "vw_creator_scorecard": View(
            lambda facts: creator_scorecard(facts, rules),
            lambda: [desc("avg_er"), *CREATOR_KEYS],
        ),
        "vw_funnel_stage": View(
            funnel_stage,
            lambda: [
                label_rank("funnel_stage", FUNNEL_STAGES),
                "platform",
                "funnel_stage",
            ],
        ),
        "vw_platform_trend": View(platform_trend, lambda: ["platform", "period_month"]),
        "vw_format_performance": View(format_performance, format_order),
        "vw_tier_analysis": View(
            tier_analysis, lambda: ["platform", label_rank("tier", TIERS), "tier"]
        ),
        "vw_incrementality_proxy": View(
            lambda facts: incrementality_proxy(facts, rules),
            lambda: ["platform", "campaign_phase"],
        ),
        "vw_alerts": View(
            lambda facts: alerts(facts, rules),
            lambda: ["er_pct_change", *CREATOR, "period_month"],
        ),
    }


def register_views(
    facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Register ``analytics`` and the eight views, each in display order, as temp views, and return the eight.

    Existing temp views are replaced. All views are built first, so an invalid one fails before any is replaced.
    """
    view_dfs = {
        name: view.sort(view.build(facts))
        for name, view in dashboard_views(rules).items()
    }
    for name, df in {FACT_VIEW: conform_to_schema(facts), **view_dfs}.items():
        df.createOrReplaceTempView(name)
    return view_dfs
