"""Mapping each platform's raw rows to the shared fact table. Every step is a projection; nothing shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructField, StructType

from reachledger.functions import labels, metrics
from reachledger.functions.dates import period_month
from reachledger.rules import DEFAULT_RULES, TIKTOK, DEFAULT_STAGES, YOUTUBE, Rules
from reachledger.schemas import FACTS, NUMBER

# Raw columns required to compute derived columns. Any other missing column is filled with nulls.
_COMMON_INPUTS = ("published_date", "content_format", "engagement_rate")
YOUTUBE_INPUTS = (
    *_COMMON_INPUTS,
    "subscriber_count",
    "tier",
    "view_count",
    "like_count",
    "comment_count",
)
TIKTOK_INPUTS = (
    *_COMMON_INPUTS,
    "follower_count",
    "view_follower_ratio",
    "tiktok_handle",
    "duration_sec",
)


def conform_to_schema(
    df: DataFrame, schema: StructType = FACTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then the ``schema`` columns cast to their types. Missing columns and NaN become null."""
    input_cols = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        cast_expr = f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
        return f"nanvl({cast_expr}, NULL)" if field.dataType == NUMBER else cast_expr

    return df.selectExpr(
        *keep, *(f"{build_cast_expr(field)} AS {field.name}" for field in schema)
    )


def normalize_youtube(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Map YouTube rows to the fact schema. The platform reports no prices, so spend is modeled from the rate card.

    Reach is derived from the counts only for legacy extracts, which have no reach column.
    """
    if "view_reach_ratio" not in raw.columns:
        raw = raw.withColumn(
            "view_reach_ratio", metrics.fallback_reach_ratio("subscriber_count")
        )
    facts = raw.withColumns(
        {
            "platform": lit(YOUTUBE),
            "audience_size": col("subscriber_count"),
            "period_month": period_month(),
            "funnel_stage": labels.funnel_stage(DEFAULT_STAGES[YOUTUBE], rules),
            "total_engagements": metrics.total_engagements(with_shares=False),
            "modeled_spend_usd": metrics.spend_from_views(metrics.youtube_rate(rules)),
            **labels.benchmark_flags(rules.youtube),
        }
    )
    return conform_to_schema(
        facts.withColumn("cost_per_engagement", metrics.cost_per_engagement()),
        keep=keep,
    )


def normalize_tiktok(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Map TikTok rows to the fact schema, keeping the source spend and engagement rate, which includes shares.

    TikTok videos have no titles, so one is built from the content format and the account handle.
    """
    facts = raw.withColumns(
        {
            "platform": lit(TIKTOK),
            "audience_size": col("follower_count"),
            "view_reach_ratio": col("view_follower_ratio"),
            "title": concat("content_format", lit(" · "), "tiktok_handle"),
            "period_month": period_month(),
            "funnel_stage": labels.funnel_stage(DEFAULT_STAGES[TIKTOK], rules),
            "watch_time_index": metrics.watch_time_index(),
        }
    )
    return conform_to_schema(
        facts.withColumns(labels.benchmark_flags(rules.tiktok)), keep=keep
    )


def build_facts(
    youtube: DataFrame,
    tiktok: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize and union both platforms, in batch or streaming mode. Nothing is filtered or deduplicated."""
    return normalize_youtube(youtube, rules, keep).unionByName(
        normalize_tiktok(tiktok, rules, keep)
    )
