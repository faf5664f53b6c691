"""Per-video metrics. Each uses the fact table's column names and returns null when an operand is null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_multiply, when

from reachledger.functions.conditions import lookup_value
from reachledger.functions.numeric import number, round_half_up
from reachledger.rules import DEFAULT_RULES, TIKTOK, Rules

# Reference duration at which the watch time index equals the engagement rate in percent.
_INDEX_SECONDS = 600


def _safe_divide(
    numerator: Column, denominator_col: str, places: int, otherwise: float | None
) -> Column:
    denominator = col(denominator_col)
    return when(
        denominator > 0, round_half_up(numerator / denominator, places)
    ).otherwise(otherwise)


def total_engagements(*, with_shares: bool) -> Column:
    """Sum likes and comments, plus shares on platforms that report them."""
    likes_and_comments = col("like_count") + col("comment_count")
    return (
        likes_and_comments + col("share_count") if with_shares else likes_and_comments
    )


def engagement_rate(audience_col: str = "audience_size") -> Column:
    """Return likes and comments divided by audience size, or 0 if there is no audience."""
    return _safe_divide(
        total_engagements(with_shares=False), audience_col, 5, otherwise=0.0
    )


def reach_ratio(audience_col: str = "audience_size") -> Column:
    """Return views divided by audience size, or 0 if there is no audience."""
    return _safe_divide(col("view_count"), audience_col, 4, otherwise=0.0)


def fallback_reach_ratio(audience_col: str = "audience_size") -> Column:
    """Compute an unrounded reach ratio for extracts that lack the column, treating an audience of 0 as 1."""
    return col("view_count") / when(col(audience_col) == 0, 1).otherwise(
        col(audience_col)
    )


def watch_time_index() -> Column:
    """Compute duration-weighted engagement as a proxy for watch time, which YouTube does not expose."""
    return round_half_up(
        col("duration_sec") / (_INDEX_SECONDS / 100) * number("engagement_rate"), 4
    )


def watch_time_total() -> Column:
    """Compute whole seconds watched across all views, using decimals because truncation is sensitive to float error."""
    watch_through_rate = number("watch_through_rate").try_cast("decimal(18,12)")
    potential_seconds = try_multiply("duration_sec", "view_count").cast("decimal(19,0)")
    return (potential_seconds * watch_through_rate).try_cast("long")


def spend_from_views(rate_per_thousand: Column) -> Column:
    """Compute spend for a video priced per 1,000 views."""
    return round_half_up(col("view_count") / 1000 * rate_per_thousand, 2)


def spend_from_engagements(rate: Column) -> Column:
    """Compute spend for a video priced per engagement."""
    return round_half_up(col("total_engagements") * rate, 2)


def youtube_rate(rules: Rules = DEFAULT_RULES) -> Column:
    """Look up dollars per 1,000 views by tier. Unknown tiers use the default rate."""
    return lookup_value("tier", rules.youtube_rate_card, rules.youtube_default_rate)


def tiktok_rate(rules: Rules = DEFAULT_RULES) -> Column:
    """Look up dollars per engagement by tier. Unknown tiers return null."""
    return lookup_value("tier", rules.tiktok_rate_card)


def cost_per_engagement(spend_col: str = "modeled_spend_usd") -> Column:
    """Return spend per engagement. Videos with no engagements get 0 rather than null, which lowers the mean cost."""
    return _safe_divide(number(spend_col), "total_engagements", 4, otherwise=0.0)


def cost_per_view() -> Column:
    """Return spend per view, or null if there are no views."""
    return _safe_divide(number("modeled_spend_usd"), "view_count", 6, otherwise=None)


def share_rate() -> Column:
    """Return shares per view on TikTok, or null for other platforms and videos with no views."""
    shares = when(col("platform") == TIKTOK, col("share_count"))
    return _safe_divide(shares, "view_count", 5, otherwise=None)
