"""Video pricing, spend concentration and budget reallocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    last,
    lit,
    max_by,
    quote,
    raise_error,
    rint,
    try_divide,
    when,
)

from reachledger.functions import metrics
from reachledger.functions.conditions import when_platform, all_not_null
from reachledger.functions.numeric import number, total
from reachledger.operators.keyed import attach, attach_salted
from reachledger.operators.measures import summarize
from reachledger.operators.ordering import with_running_totals
from reachledger.rules import DEFAULT_RULES, TIKTOK, YOUTUBE, Rules
from reachledger.schemas import CREATOR


def price_from_rate_card(
    tiktok: DataFrame, rules: Rules = DEFAULT_RULES, *, strict: bool = False
) -> DataFrame:
    """Add ``rate_card_spend``, ``rate_card_cpe`` and ``status`` to raw TikTok rows.

    There is no default rate. A row with an unknown tier is flagged and left unpriced or, if ``strict``,
    fails the job with an error that names the tier.
    """
    rate = metrics.tiktok_rate(rules)
    if strict:
        message = concat(
            lit("No TikTok rate for tier "), coalesce(quote("tier"), lit("NULL"))
        )
        tiktok = tiktok.filter(
            when(rate.isNull(), raise_error(message)).otherwise(True)
        )
    return (
        tiktok.withColumn("rate_card_spend", metrics.spend_from_engagements(rate))
        .withColumn(
            "rate_card_cpe",
            when(rate.isNotNull(), metrics.cost_per_engagement("rate_card_spend")),
        )
        .withColumn("status", when(rate.isNull(), "unknown_tier").otherwise("priced"))
    )


def with_contracted_rate(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_usd``: the creator's rate as of the publication date, or null if there is none.

    Joining every video to every amendment would fan out a high-volume creator's rows. Instead, this as-of
    join unions publication and amendment dates into one timeline per creator, forward-fills the rates,
    and equi-joins each video on its date.
    """
    join_keys = [*CREATOR, "published_date"]
    amendments = rates.filter(
        all_not_null("valid_from") & number("rate_usd").isNotNull()
    )
    timeline = (
        facts.select(*join_keys)
        .filter(all_not_null(*join_keys))
        .unionByName(
            amendments.withColumnRenamed("valid_from", "published_date"),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(max_by("rate_usd", "rate_id").alias("rate_usd"))
    )
    fill_window = (
        Window.partitionBy(*CREATOR)
        .orderBy("published_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_rates = timeline.withColumn(
        "rate_usd", last("rate_usd", ignorenulls=True).over(fill_window)
    )
    return attach_salted(
        facts, effective_rates.filter(all_not_null("rate_usd")), join_keys
    )


def contracted_spend(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each creator's modeled spend with effective spend, which uses contracted rates where available."""
    rate = col("rate_usd")
    contracted_cost = when_platform(
        YOUTUBE, metrics.spend_from_views(rate), metrics.spend_from_engagements(rate)
    )
    effective_cost = when(rate.isNull(), col("modeled_spend_usd")).otherwise(
        contracted_cost
    )
    videos = facts.select(
        *CREATOR,
        "published_date",
        "view_count",
        "total_engagements",
        "modeled_spend_usd"
    )
    return summarize(
        with_contracted_rate(videos, rates).withColumn("cost", effective_cost),
        CREATOR,
        "row_count",
        count(rate).alias("contracted_rows"),
        total("modeled_spend_usd", 2).alias("modeled_spend"),
        total("cost", 2).alias("effective_spend"),
    )


def spend_concentration(facts: DataFrame) -> DataFrame:
    """Rank each platform's creators by descending spend, with cumulative shares of spend and engagements."""
    creators = summarize(
        facts.filter(all_not_null("creator_handle")),
        CREATOR,
        "total_spend",
        "total_engagements",
    ).fillna(0)
    ranked = with_running_totals(
        creators.withColumns(
            {"creators": lit(1), "cents": rint(col("total_spend") * 100)}
        ),
        group="platform",
        order=[desc("total_spend"), "creator_handle"],
        amounts=["creators", "cents", "total_engagements"],
    )
    return ranked.selectExpr(
        "platform",
        "creator_handle",
        "total_spend",
        "total_engagements",
        "creators_running AS spend_rank",
        "try_divide(cents_running, cents_overall) AS cumulative_spend_share",
        "try_divide(total_engagements_running, total_engagements_overall) AS cumulative_engagement_share",
    )


def capped_budget_plan(
    scorecard: DataFrame,
    platform: str = TIKTOK,
    tiers: Sequence[str] = ("Nano", "Micro"),
    cap_multiple: float = 10.0,
) -> DataFrame:
    """Reallocate each campaign's Cut spend to its Scale rows in the given platform and tiers, weighted by score.

    Each allocation is capped at ``cap_multiple`` times current spend, and the excess is redistributed to the
    other recipients (water-filling). Recipients are sorted by the order in which they reach their caps. Each
    yields a candidate price per score point by assuming that only the preceding recipients are capped. Every
    candidate is a lower bound, and it is exact when that assumption holds, so the true price is the maximum
    and no iteration is needed.
    """
    recommendation = col("recommendation")
    spend = col("total_spend")
    score = col("performance_score")
    is_cut = recommendation == "Cut"
    is_recipient = (
        (recommendation == "Scale")
        & (col("platform") == platform)
        & col("tier").isin(*tiers)
    )
    allocation_inputs = scorecard.filter((is_cut | is_recipient) & (spend > 0)).select(
        "campaign",
        "creator_handle",
        "platform",
        "tier",
        score,
        spend.alias("current_spend"),
        when(is_cut, spend).otherwise(0.0).alias("pool"),
        when(is_recipient, spend * cap_multiple).otherwise(0.0).alias("cap"),
        when(is_recipient, rint(score * 10)).otherwise(0.0).alias("points"),
        when(is_recipient, try_divide(spend, score)).alias("headroom"),
    )
    recipients = with_running_totals(
        allocation_inputs,
        "campaign",
        ["headroom", "creator_handle", "platform", "tier"],
        ["pool", "cap", "points"],
    ).filter("points > 0")
    candidate_price = expr(
        "(pool_overall - (cap_running - cap)) / (points_overall - (points_running - points))"
    )
    campaign_prices = recipients.groupBy("campaign").agg(
        F.max(candidate_price).alias("price")
    )
    return attach(recipients, campaign_prices, ["campaign"]).selectExpr(
        "campaign",
        "creator_handle",
        "tier",
        "performance_score",
        "current_spend",
        "least(cap, price * points) AS extra_spend",
    )
