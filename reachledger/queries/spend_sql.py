"""DuckDB SQL for the spend queries."""

from reachledger.queries.exact_sql import SCALE_FACTOR, number, quotient, total, units
from reachledger.queries.scorecards_sql import SCORECARD

RATE_CARD_SPEND = f"""
SELECT snapshot_ts, creator_handle, video_id, tier, total_engagements,
       {quotient("total_engagements * mills", 1000, 2)} AS rate_card_spend,
       CASE WHEN mills IS NULL THEN NULL
            WHEN total_engagements > 0
              THEN {quotient(units("rate_card_spend"), f"total_engagements::HUGEINT * {SCALE_FACTOR}", 4)}
            ELSE 0 END AS rate_card_cpe,
       if(mills IS NULL, 'unknown_tier', 'priced') AS status
FROM tiktok_raw
LEFT JOIN (VALUES ('Mega', 42), ('Macro', 31), ('Mid', 22), ('Micro', 16), ('Nano', 11)) AS card (tier, mills)
USING (tier)"""

CONTRACTED_SPEND = f"""
WITH rates AS (
    SELECT creator_handle, platform, valid_from, arg_max({units("rate_usd")}, rate_id) AS rate
    FROM contracted_rates WHERE valid_from IS NOT NULL AND {number("rate_usd")} IS NOT NULL GROUP BY 1, 2, 3),
costs AS (
    SELECT facts.creator_handle, facts.platform, rate, modeled_spend_usd,
           CASE WHEN rate IS NULL THEN modeled_spend_usd
                WHEN facts.platform = 'YouTube' THEN {quotient("view_count * rate", 1000 * SCALE_FACTOR, 2)}
                ELSE {quotient("total_engagements * rate", SCALE_FACTOR, 2)} END AS price
    FROM video_facts facts ASOF LEFT JOIN rates
      ON facts.creator_handle = rates.creator_handle AND facts.platform = rates.platform
     AND facts.published_date >= rates.valid_from)
SELECT creator_handle, platform, count(*) AS row_count, count(rate) AS contracted_rows,
       {total("modeled_spend_usd", 2)} AS modeled_spend, {total("price", 2)} AS effective_spend
FROM costs GROUP BY 1, 2"""

SPEND_CONCENTRATION = f"""
SELECT *, row_number() OVER ranked AS spend_rank,
       sum({units("total_spend")}) OVER ranked / nullif(sum({units("total_spend")}) OVER whole, 0)
         AS cumulative_spend_share,
       sum(total_engagements) OVER ranked / nullif(sum(total_engagements) OVER whole, 0)
         AS cumulative_engagement_share
FROM (SELECT platform, creator_handle, coalesce({total("modeled_spend_usd", 2)}, 0) AS total_spend,
             coalesce(sum(total_engagements), 0)::BIGINT AS total_engagements
      FROM video_facts WHERE creator_handle IS NOT NULL GROUP BY 1, 2)
WINDOW whole AS (PARTITION BY platform),
       ranked AS (PARTITION BY platform ORDER BY total_spend DESC, creator_handle)"""

# A recipient is capped if the pool covers all allocations at that recipient's cap-to-score ratio.
CAPPED_BUDGET_PLAN = f"""
WITH scorecard AS (
    SELECT * REPLACE (spend AS total_spend)
    FROM ({SCORECARD})
    JOIN (SELECT creator_handle, platform, tier, campaign, sum({units("modeled_spend_usd")}) / {SCALE_FACTOR} AS spend
          FROM video_facts GROUP BY ALL) USING (creator_handle, platform, tier, campaign)),
pools AS (
    SELECT campaign, coalesce(sum(greatest(total_spend, 0)) FILTER (recommendation = 'Cut'), 0) AS pool
    FROM scorecard GROUP BY 1),
recipients AS (
    SELECT campaign, creator_handle, tier, performance_score, total_spend, 10 * total_spend AS cap, pool
    FROM scorecard JOIN pools USING (campaign)
    WHERE platform = 'TikTok' AND tier IN ('Nano', 'Micro') AND performance_score >= 70 AND total_spend > 0),
judged AS (
    SELECT *, pool >= (SELECT sum(least(other.cap, own.cap / own.performance_score * other.performance_score))
                       FROM recipients other WHERE other.campaign = own.campaign) AS capped
    FROM recipients own)
SELECT campaign, creator_handle, tier, performance_score, total_spend AS current_spend,
       if(capped, cap, performance_score * (pool - sum(if(capped, cap, 0)) OVER together)
                       / sum(if(capped, 0, performance_score)) OVER together) AS extra_spend
FROM judged WINDOW together AS (PARTITION BY campaign)"""
