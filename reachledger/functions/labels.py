"""Labels for videos and creators. Missing values match no condition and fall through to the default label."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, when

from reachledger.functions.conditions import first_match, when_platform
from reachledger.functions.numeric import falls_below, number
from reachledger.rules import (
    DEFAULT_RULES,
    UNCLASSIFIED_FORMAT,
    YOUTUBE,
    Benchmark,
    Rules,
)

# Dashboard labels for video duration, mapped to their exclusive upper bounds in seconds.
DURATION_BUCKETS = {
    "Short (<1 min)": 60,
    "Medium (1-3 min)": 180,
    "Long (3-10 min)": 600,
}
LONGEST_BUCKET = "Deep (10+ min)"

# Dashboard labels for campaign phases, numbered to sort chronologically.
PRE_CAMPAIGN = "1_Pre-Campaign"
MID_CAMPAIGN = "2_Mid-Campaign"
LATE_CAMPAIGN = "3_Late-Campaign"

# Alert levels from most to least severe, with their status emoji. The first two apply when the engagement
# rate falls below the corresponding fraction of the prior rate.
ALERT_LEVELS = {
    "Declining ER (>20% drop)": "🔴",
    "Slight ER Decline": "🟡",
    "Stable": "🟢",
}
DECLINE_SHARE, SLIGHT_DECLINE_SHARE = 0.8, 0.9


def content_format(rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a YouTube video's format by its duration and by keywords anywhere in its title."""
    title = lower("title")
    keyword_cases = [
        (
            title.rlike("|".join(re.escape(keyword.lower()) for keyword in keywords)),
            label,
        )
        for label, keywords in rules.format_keywords.items()
        if keywords
    ]
    is_short = col("duration_sec") < rules.short_video_seconds
    return first_match([(is_short, "Short"), *keyword_cases], UNCLASSIFIED_FORMAT)


def funnel_stage(default_stage: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map the content format to its funnel stage, using ``default_stage`` for unmapped formats."""
    video_format = col("content_format")
    cases = (
        (video_format.isin(*formats), stage)
        for stage, formats in rules.stage_formats.items()
    )
    return first_match(cases, default_stage)


def benchmark_flags(benchmark: Benchmark) -> dict[str, Column]:
    """Build ``er_flag`` and ``reach_flag``, rated Strong, Average or Weak against a platform's benchmarks."""

    def build_flag(
        col_name: str, good_threshold: float, average_threshold: float
    ) -> Column:
        value = number(col_name)
        return (
            when(value >= good_threshold, "Strong")
            .when(value >= average_threshold, "Average")
            .otherwise("Weak")
        )

    return {
        "er_flag": build_flag(
            "engagement_rate", benchmark.good_er, benchmark.average_er
        ),
        "reach_flag": build_flag(
            "view_reach_ratio", benchmark.good_reach, benchmark.average_reach
        ),
    }


def duration_bucket() -> Column:
    """Return the duration bucket label for a video."""
    seconds = col("duration_sec")
    cases = (
        (seconds < upper_bound, label)
        for label, upper_bound in DURATION_BUCKETS.items()
    )
    return first_match(cases, LONGEST_BUCKET)


def overall_performance(rules: Rules = DEFAULT_RULES) -> Column:
    """Combine both benchmark flags into one label. With ``documented_views``, an Average/Weak pair is Mixed."""
    er_flag = col("er_flag")
    reach_flag = col("reach_flag")
    shared_flag = when(er_flag == reach_flag, er_flag)
    return first_match(
        [
            (shared_flag == "Strong", "Top Performer"),
            ((er_flag == "Strong") | (reach_flag == "Strong"), "Strong"),
            (shared_flag == "Average", "Average"),
            (shared_flag == "Weak", "Underperformer"),
        ],
        "Mixed" if rules.documented_views else "Average",
    )


def assign_phase(mid_start: Column, late_start: Column) -> Column:
    """Assign a campaign phase by publish date. The first and last phases are open-ended."""
    date_col = col("published_date")
    return (
        when(date_col < mid_start, PRE_CAMPAIGN)
        .when(date_col < late_start, MID_CAMPAIGN)
        .otherwise(LATE_CAMPAIGN)
    )


def campaign_phase(rules: Rules = DEFAULT_RULES) -> Column:
    """Assign a campaign phase by publish date, using the programme-wide phase boundaries."""
    return assign_phase(lit(rules.mid_campaign_from), lit(rules.late_campaign_from))


def cpe_efficiency(mean_cpe: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a creator's mean cost per engagement as Efficient, Average or Expensive."""
    cases = [
        (mean_cpe <= rules.efficient_cpe, "Efficient"),
        (mean_cpe <= rules.average_cpe, "Average"),
    ]
    return first_match(cases, "Expensive")


def rule_recommendation(
    mean_er: Column, mean_reach: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Recommend Scale if a creator meets both good benchmarks, Optimize for at least average engagement, else Cut."""

    def recommend(benchmark: Benchmark, optimize_threshold: float) -> Column:
        meets_benchmarks = (mean_er >= benchmark.good_er) & (
            mean_reach >= benchmark.good_reach
        )
        return first_match(
            [(meets_benchmarks, "Scale"), (mean_er >= optimize_threshold, "Optimize")],
            "Cut",
        )

    youtube_threshold = (
        rules.documented_youtube_optimize_er
        if rules.documented_views
        else rules.youtube.average_er
    )
    return when_platform(
        YOUTUBE,
        recommend(rules.youtube, youtube_threshold),
        elsewhere=recommend(rules.tiktok, rules.tiktok.average_er),
    )


def alert_status(
    current_er: Column, prior_er: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the alert level for the decline from the prior engagement rate to the current one."""
    declining, slight_decline, stable = (
        f"{emoji} {label}" if rules.documented_views else label
        for label, emoji in ALERT_LEVELS.items()
    )
    return (
        when(falls_below(current_er, DECLINE_SHARE, prior_er), declining)
        .when(falls_below(current_er, SLIGHT_DECLINE_SHARE, prior_er), slight_decline)
        .otherwise(stable)
    )
