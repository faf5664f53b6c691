"""DuckDB SQL fragments for exact fixed-point arithmetic, using 128-bit integers scaled by 10^9."""

SCALE_FACTOR = 10**9


def units(expr: str) -> str:
    """Convert a double to a scaled integer via its shortest decimal representation; NaN becomes null."""
    return f"CAST(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(27, 9)) * {SCALE_FACTOR} AS HUGEINT)"


def number(expr: str) -> str:
    """Replace NaN with null in a double expression."""
    return f"if(isnan({expr}), NULL, {expr})"


def quotient(dividend: str, divisor: str | int, decimals: int) -> str:
    """Divide two integers, rounding half away from zero; a zero divisor yields null."""
    truncated = (
        f"(({dividend})::HUGEINT * {10 ** (decimals + 1)} // nullif({divisor}, 0))"
    )
    return f"(round({truncated}, -1)::DOUBLE / 1e{decimals + 1})"


def total(expr: str, decimals: int) -> str:
    """Return SQL for the rounded sum of a double column."""
    return quotient(f"sum({units(expr)})", SCALE_FACTOR, decimals)


def mean(expr: str, decimals: int) -> str:
    """Return SQL for the rounded mean of a double column."""
    return quotient(
        f"sum({units(expr)})",
        f"count({units(expr)})::HUGEINT * {SCALE_FACTOR}",
        decimals,
    )


def compare_mean(expr: str, operator: str, threshold: float | str) -> str:
    """Compare the unrounded mean of a double column with a threshold."""
    return f"(sum({units(expr)}) {operator} count({units(expr)}) * {units(str(threshold))})"


TOTAL_VIEWS = "sum(view_count)::BIGINT AS total_views"
TOTAL_ENGAGEMENTS = "sum(total_engagements)::BIGINT AS total_engagements"
VIDEO_COUNT = "count(DISTINCT video_id) AS video_count"
TOTAL_SPEND = f"{total('modeled_spend_usd', 2)} AS total_spend"
AVG_ER = f"{mean('engagement_rate', 5)} AS avg_er"
AVG_REACH = f"{mean('view_reach_ratio', 4)} AS avg_reach_ratio"
AVG_CPE = f"{mean('cost_per_engagement', 4)} AS avg_cpe"
AVG_WTI = f"{mean('watch_time_index', 3)} AS avg_wti"
PCT_STRONG = (
    quotient("100 * count(*) FILTER (er_flag = 'Strong')", "count(*)", 1)
    + " AS pct_strong_er"
)
