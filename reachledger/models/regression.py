"""Per-platform ridge regressions of the log engagement rate.

Both models scan the facts once, aggregate them to sufficient statistics per group, and solve for the exact
minimum. Effects are reported as multipliers of the engagement rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import is_finite
from reachledger.models import ridge
from reachledger.operators.keyed import attach
from reachledger.workspace import materialize


def _with_log_rate(facts: DataFrame) -> DataFrame:
    is_valid = (
        is_finite("engagement_rate")
        & (col("engagement_rate") > 0)
        & all_not_null("content_format")
    )
    return facts.filter(is_valid).withColumn("y", log("engagement_rate"))


def estimate_format_effects(
    facts: DataFrame, direct_limit: int = ridge.MAX_DIRECT_TERMS
) -> DataFrame:
    """Estimate each format's effect on engagement, controlling for creator fixed effects.

    Each creator has an unpenalized intercept. Demeaning within each creator eliminates those intercepts,
    leaving one coefficient per format regardless of the number of creators.
    """
    creator_window = Window.partitionBy("platform", "vector")
    group_stats = materialize(
        _with_log_rate(facts.filter(all_not_null("creator_handle")))
        .groupBy(
            "platform",
            col("creator_handle").alias("vector"),
            col("content_format").alias("term"),
        )
        .agg(count("*").alias("n"), F.sum("y").alias("sum_y"))
        .withColumns(
            {
                "creator_n": F.sum("n").over(creator_window),
                "creator_y": F.sum("sum_y").over(creator_window),
            }
        )
    )
    terms = group_stats.groupBy(*ridge.TERM_KEYS).agg(
        expr("sum(n) AS row_count"),
        expr("sum(n) + 1D AS diagonal"),
        expr("sum(sum_y - n * creator_y / creator_n) AS target"),
    )
    vectors = group_stats.selectExpr(
        "platform", "vector", "-1 / creator_n AS weight", "term", "double(n) AS value"
    )
    return terms.join(
        ridge.solve(terms, vectors, direct_limit), ridge.TERM_KEYS
    ).selectExpr(
        "platform",
        "term AS content_format",
        "row_count",
        "exp(coefficient) AS er_multiplier",
    )


def fit_engagement_regression(
    facts: DataFrame, direct_limit: int = ridge.MAX_DIRECT_TERMS
) -> DataFrame:
    """Jointly fit the effects of tier, format and duration on engagement. The intercept is not penalized."""
    training = _with_log_rate(facts.filter("tier IS NOT NULL AND duration_sec >= 0"))
    group_stats = materialize(
        training.withColumn("x", log1p("duration_sec"))
        .groupBy("platform", "tier", "content_format")
        .agg(
            count("*").alias("n"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            regr_sxx("y", "x").alias("sxx"),
            regr_sxy("y", "x").alias("sxy"),
            regr_syy("y", "x").alias("syy"),
        )
    )
    # Each group is its mean row with weight n. Only duration varies within a group, so only that term needs a correction.
    vectors = group_stats.selectExpr(
        "*",
        "struct(tier, content_format) AS vector",
        "double(n) AS weight",
        """stack(4,
            'intercept', 1D,
            concat('tier=', tier), 1D,
            concat('format=', content_format), 1D,
            'log_duration', mean_x) AS (term, value)""",
    )
    terms = vectors.groupBy(*ridge.TERM_KEYS).agg(
        expr(
            "double(term != 'intercept') + if(term = 'log_duration', sum(sxx), 0) AS diagonal"
        ),
        expr(
            "sum(n * value * mean_y) + if(term = 'log_duration', sum(sxy), 0) AS target"
        ),
    )
    coefficients = ridge.solve(terms, vectors, direct_limit)

    squared_error = "n * pow(mean_y - fitted, 2) + greatest(syy - 2 * slope * sxy + slope * slope * sxx, 0)"
    fit_metrics = (
        attach(vectors, coefficients, ridge.TERM_KEYS, "inner")
        .groupBy(*group_stats.columns)
        .agg(
            expr("sum(value * coefficient) AS fitted"),
            expr("max(if(term = 'log_duration', coefficient, NULL)) AS slope"),
        )
        .groupBy("platform")
        .agg(
            F.sum("n").alias("training_rows"),
            expr(f"sqrt(sum({squared_error}) / sum(n)) AS rmse"),
        )
    )
    return coefficients.join(fit_metrics, "platform").selectExpr(
        "platform", "term", "exp(coefficient) AS er_multiplier", "training_rows", "rmse"
    )
