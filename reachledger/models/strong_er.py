"""Predict whether a video will reach the Strong engagement benchmark before it is posted.

The model is an additive logistic regression. A video's log-odds are the sum of one effect per stage in
``STAGES``, each keyed by a subset of its features. Stages are fitted sequentially, from general to specific,
each with one damped Newton step on the residuals of the earlier stages. Effects are stored as tables and
joined at scoring time, so the model scales to any number of creators and unseen values contribute zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
)

from reachledger.functions.numeric import null_to_zero
from reachledger.operators.keyed import attach, attach_salted
from reachledger.schemas import NUMBER, prepend_columns
from reachledger.workspace import materialize

STAGES = {
    "tier": ("platform", "tier"),
    "audience": ("platform", "audience_class"),
    "content": ("platform", "content_format", "length_class"),
    "creator": ("platform", "creator_handle"),
}

# Added to each step's Hessian. Equivalent to a few extra videos, it shrinks the effects of rare values.
_DAMPING = 0.75
_MAX_STEP_SIZE = 4.0


def _with_features(videos: DataFrame) -> DataFrame:
    return videos.withColumns(
        {
            "audience_class": floor(log2("audience_size")),
            "length_class": floor(log2("duration_sec")),
            "log_odds": lit(0.0),
        }
    )


def _probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def _apply_stage(df: DataFrame, model_dir: str, stage: str) -> DataFrame:
    keys = STAGES[stage]
    schema = prepend_columns(df.select(*keys).schema, effect=NUMBER)
    effects = df.sparkSession.read.schema(schema).parquet(f"{model_dir}/{stage}")
    # Salt only the creator join: its effects can be too large to broadcast, and videos may be skewed by creator.
    join_fn = attach_salted if "creator_handle" in keys else attach
    joined = join_fn(df, effects, keys, match_nulls=True)
    return joined.withColumn("log_odds", col("log_odds") + null_to_zero("effect")).drop(
        "effect"
    )


def train(videos: DataFrame, model_dir: str) -> None:
    """Fit the model on fact rows with an ``is_strong`` column and save it to ``model_dir``, a new directory."""
    features = sorted({name for keys in STAGES.values() for name in keys})
    group_stats = materialize(
        _with_features(videos)
        .groupBy(*features, "log_odds")
        .agg(count("*").alias("videos"), count_if("is_strong").alias("strong"))
    )
    expected_strong = col("videos") * _probability()
    newton_step = F.sum(col("strong") - expected_strong) / (
        F.sum(expected_strong * (1 - _probability())) + _DAMPING
    )
    # Clip the step: for confidently wrong predictions the Hessian is near zero and a full step would overshoot.
    effect = F.round(
        least(greatest(newton_step, lit(-_MAX_STEP_SIZE)), lit(_MAX_STEP_SIZE)), 6
    )
    for stage, keys in STAGES.items():
        group_stats.groupBy(*keys).agg(effect.alias("effect")).write.parquet(
            f"{model_dir}/{stage}"
        )
        group_stats = _apply_stage(group_stats, model_dir, stage)


def score(videos: DataFrame, model_dir: str) -> DataFrame:
    """Add ``strong_probability`` to planned or published videos, using a saved model."""
    scored = _with_features(videos)
    for stage in STAGES:
        scored = _apply_stage(scored, model_dir, stage)
    return scored.select(*videos.columns, _probability().alias("strong_probability"))


def evaluate_brier_score(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute held-out Brier scores for the model and a baseline that predicts each platform's training base rate."""
    base_rates = training.groupBy("platform").agg(expr("avg(int(is_strong)) AS share"))
    outcomes = scored.groupBy("platform", "is_strong").agg(
        count("*").alias("videos"),
        expr("sum(pow(strong_probability - int(is_strong), 2)) AS error"),
    )
    return outcomes.join(base_rates, "platform", "left").selectExpr(
        "coalesce(sum(videos), 0) AS held_out_videos",
        "sum(error) / sum(videos) AS model_error",
        "sum(videos * pow(coalesce(share, 0.5) - int(is_strong), 2)) / sum(videos) AS baseline_error",
    )
