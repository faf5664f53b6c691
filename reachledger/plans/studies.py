"""Report, experiment and ML jobs that save the artifacts needed to evaluate or reproduce their results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reachledger.functions.numeric import number
from reachledger.models import forecast, segments, strong_er, tag_formats
from reachledger.operators import holdout, lift, sketches
from reachledger.plans.output import report_metrics, write_parquet
from reachledger.sources.csv_files import read_export, write_csv
from reachledger.sources.filesystem import published_as


def report_playbook_phases(
    facts: DataFrame, playbooks: DataFrame, output_dir: str
) -> DataFrame:
    """Write the phase report partitioned by campaign, so that each brand can be given only its own data."""
    report_df = lift.playbook_phases(facts, playbooks).withColumn(
        "report", col("campaign")
    )
    sorted_df = report_df.repartition("report").sortWithinPartitions(
        "report", "platform", "campaign_phase"
    )
    path = f"{output_dir}/phase_reports"
    write_csv(sorted_df, path, partition_by=["report"])
    return read_export(facts.sparkSession, path, report_df.schema).drop("report")


def assign_holdouts(roster: DataFrame, output_dir: str, seed: int = 42) -> DataFrame:
    """Randomly assign creators to the holdout arm, and save the assignment with its seed for reproducibility."""
    assignment = holdout.assign_arms(roster, seed).withColumn(
        "seed", lit(seed).cast("long")
    )
    return write_parquet(assignment, f"{output_dir}/assignment").drop("seed")


def measure_holdouts(
    tests: DataFrame, arms: DataFrame, volumes: DataFrame, output_dir: str
) -> DataFrame:
    """Write the incremental branded search ``lift`` of recorded holdout tests, per design and brand."""
    return write_parquet(
        holdout.incremental_search_lift(tests, arms, volumes), f"{output_dir}/lift"
    )


def measure_assignment(
    assignment: DataFrame,
    playbooks: DataFrame,
    volumes: DataFrame,
    output_dir: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Write the ``lift`` for a saved assignment whose holdout creators paused from ``first_day`` to ``last_day``."""
    return measure_holdouts(
        *holdout.build_tests_and_arms(assignment, playbooks, first_day, last_day),
        volumes,
        output_dir,
    )


def estimate_distinct_trend(facts: DataFrame, output_dir: str) -> DataFrame:
    """Write sketches per platform and month, and use them to estimate distinct creator and video counts."""
    sketches_df = write_parquet(
        sketches.monthly_sketches(facts), f"{output_dir}/monthly_sketches"
    )
    return sketches.distinct_estimates(sketches_df)


def forecast_quarter(
    facts: DataFrame,
    output_dir: str,
    first_day: date = date(2025, 4, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Write each creator's ``forecasts`` for a period, and the forecast ``error`` where actuals are available."""
    forecasts_df = write_parquet(
        forecast.forecast_engagement(facts, first_day, last_day),
        f"{output_dir}/forecasts",
    )
    report_metrics(forecast.forecast_error(forecasts_df), f"{output_dir}/error")
    return forecasts_df.drop("baseline_er")


def train_strong_er(
    facts: DataFrame, output_dir: str, test_from: date = date(2025, 3, 1)
) -> DataFrame:
    """Train on videos published before ``test_from``, and save the ``model``, test ``predictions`` and ``error``.

    A saved model may be in use for scoring, so it is never overwritten. Use a new directory to retrain.
    """
    labelled_df = facts.filter(number("engagement_rate").isNotNull()).withColumn(
        "is_strong", col("er_flag") == "Strong"
    )
    is_training = col("published_date") < lit(test_from)
    with published_as(facts.sparkSession, output_dir, "model") as model_dir:
        strong_er.train(labelled_df.filter(is_training), model_dir)
    scored_df = strong_er.score(
        labelled_df.filter(~is_training), f"{output_dir}/model"
    ).select(
        "platform",
        "creator_handle",
        "video_id",
        "published_date",
        "is_strong",
        "strong_probability",
    )
    predictions_df = write_parquet(scored_df, f"{output_dir}/predictions")
    report_metrics(
        strong_er.evaluate_brier_score(predictions_df, labelled_df.filter(is_training)),
        f"{output_dir}/error",
    )
    return predictions_df


def score_strong_er(planned: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score planned videos with a model from ``train_strong_er``, and write the ``scores``."""
    return write_parquet(strong_er.score(planned, model_dir), f"{output_dir}/scores")


def suggest_formats(
    youtube: DataFrame, output_dir: str, test_from: date = date(2025, 3, 17)
) -> DataFrame:
    """Predict formats from tags, and write the ``predictions`` and their ``accuracy`` from ``test_from`` onward."""
    scored_df = tag_formats.predict_formats(
        tag_formats.tagged_videos(youtube, test_from)
    )
    predictions_df = write_parquet(scored_df, f"{output_dir}/predictions")
    report_metrics(
        tag_formats.evaluate_accuracy(predictions_df), f"{output_dir}/accuracy"
    )
    return predictions_df


def segment_creators(facts: DataFrame, output_dir: str, seed: int = 42) -> DataFrame:
    """Cluster creators into five performance segments, and write their ``members``, sizes and ``centres``."""
    members_df = write_parquet(
        segments.segment_creators(facts, seed=seed), f"{output_dir}/members"
    )
    report_metrics(segments.describe_segments(members_df), f"{output_dir}/centres")
    return members_df.drop(*segments.FEATURES)
