"""Validation jobs that quarantine input records that need to be reviewed or refetched."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reachledger.operators.measures import summarize
from reachledger.operators.quality import ACCEPTED, CHECKED_COLUMNS, with_verdicts
from reachledger.operators.responses import failure_reason, with_recovery_flag
from reachledger.plans.output import run_concurrently
from reachledger.rules import TIKTOK, YOUTUBE
from reachledger.schemas import require_columns


def _write_partitioned_by_outcome(
    df: DataFrame, is_accepted: Column, path: str
) -> DataFrame:
    """Write ``outcome=accepted`` and ``outcome=quarantine`` in one pass, and return both as stored."""
    labelled_df = df.withColumn(
        "outcome", when(is_accepted, "accepted").otherwise("quarantine")
    )
    labelled_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("outcome").parquet(path)
    return df.sparkSession.read.schema(labelled_df.schema).parquet(path)


def quarantine_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate API responses and write each as accepted or quarantined, with its body and failure ``reason``.

    Returns the quarantined responses. Those that are not ``recovered`` must be requested again.
    """
    deduped_df = responses.withColumn("reason", failure_reason()).dropDuplicates(
        ["response_id"]
    )
    stored_df = _write_partitioned_by_outcome(
        deduped_df, col("reason").isNull(), f"{output_dir}/responses"
    )
    quarantined_df = stored_df.filter("outcome = 'quarantine'").select(
        "response_id", "endpoint", "request_key", "reason"
    )
    return with_recovery_flag(quarantined_df, stored_df.filter("outcome = 'accepted'"))


def validate_snapshots(
    youtube: DataFrame, tiktok: DataFrame, output_dir: str
) -> DataFrame:
    """Write each raw row unchanged as accepted or quarantined, with its ``verdict``, and return verdict counts.

    If either extract is missing a column required for validation, the job fails before writing anything.
    """
    sources = {YOUTUBE: youtube, TIKTOK: tiktok}
    for platform, extracts in sources.items():
        require_columns(extracts, CHECKED_COLUMNS, f"The {platform} extract")

    def validate(platform: str) -> DataFrame:
        path = f"{output_dir}/{platform.lower()}"
        stored_df = _write_partitioned_by_outcome(
            with_verdicts(sources[platform]), col("verdict") == ACCEPTED, path
        )
        return stored_df.select(
            lit(platform).alias("platform"), "snapshot_ts", "verdict"
        )

    youtube_df, tiktok_df = run_concurrently(
        youtube.sparkSession, {name: partial(validate, name) for name in sources}
    ).values()
    return summarize(
        youtube_df.union(tiktok_df), ["platform", "snapshot_ts", "verdict"], "row_count"
    )
