"""Streaming alerts for creators whose monthly engagement rate fell by more than 20%."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reachledger.functions.conditions import first_match, all_not_null
from reachledger.functions.labels import DECLINE_SHARE
from reachledger.functions.numeric import falls_below
from reachledger.operators.trends import creator_months, with_prior_month
from reachledger.schemas import COUNT, CREATOR, NUMBER, TEXT, layout, prepend_columns
from reachledger.sources.stored_table import StoredTable
from reachledger.streaming.runner import start_foreach_batch, upsert_into

RAISED = "raised"
REVISED = "revised"
WITHDRAWN = "withdrawn"

_CREATOR_MONTH_KEY = (*CREATOR, "period_month")
_ALERT_VALUE_COLUMNS = ("prior_month", "current_er", "prior_er")
_MONTHLY_RATES = layout(
    creator_handle=TEXT, platform=TEXT, period_month=TEXT, period_er=NUMBER
)
_ALERTS = layout(
    creator_handle=TEXT,
    platform=TEXT,
    period_month=TEXT,
    prior_month=TEXT,
    current_er=NUMBER,
    prior_er=NUMBER,
    change=TEXT,
)


def _alert_table(spark: SparkSession, job_dir: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{job_dir}/alerts",
        _ALERTS,
        _CREATOR_MONTH_KEY,
        bucket_by=CREATOR,
        expires=True,
    )


def notification_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the outbox table, with one row per raised or withdrawn event. Senders track the last ``batch`` sent."""
    return StoredTable(
        spark, f"{job_dir}/notifications", prepend_columns(_ALERTS, batch=COUNT)
    )


def open_alerts(
    spark: SparkSession, job_dir: str, before: int | None = None
) -> DataFrame:
    """Return the currently open alerts, or those that were open before a given batch."""
    return _filter_open_alerts(_alert_table(spark, job_dir).read(before))


def _filter_open_alerts(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.filter(col("change") != WITHDRAWN).drop("change")


def detect_engagement_declines(monthly_rates_df: DataFrame) -> DataFrame:
    """Return the months whose engagement rate is more than 20% below the creator's previous active month."""
    return (
        with_prior_month(monthly_rates_df)
        .filter(falls_below(col("period_er"), DECLINE_SHARE, col("prior_er")))
        .selectExpr(
            *_CREATOR_MONTH_KEY,
            "prior_month",
            "round(period_er, 5) AS current_er",
            "round(prior_er, 5) AS prior_er",
        )
    )


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the alerts that differ between two DataFrames, with ``change`` set to raised, revised or withdrawn."""
    old, new = col("old"), col("new")
    joined_df = before.select(
        *_CREATOR_MONTH_KEY, struct(*_ALERT_VALUE_COLUMNS).alias("old")
    ).join(
        after.select(*_CREATOR_MONTH_KEY, struct(*_ALERT_VALUE_COLUMNS).alias("new")),
        list(_CREATOR_MONTH_KEY),
        "full",
    )
    change_type = first_match(
        [(old.isNull(), RAISED), (new.isNull(), WITHDRAWN)], REVISED
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *_CREATOR_MONTH_KEY,
        *(coalesce(new, old)[name].alias(name) for name in _ALERT_VALUE_COLUMNS),
        change_type.alias("change"),
    )


def _apply_batch(job_dir: str, changed_months: DataFrame, batch: int) -> None:
    """Upsert the changed months and recompute their creators' alerts, since late data affects adjacent months.

    Writes are idempotent per batch and each step reads the previous step's committed output, so a replay
    completes an interrupted batch without duplicates. Only the buckets of the batch's creators are read.
    """
    spark = changed_months.sparkSession
    rates_table = StoredTable(
        spark,
        f"{job_dir}/monthly_rates",
        _MONTHLY_RATES,
        _CREATOR_MONTH_KEY,
        bucket_by=CREATOR,
        expires=True,
    )
    upsert_into(rates_table)(changed_months, batch)

    changed_df = rates_table.read_step(batch)
    alert_table = _alert_table(spark, job_dir)
    previous_alerts_df = _filter_open_alerts(
        alert_table.read_matching(changed_df, before=batch)
    )
    current_alerts_df = detect_engagement_declines(
        rates_table.read_matching(changed_df)
    )
    alert_table.add(diff_alerts(previous_alerts_df, current_alerts_df), batch)

    notifications_df = alert_table.read_step(batch).filter(col("change") != REVISED)
    notification_table(spark, job_dir).add(
        notifications_df.withColumn("batch", lit(batch).cast("long")), batch
    )


def start_er_alerts(
    facts: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``open_alerts`` and records notifications as fact rows arrive, however late.

    The state is one sum and count per creator and month, pre-aggregated before the shuffle.
    """
    monthly_rates_df = creator_months(
        facts.filter(all_not_null("creator_handle", "period_month"))
    )
    return start_foreach_batch(
        monthly_rates_df, partial(_apply_batch, job_dir), job_dir, every
    )
