"""Predict a video's content format from its tags when it cannot be classified from its title.

The classifier is multinomial naive Bayes. The model is a table with one row per tag, so it needs neither
feature hashing nor a vocabulary size limit.
"""

from collections.abc import Sequence
from datetime import date
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    rint,
    size,
    struct,
)

from reachledger.functions.conditions import first_match, all_not_null
from reachledger.functions.numeric import null_to_zero
from reachledger.functions.text import parse_tags
from reachledger.operators.keyed import attach_salted, first_per_key
from reachledger.rules import FORMAT_KEYWORDS, UNCLASSIFIED_FORMAT
from reachledger.workspace import work_table

# Sum log-likelihoods in fixed point (millionths), so near ties do not depend on tag order or partitioning.
_EVIDENCE_UNITS = 1e6


def tagged_videos(
    youtube: DataFrame,
    test_from: date = date(2025, 3, 17),
    formats: Sequence[str] = tuple(FORMAT_KEYWORDS),
) -> DataFrame:
    """Return the latest tagged row for each video, with its ``data_role``: train, test or unlabelled."""
    video_format = col("content_format")
    is_valid = (
        (col("tags") != "")
        & all_not_null("published_date")
        & video_format.isin(UNCLASSIFIED_FORMAT, *formats)
    )
    latest = first_per_key(
        youtube.filter(is_valid),
        ["video_id"],
        [desc("snapshot_ts"), "content_format", "published_date", "tags"],
    )
    data_role = first_match(
        [
            (video_format == UNCLASSIFIED_FORMAT, "unlabelled"),
            (col("published_date") < lit(test_from), "train"),
        ],
        "test",
    )
    return latest.select(
        "video_id", "content_format", data_role.alias("data_role"), "tags"
    )


def predict_formats(videos: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Fit on the training rows of ``tagged_videos`` and add a ``predicted_format`` to every row.

    Out-of-vocabulary tags are ignored. The prediction is null only if the training set is empty.
    """
    videos = work_table(videos.withColumn("tags", parse_tags()))
    training = videos.filter(col("data_role") == "train")
    # Safe to collect: at most one row per format allowed by ``tagged_videos``.
    class_stats = sorted(
        training.groupBy("content_format")
        .agg(count("*"), F.sum(size("tags")))
        .collect()
    )
    if not class_stats:
        return videos.drop("tags").withColumn(
            "predicted_format", lit(None).cast("string")
        )

    counts_by_class = array(
        *(count_if(col("content_format") == label) for label, _, _ in class_stats)
    )
    model = (
        training.withColumn("tag", explode("tags"))
        .groupBy("tag")
        .agg(counts_by_class.alias("uses"))
    )
    vocab_size = max(model.count(), 1)
    class_scores = []
    for index, (label, video_count, tag_count) in enumerate(class_stats):
        log_likelihood = F.log(
            (get("uses", index) + smoothing) / (tag_count + smoothing * vocab_size)
        )
        score = (
            null_to_zero(F.sum(rint(log_likelihood * _EVIDENCE_UNITS)))
            + log(video_count) * _EVIDENCE_UNITS
        )
        class_scores.append(struct(score.alias("evidence"), lit(label).alias("label")))
    return (
        attach_salted(
            videos.withColumn("tag", explode_outer("tags")).drop("tags"), model, ["tag"]
        )
        .groupBy("video_id", "content_format", "data_role")
        .agg(array_max(array(*class_scores))["label"].alias("predicted_format"))
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test set accuracy for the model and a majority-class baseline."""
    return (
        predictions.filter(col("data_role") == "test")
        .groupBy("content_format")
        .agg(
            count("*").alias("videos"),
            expr("count_if(predicted_format = content_format) AS correct"),
        )
        .selectExpr(
            "coalesce(sum(videos), 0) AS test_videos",
            "sum(correct) / sum(videos) AS accuracy",
            "max(videos) / sum(videos) AS baseline_accuracy",
        )
    )
