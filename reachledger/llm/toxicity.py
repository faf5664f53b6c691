"""Document-level toxicity scoring with a recurrent network trained on a size-limited labelled sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from reachledger.llm.tasks import select_id_and_text, prepare_session, text_ranges
from reachledger.llm.toxicity_model import ToxicityConfig, ToxicityModel, fit
from reachledger.operators.keyed import first_per_key
from reachledger.workspace import work_table


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_label: int = 2000,
    sample_bytes: int = 32 << 20,
    sample_text_bytes: int = 4 << 20,
    settings: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train a classifier on ``labels`` (``doc_id``, ``toxic`` 0 or 1), using document text as the only input.

    Full texts are sampled by id hash, up to ``sample_per_label`` per class and ``sample_bytes`` in total.
    Texts larger than ``sample_text_bytes`` are excluded from training so they do not dominate the byte budget;
    they are still scored in full.

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to toxic, and duplicate
    ids resolve to the text with the lowest hash. Exact and near duplicates count once. If either class has no
    examples, every score is the smoothed fraction of toxic labels, which is 1/3 when there are no labels.
    """
    texts_df = select_id_and_text(docs)
    labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("toxic"))
    )
    matched_df = work_table(
        labels_df.join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    n_toxic, n_labelled = matched_df.agg(count_if("toxic"), count("*")).first()

    order = [xxhash64("doc_id", lit(settings.seed)), "doc_id"]
    toxic, clean = (
        matched_df.filter(cond).orderBy(*order).limit(sample_per_label)
        for cond in ("toxic", "NOT toxic")
    )
    # Interleave the classes so that the byte limit truncates both equally.
    ranked_df = toxic.union(clean).withColumn(
        "turn", row_number().over(Window.partitionBy("toxic").orderBy(*order))
    )
    cumulative_window = Window.orderBy("turn", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates_df = texts_df.fillna({"text": ""}).filter(
        octet_length("text") <= min(sample_text_bytes, sample_bytes)
    )
    sample = (
        first_per_key(
            candidates_df.join(broadcast(ranked_df), "doc_id"),
            ["doc_id"],
            [xxhash64("text")],
        )
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"), F.min("turn").alias("turn"))
        .withColumn("bytes_so_far", F.sum(octet_length("text")).over(cumulative_window))
        .filter(col("bytes_so_far") <= sample_bytes)
        .toArrow()
    )
    prevalence = (n_toxic + 1) / (n_labelled + 3)
    return fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        prevalence,
        settings,
    )


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    prepare_session(docs.sparkSession)
    bc_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            bc_model.value.score(texts[rows])
                            for rows in text_ranges(texts)
                        ),
                    ]
                )
            )

    return toxicity(col("text").cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row, including null and duplicate ids, without a shuffle.

    Texts are never truncated, and each score is the maximum over the text's sliding windows.
    Null texts are treated as empty. Other columns are ignored, and empty input produces no rows.
    """
    return docs.select("doc_id", _toxicity_score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_toxicity_score(docs, model) < threshold)
