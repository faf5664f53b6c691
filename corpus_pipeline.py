"""Corpus pipeline: toxicity filtering, deduplication, decontamination, data mixing and tokenization into shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
Every stage except the last returns rows of ``docs`` unchanged, preserving extra columns regardless of name.
Texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from reachledger.llm.decontamination import find_benchmark_matches, drop_contaminated
from reachledger.llm.jaccard_join import drop_near_duplicates
from reachledger.llm.mixing import mix, infer_topic_from_keywords
from reachledger.llm.queries import (
    read_corpus_table,
    tokenize_and_store,
    read_training_labels,
)
from reachledger.llm.toxicity import drop_toxic, train_toxicity
from reachledger.session import build_session
from reachledger.sources.filesystem import exists, published_as
from reachledger.workspace import new_temp_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop toxic rows from ``docs``.

    Classification depends only on the text, so duplicate rows get the same result. Null text is treated as empty.
    """
    model = train_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return drop_toxic(docs, model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null and blank texts never match as duplicates. One row is kept per duplicate id, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Null and empty texts are never flagged. Rows sharing an id are kept or dropped together; null ids are dropped.
    """
    return drop_contaminated(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic.

    A null source or language maps to "unknown", null text has no tokens, and duplicate rows are sampled together.
    """
    return mix(docs, infer_topic_from_keywords())


def tokenized(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards (to the workspace by default) and return each document's location in them.

    Null or empty text encodes to just the end token. Duplicate rows are all written, and null ids are skipped.
    """
    return tokenize_and_store(docs, folder=folder)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
    ("token_ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to ``<stage>/rows`` under ``output_dir`` (a new workspace directory by default),
    which the next stage reads. Token files are written to ``token_ids/shards``. Rerunning with the same
    ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, f"{output_dir}/{name}"):
            with published_as(spark, output_dir, name) as path:
                stage_kwargs = (
                    {"folder": f"{path}/shards"} if stage is tokenized else {}
                )
                stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{path}/rows")
        docs = spark.read.parquet(f"{output_dir}/{name}/rows")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("Usage: corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run(build_session(), *sys.argv[1:]).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
