"""Run the corpus operators with production settings on a directory of tables. Each query takes ``(spark, data_dir)``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha1

from reachledger.llm import (
    decontamination,
    language_model,
    mixing,
    token_files,
    toxicity,
    web_archives,
    wrappers,
)
from reachledger.llm.jaccard_join import cluster_by_jaccard
from reachledger.llm.subspace_join import cluster_embeddings
from reachledger.sources.tables import table_path
from reachledger.workspace import new_temp_path, work_table

END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for evaluating the classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)


def tokenize_and_store(
    docs: DataFrame, tokenizer_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write token shards (to the workspace by default) and return per-document metadata read back from them.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = folder or new_temp_path(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_shards(docs, folder, tokenizer_file, END_OF_DOCUMENT)
    stored_tokens = token_files.read_token_shards(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and return metadata for each payload, read back from the ZIP files with range reads."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = web_archives.write_archives(
        pages, new_temp_path(spark, "archives"), datetime.now(UTC)
    )
    records = web_archives.read_records(web_archives.read_index(archives))
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    metadata = records.withColumns(payload_cols).select(
        "page_id", *payload_cols, "record_type", "record_id", "refers_to_record"
    )
    resolved = web_archives.resolve_revisits(work_table(metadata), list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the token shards and a checksum of its token ids."""
    return tokenize_and_store(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision in a mix that rebalances sources, languages and topics."""
    return mixing.compute_sampling_decisions(
        read_corpus_table(spark, data_dir, "documents"),
        mixing.infer_topic_from_keywords(),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using wrappers induced from the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = wrappers.extract_main_text(pages, wrappers.induce_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.statistics.n_tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component and link count, using a cosine similarity threshold of 0.93 within each label."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
