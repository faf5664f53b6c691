"""Tests for the corpus pipeline: stage chaining, edge-case input, resuming and task retries."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from reachledger.llm import queries, token_files, web_archives
from reachledger.llm.jaccard_join import cluster_by_jaccard
from reachledger.workspace import work_table
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns, table
from tests.support import NOON, values

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir):
    results, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        results[name] = docs = work_table(stage(spark, docs, data_dir))
    return results


def test_each_stage_filters_previous_stage_output(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    results = run_stages(spark, docs, sample_dir)
    non_toxic_ids, deduped_ids, clean_ids, mixed_ids, tokenized_ids = (
        set(values(df, "doc_id")) for df in results.values()
    )
    assert (
        set(values(docs, "doc_id"))
        > non_toxic_ids
        > deduped_ids
        > clean_ids
        > mixed_ids
        == tokenized_ids
    )
    assert non_toxic_ids == set(
        values(
            queries.toxicity_scores(spark, sample_dir).filter("predicted = 0"), "doc_id"
        )
    )
    assert deduped_ids == set(
        values(cluster_by_jaccard(results["toxicity"]), "class_id")
    )
    assert clean_ids == deduped_ids - set(
        values(
            queries.benchmark_contamination(spark, sample_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert 0.4 < len(mixed_ids) / len(clean_ids) < 0.6


def test_handles_edge_case_rows(spark, tiny_dir):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, DOCUMENTS, [*rows * 2, (None, "no id", "en", "web", 5)])
    results = run_stages(
        spark,
        add_conflicting_columns(docs, "score", "kept", "topic", "start", "toxic"),
        tiny_dir,
    )
    assert sorted(values(results["decontamination"], "doc_id", "text")) == list(
        enumerate(EDGE_CASE_TEXTS)
    )
    assert sorted(values(results["token_ids"], "doc_id")) == sorted(
        values(results["mixing"], "doc_id")
    )


def test_empty_input_produces_empty_output(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_corpus_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_and_writes_shards_to_output_dir(
    spark, tiny_dir, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name):
        def pass_through(session, docs, data_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise InterruptedError
            return docs

        return name, pass_through

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first"), make_stage("second"), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    offsets_df = corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    assert calls == ["first", "second", "second"]
    stored_df = token_files.read_token_shards(spark, f"{tmp_path}/token_ids/shards")
    assert (
        sorted(values(stored_df, "doc_id", "start"))
        == sorted(values(offsets_df, "doc_id", "start"))
        != []
    )


@pytest.fixture
def first_attempts_fail(spark, monkeypatch):
    """Fail the first attempt of every ``mapInArrow`` task after it has processed its input and written its files."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_writers_are_idempotent_on_task_retry(
    spark, tmp_path, tokenizer_file, first_attempts_fail
):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "id AS doc_id", "id AS page_id", "'u' AS url", "'w' AS text", "'w' AS html"
    )
    token_files.write_token_shards(
        df, f"{tmp_path}/tokens", tokenizer_file, end_id=2, shards=2
    )
    stored_df = token_files.read_token_shards(spark, f"{tmp_path}/tokens")
    assert sorted(values(stored_df, "doc_id", "start")) == [
        (doc_id, 2 * doc_id) for doc_id in range(200)
    ]
    web_archives.write_archives(df, f"{tmp_path}/archives", NOON)
    assert (
        web_archives.read_index(
            web_archives.find_archives(spark, f"{tmp_path}/archives")
        ).count()
        == 200
    )
