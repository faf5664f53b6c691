"""Test the toxicity model's gradients, long-text coverage and held-out accuracy. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reachledger.llm import queries, recurrent, toxicity, toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    random_words,
    table,
)
from tests.support import values

INSULTS = ["grubwort", "grubling", "grubface", "grubbert", "snarf"]
LABELS = "doc_id long, toxic int"


def make_toxic_text(rng, num_words):
    words = random_words(rng, num_words) + rng.choices(INSULTS, k=3 + num_words // 50)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    is_toxic = np.arange(400) % 5 == 0
    sizes = [rng.randrange(10, 400) for _ in is_toxic]
    texts = [
        make_toxic_text(rng, size) if label else " ".join(random_words(rng, size))
        for label, size in zip(is_toxic, sizes)
    ]
    return toxicity_model.fit(pa.array(texts), is_toxic, prevalence=0.2)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in recurrent.init_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(20, 3))
    tokens = np.arange(20).reshape(5, 4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 0]
    d_outputs = rng.normal(size=4)
    _, trace = recurrent.forward(weights, vectors, tokens, mask, traced=True)
    gradients, d_inputs = recurrent.backward(weights, trace, d_outputs)
    for tensor, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (vectors, d_inputs),
    ]:
        for i in range(tensor.size):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                tensor.flat[i] += step
                losses.append(
                    recurrent.forward(weights, vectors, tokens, mask)[0] @ d_outputs
                )
            assert gradient.flat[i] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


@pytest.mark.parametrize("size", [0, 1, 7, 8, 9, 13, 14, 100])
def test_sliding_windows_cover_every_word(size):
    windows = toxicity_model.build_sliding_windows(
        np.array([3, 3 + size]), window=8, stride=5
    )
    covered = {
        start + offset
        for start, length in zip(windows.starts, windows.lengths)
        for offset in range(length)
    }
    assert covered == set(range(3, 3 + size))
    assert len(windows.starts) >= 1 and (np.diff(windows.starts) <= 5).all()


def test_detects_toxic_passage_anywhere_in_long_text(model):
    rng = random.Random(1)
    clean_words = random_words(rng, 60_000)
    passage = make_toxic_text(rng, 20)
    toxic_texts = [
        " ".join([*clean_words[:offset], passage, *clean_words[offset:]])
        for offset in (0, 31_337, 60_000)
    ]
    assert (
        model.score(pa.array([" ".join(clean_words), *toxic_texts])) >= 0.5
    ).tolist() == [False, True, True, True]


def test_character_features_detect_unseen_spellings(model):
    assert (
        model.score(pa.array(["bade GRUBWORTS, fifi xgrubling gogo grubfaced!"]))[0]
        >= 0.5
    )


def test_edge_case_scores_are_independent_of_batching(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(9, make_toxic_text(random.Random(2), 30))] * 2,
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "score"
    )
    scored_rows = values(toxicity.score_toxicity(docs_df.coalesce(1), model))
    assert scored_rows == [
        (doc_id, pytest.approx(model.score(pa.array([text], pa.string()))[0], rel=1e-4))
        for doc_id, text in rows
    ]
    assert scored_rows[0][1] == scored_rows[1][1] and 0 < scored_rows[0][1] < 0.5
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert (non_toxic_df.columns, values(non_toxic_df, "doc_id")) == (
        docs_df.columns,
        [doc_id for doc_id, _ in rows[:-2]],
    )
    assert toxicity.score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 3),
        ([(0, 0), (1, None), (None, 1), (77, 1)], 1 / 4),
        ([(0, 0), (0, 1), (1, 1)], 3 / 5),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, ["bade", None])
    trained_model = toxicity.train_toxicity(
        add_conflicting_columns(docs_df, "toxic", "turn"), table(spark, LABELS, labels)
    )
    assert values(
        toxicity.score_toxicity(docs_df, trained_model), "score"
    ) == pytest.approx([score] * 2)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, is_toxic, *_: (len(texts), is_toxic.sum())
    )
    docs_df = documents(spark, (f"{i:010d}" for i in range(100)))
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 20) AS toxic")
    assert toxicity.train_toxicity(docs_df, labels_df, sample_per_label=30) == (50, 20)
    assert toxicity.train_toxicity(docs_df, labels_df, sample_bytes=105) == (10, 5)


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = (
        scores_df.join(queries.read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert eval_pdf[eval_pdf.predicted == 1].toxic.mean() >= 0.95
    assert eval_pdf[eval_pdf.toxic == 1].predicted.mean() >= 0.9


def test_long_texts_and_duplicate_ids_do_not_dominate_training_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *_: texts.to_pylist())
    rows = [
        (doc_id, f"text {doc_id} " * (1 if doc_id % 3 == 0 else 500))
        for doc_id in range(30)
    ]
    docs_df = table(
        spark,
        "doc_id long, text string",
        [*rows, *((30, f"version {i}") for i in range(500))],
    )
    labels_df = table(
        spark, "doc_id long, toxic int", [(doc_id, doc_id % 2) for doc_id in range(31)]
    )
    version, *texts = sorted(
        toxicity.train_toxicity(
            docs_df, labels_df, sample_bytes=5000, sample_text_bytes=1000
        )
    )[::-1]
    assert version.startswith("version")
    assert set(texts) == {text for _, text in rows[::3]}
