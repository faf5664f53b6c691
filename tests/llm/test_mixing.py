"""Test that raking meets the target marginals and that sampling follows the calibrated probabilities."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from reachledger.llm import mixing
from tests.llm.support import add_conflicting_columns, documents, table
from tests.support import final_plan, values

DOCS = "doc_id long, text string, source string, lang string, subject string"
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"x": 1, "y": 3},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 6 + ["books", "code", "spam"])
        lang = rng.choice(["en", "en", "en", "de"] if source == "web" else ["en", "de"])
        rows.append(
            (
                doc_id,
                "w " * rng.randrange(60 if source == "books" else 20),
                source,
                lang,
                rng.choice("xy"),
            )
        )
    return table(spark, DOCS, rows)


def compute_token_shares(pdf, dimension, tokens):
    return (tokens.groupby(pdf[dimension]).sum() / tokens.sum()).to_dict()


def test_expected_and_sampled_marginals_match_targets(docs):
    decisions_df = mixing.compute_sampling_decisions(
        docs, col("subject"), mixing.MixConfig(TARGETS)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange hash", final_plan(decisions_df))
    pdf = decisions_df.toArrow().to_pandas()
    assert len(pdf) == 20_000 and pdf.probability.between(0, 1).all()
    assert not pdf[pdf.source == "spam"].probability.any()
    pdf = pdf[pdf.source != "spam"]
    for dimension, target_shares in TARGETS.items():
        target_shares = {
            value: share / sum(target_shares.values())
            for value, share in target_shares.items()
        }
        assert compute_token_shares(
            pdf, dimension, pdf.n_tokens * pdf.probability
        ) == pytest.approx(target_shares, abs=0.002)
        assert compute_token_shares(
            pdf, dimension, pdf.n_tokens * pdf.sampled
        ) == pytest.approx(target_shares, abs=0.025)


@pytest.mark.parametrize("one_task_cells", [0, 100])
def test_weights_match_reference_raking(docs, one_task_cells):
    config = mixing.MixConfig(TARGETS, token_budget=1000, max_sweeps=2)
    cells_pdf = (
        mixing.calibrate_sampling(docs, col("subject"), config, one_task_cells)
        .toArrow()
        .to_pandas()
    )
    fitted_tokens = cells_pdf.tokens.astype(float)
    for _ in range(2):
        for dimension, target_shares in TARGETS.items():
            target_tokens = (
                cells_pdf[dimension].map(target_shares)
                / sum(target_shares.values())
                * 1000
            )
            fitted_tokens *= target_tokens / fitted_tokens.groupby(
                cells_pdf[dimension]
            ).transform("sum")
    assert cells_pdf.probability.tolist() == pytest.approx(
        (fitted_tokens / cells_pdf.tokens).tolist(), abs=1e-9
    )


def test_temperature_flattens_shares_and_rare_value_does_not_shrink_sample(spark):
    rows = [
        (0, "w " * 90_000, "big", "en", "x"),
        (1, "w " * 40_000, "small", "en", "x"),
        (2, "w", "rare", "en", "x"),
    ]
    cells_df = mixing.calibrate_sampling(
        table(spark, DOCS, rows), col("subject"), mixing.MixConfig(temperature=0.5)
    )
    tokens_by_source = {
        source: tokens * prob
        for source, tokens, prob in values(cells_df, "source", "tokens", "probability")
    }
    assert tokens_by_source["big"] / tokens_by_source["small"] == pytest.approx(
        np.sqrt(9 / 4)
    )
    assert sum(tokens_by_source.values()) > 65_000


def test_handles_edge_case_rows(spark, without_broadcasts):
    rows = [
        (1, None, "a", "en", "x"),
        (2, " ", "mute", "en", "x"),
        (None, "w", None, None, None),
    ]
    rows += [(i // 2 + 3, "w\tw", "a", "en", "x") for i in range(40)]
    edge_case_df = add_conflicting_columns(
        table(spark, DOCS, rows), "probability", "sampled", "row", "topic", "n_tokens"
    )
    config = mixing.MixConfig(max_sweeps=5)
    decisions = values(
        mixing.compute_sampling_decisions(edge_case_df, col("subject"), config)
    )
    decisions_by_id = {doc_id: fields for doc_id, *fields in decisions}
    assert (len(decisions), len(set(decisions))) == (43, 23)
    assert decisions_by_id[None][:4] == ["unknown"] * 3 + [1]
    assert (decisions_by_id[1][3], decisions_by_id[2][3:]) == (0, [0, 0.0, False])
    mixed_df = mixing.mix(edge_case_df.repartition(3), col("subject"), config)
    assert mixed_df.columns == edge_case_df.columns
    assert set(values(mixed_df, "doc_id")) == {
        doc_id for doc_id, fields in decisions_by_id.items() if fields[-1]
    }
    assert (
        mixing.mix(edge_case_df.limit(0), mixing.infer_topic_from_keywords()).collect()
        == []
    )


def test_infers_topic_from_keywords(spark):
    texts_df = documents(
        spark, ["MIT License, token", "a PASSWORD", "me@example.com", "plain", None]
    )
    topics = values(
        texts_df.withColumn("topic", mixing.infer_topic_from_keywords()), "topic"
    )
    assert topics == ["legal", "technical", "contact", "general", "general"]


@pytest.mark.parametrize(
    "targets", [{"colour": {"red": 1}}, {"lang": {}}, {"lang": {"en": -1}}]
)
def test_rejects_invalid_targets(targets):
    with pytest.raises(ValueError, match="argets"):
        mixing.MixConfig(targets)
