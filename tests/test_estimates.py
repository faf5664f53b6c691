"""Test sketches against exact results, regressions against dense least squares, and predictions on held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from reachledger.models import (
    bootstrap,
    forecast,
    regression,
    ridge,
    segments,
    strong_er,
    tag_formats,
    themes,
)
from reachledger.operators import holdout, sketches
from reachledger.plans import studies
from reachledger.queries import content_sql, estimates
from reachledger.schemas import ROSTER, YOUTUBE_EXTRACTS
from reachledger.sources.tables import read_facts, read_table
from tests.support import (
    NOON,
    assert_same_rows,
    read_exported_rows,
    make_facts_df,
    make_df,
    run_sql,
    settings,
    values,
)


@pytest.fixture(scope="module")
def facts(spark, sample_dir):
    return read_facts(spark, sample_dir)


def test_distinct_estimates(spark, awkward_dir):
    exact = run_sql(
        awkward_dir,
        """SELECT ['month', 'platform', '', 'total'][1 + grouping(platform, period_month)], platform, period_month,
                  count(*), count(DISTINCT creator_handle), count(DISTINCT video_id)
           FROM video_facts GROUP BY ROLLUP (platform, period_month)""",
    )
    expected = {
        row[:3]: row[3:] for row in (tuple(row.values()) for row in exact.to_pylist())
    }
    actual = {
        row[:3]: row[3:]
        for row in values(estimates.approx_distinct_trend(spark, awkward_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key][0] == row_count
        assert list(actual[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    df = spark.range(300_000).selectExpr(
        "'TikTok' AS platform",
        "string(id % 3) AS period_month",
        "string(id % 70001) AS creator_handle",
        "string(id) AS video_id",
    )
    baseline, with_duplicates = (
        sketches.distinct_estimates(sketches.monthly_sketches(input_df)).drop(
            "row_count"
        )
        for input_df in (df.coalesce(1), df.union(df).repartition(11))
    )
    assert_same_rows(baseline, with_duplicates)
    assert values(baseline.where("grain = 'total'"))[0][3:] == pytest.approx(
        (70_001, 300_000), rel=0.05
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    exact = run_sql(
        awkward_dir,
        f"""SELECT platform, tier, metric, list(reading) AS readings
            FROM (UNPIVOT video_facts ON {", ".join(sketches.BENCHMARK_METRICS)} INTO NAME metric VALUE reading)
            WHERE NOT isnan(reading) GROUP BY ALL""",
    )
    expected = {
        (r["platform"], r["tier"], r["metric"]): np.array(r["readings"])
        for r in exact.to_pylist()
    }
    for platform, tier, metric, count, *quantiles in values(
        estimates.approx_benchmark_quantiles(spark, awkward_dir)
    ):
        metric_values = expected.pop((platform, tier, metric))
        assert count == len(metric_values)
        for probability, value in zip((0.25, 0.5, 0.75, 0.9), quantiles):
            assert value in metric_values
            assert (metric_values < value).sum() <= (probability + 0.005) * count + 1
            assert (metric_values <= value).sum() >= (probability - 0.005) * count - 1
    assert not expected


def test_frequent_tags_on_sample_data(spark, sample_dir):
    tag_uses = run_sql(
        sample_dir, f"SELECT snapshot_ts, tag FROM ({content_sql.TAG_USES})"
    ).to_pandas()
    shares = tag_uses.groupby("snapshot_ts").tag.value_counts(normalize=True)
    frequent_tags = values(estimates.approx_frequent_tags(spark, sample_dir))
    actual = {
        (snapshot_ts, tag): count / total
        for snapshot_ts, tag, count, total in frequent_tags
    }
    assert (
        set(shares[shares >= 0.005].index)
        <= actual.keys()
        <= set(shares[shares >= 0.004].index)
    )
    assert all(abs(share - shares[key]) <= 0.001 for key, share in actual.items())


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 255 = 1 THEN 'out' ELSE string(id) END AS tags"
    actual = sketches.frequent_tags(
        spark.range(400_000).selectExpr("timestamp_seconds(0) AS snapshot_ts", tag_expr)
    )
    assert values(actual, "tag", "use_estimate", "total_uses") == [
        ("in", pytest.approx(2000, abs=400), 400_000)
    ]


def prepare_regression_rows(facts, *required_columns):
    pdf = (
        facts.toArrow().to_pandas().dropna(subset=["content_format", *required_columns])
    )
    pdf = pdf[np.isfinite(pdf.engagement_rate) & (pdf.engagement_rate > 0)]
    return pdf.assign(y=np.log(pdf.engagement_rate))


def fit_dense_ridge(design, y, penalty_mask):
    matrix = np.vstack(
        [design.to_numpy(float), np.diag(np.array(penalty_mask, dtype=float))]
    )
    return pd.Series(
        np.linalg.lstsq(matrix, np.r_[y, np.zeros(len(penalty_mask))])[0],
        design.columns,
    )


def check_format_effects(facts, actual):
    expected = {}
    for platform, pdf in prepare_regression_rows(facts, "creator_handle").groupby(
        "platform"
    ):
        design = pd.get_dummies(pdf[["creator_handle", "content_format"]])
        effects = fit_dense_ridge(
            design, pdf.y, design.columns.str.startswith("content_format")
        )
        for name, count in pdf.content_format.value_counts().items():
            expected[platform, name] = pytest.approx(
                (count, math.exp(effects[f"content_format_{name}"])), rel=1e-8
            )
    assert {row[:2]: row[2:] for row in values(actual)} == expected


def check_engagement_regression(facts, actual):
    expected = {}
    for platform, pdf in prepare_regression_rows(
        facts.where("duration_sec >= 0"), "tier"
    ).groupby("platform"):
        design = pd.get_dummies(
            pdf[["tier", "content_format"]], prefix=["tier", "format"], prefix_sep="="
        )
        design = design.assign(
            intercept=1, log_duration=np.log1p(pdf.duration_sec)
        ).astype(float)
        coefficients = fit_dense_ridge(design, pdf.y, design.columns != "intercept")
        rmse = math.sqrt(((pdf.y - design @ coefficients) ** 2).mean())
        for term, coefficient in coefficients.items():
            expected[platform, term] = pytest.approx(
                (math.exp(coefficient), len(pdf), rmse), rel=1e-8, abs=1e-9
            )
    assert {row[:2]: row[2:] for row in values(actual)} == expected


def test_regressions_match_dense_ridge_solution(spark, awkward_dir):
    facts = read_facts(spark, awkward_dir)
    check_format_effects(
        facts, estimates.creator_adjusted_format_effects(spark, awkward_dir)
    )
    check_engagement_regression(
        facts, estimates.engagement_regression(spark, awkward_dir)
    )


def test_regressions_above_direct_solver_limit(spark):
    rng = random.Random(6)
    rows = [
        {
            "creator_handle": rng.choice("abcde"),
            "content_format": rng.choice(["Haul", "Review", "Short"]),
            "duration_sec": rng.randrange(900),
            "engagement_rate": rng.choice([rng.random(), rng.random(), 0.0, math.inf]),
        }
        for _ in range(80)
    ]
    facts = make_facts_df(spark, rows)
    check_format_effects(
        facts, regression.estimate_format_effects(facts, direct_limit=2)
    )
    check_engagement_regression(
        facts, regression.fit_engagement_regression(facts, direct_limit=2)
    )


@pytest.mark.parametrize(
    ("target", "limits", "message"),
    [
        ("double('NaN')", (9, 9), "not finite"),
        ("double('NaN')", (0, 9), "not finite"),
        ("id * 1D", (0, 1), "converge"),
    ],
)
def test_ridge_solver_raises_on_nan_or_non_convergence(spark, target, limits, message):
    base_df = spark.range(3).selectExpr("id", "'p' AS platform", "string(id) AS term")
    terms = base_df.selectExpr(
        "platform", "term", "1D + id AS diagonal", f"{target} AS target"
    )
    with pytest.raises(ArithmeticError, match=message):
        ridge.solve(
            terms,
            base_df.selectExpr(
                "platform", "term", "'v' AS vector", "1D AS weight", "1D AS value"
            ),
            *limits,
        )


@pytest.mark.parametrize("shard_size", [100, 100_000])
def test_bootstrap_intervals_match_normal_approximation(facts, shard_size):
    intervals = bootstrap.phase_lift_interval(facts, shard_size=shard_size)
    assert_same_rows(
        intervals,
        bootstrap.phase_lift_interval(facts.repartition(5), shard_size=shard_size),
    )
    pdf = (
        facts.toArrow()
        .to_pandas()
        .dropna(subset=["published_date", "engagement_rate"])
        .fillna({"tier": "?"})
    )
    rates_by_phase = pdf.groupby(
        ["platform", "tier", pdf.published_date >= date(2025, 1, 15)]
    ).engagement_rate
    num_large_groups = 0
    for row in intervals.collect():
        pre, post = (
            rates_by_phase.get_group((row.platform, row.tier or "?", is_post))
            for is_post in (False, True)
        )
        assert row[2:6] == pytest.approx(
            (len(pre), len(post), pre.mean(), post.mean()), rel=1e-12
        )
        if min(len(pre), len(post)) >= 200:
            num_large_groups += 1
            lift = post.mean() - pre.mean()
            std_error = math.hypot(pre.sem(), post.sem())
            assert row[6:] == pytest.approx(
                (lift - 1.96 * std_error, lift + 1.96 * std_error), abs=0.5 * std_error
            )
    assert num_large_groups >= 5


@pytest.mark.parametrize("shard_size", [1, 7, 1000])
def test_resample_size_equals_input_size_for_any_shard_size(spark, shard_size):
    rates = spark.range(40).selectExpr(
        "'p' platform",
        "string(NULL) tier",
        "true is_post",
        "id / 40 rate",
        "id + 1 count",
    )
    sums = bootstrap.compute_resampled_sums(
        rates, resamples=50, seed=1, shard_size=shard_size
    )
    assert (
        values(sums.groupBy("resample").agg(F.sum("rows").alias("rows")), "rows")
        == [820] * 51
    )


def test_bootstrap_requires_two_rows_per_phase(spark):
    pre_date = date(2025, 1, 14)
    post_date = date(2025, 1, 15)
    rows = [
        {"published_date": day, "engagement_rate": rate}
        for day in (pre_date, post_date)
        for rate in (0.25, 0.5)
    ]
    facts = make_facts_df(spark, rows, tier=None).union(
        make_facts_df(spark, rows[1:], tier="Nano")
    )
    assert values(
        bootstrap.phase_lift_interval(facts), "tier", "lift_low", "lift_high"
    ) == [(None, -0.25, 0.25)]


def test_forecast_beats_platform_mean_without_data_leakage(facts, tmp_path):
    forecasts = studies.forecast_quarter(facts, str(tmp_path))
    train = facts.where(
        "published_date < DATE'2025-04-01' AND creator_handle IS NOT NULL"
    )
    baseline = train.toArrow().to_pandas().groupby("platform").engagement_rate.mean()
    held_out = forecasts.toArrow().to_pandas().dropna(subset="actual_er")
    predictions = (held_out.forecast_er, held_out.platform.map(baseline))
    errors = [
        (prediction - held_out.actual_er).abs().mean() for prediction in predictions
    ]
    assert len(held_out) >= 200
    assert errors[0] <= 0.75 * errors[1]
    assert list(
        map(float, read_exported_rows(tmp_path / "error")[0].values())
    ) == pytest.approx([len(held_out), *errors])
    assert_same_rows(
        forecasts.drop("actual_er"),
        forecast.forecast_engagement(train).drop("actual_er", "baseline_er"),
    )


def test_forecasts_are_finite_and_non_negative(spark):
    rows = [
        {"creator_handle": str(rate), "engagement_rate": rate}
        for rate in (-5.0, math.inf, 0.1, math.nan)
    ]
    forecasts = forecast.forecast_engagement(
        make_facts_df(spark, rows, published_date=date(2025, 3, 31))
    )
    assert [0 <= value < math.inf for value in values(forecasts, "forecast_er")] == [
        True
    ] * 3


def test_classifier_beats_platform_base_rate_and_can_be_reloaded(
    spark, facts, tmp_path
):
    predictions = studies.train_strong_er(facts, str(tmp_path))
    pdf = (
        facts.toArrow().to_pandas().dropna(subset=["published_date", "engagement_rate"])
    )
    train = pdf[pdf.published_date < date(2025, 3, 1)]
    base_rates = (train.er_flag == "Strong").groupby(train.platform).mean()
    held_out = predictions.toArrow().to_pandas()
    probabilities = (held_out.strong_probability, held_out.platform.map(base_rates))
    errors = [
        ((probability - held_out.is_strong) ** 2).mean()
        for probability in probabilities
    ]
    assert len(held_out) == len(pdf) - len(train)
    assert errors[0] <= 0.85 * errors[1]
    assert list(
        map(float, read_exported_rows(tmp_path / "error")[0].values())
    ) == pytest.approx([len(held_out), *errors])

    planned = facts.where(
        "published_date >= DATE'2025-03-01' AND engagement_rate IS NOT NULL"
    ).select(
        "platform",
        "creator_handle",
        "tier",
        "content_format",
        "duration_sec",
        "audience_size",
    )
    rescored = strong_er.score(planned, f"{tmp_path}/model")
    assert sorted(values(rescored, "strong_probability")) == sorted(
        held_out.strong_probability
    )
    unseen_df = make_facts_df(
        spark,
        [{"platform": "Elsewhere"}, {"creator_handle": None, "audience_size": -1}],
    )
    assert all(
        0 < p < 1
        for p in values(
            strong_er.score(unseen_df, f"{tmp_path}/model"), "strong_probability"
        )
    )


def test_tags_predict_formats_on_held_out_videos(spark, sample_dir, tmp_path):
    predictions = studies.suggest_formats(
        read_table(spark, sample_dir, "youtube_raw"), str(tmp_path)
    )
    held_out = predictions.where("data_role = 'test'").toArrow().to_pandas()
    accuracy = (held_out.predicted_format == held_out.content_format).mean()
    assert accuracy >= held_out.content_format.value_counts(normalize=True).max() + 0.25
    assert float(
        read_exported_rows(tmp_path / "accuracy")[0]["accuracy"]
    ) == pytest.approx(accuracy)


def test_predicted_format_depends_only_on_tag_set(spark):
    videos = [
        ("Haul", "parcel|gifted"),
        ("Review", "verdict|dupes"),
        ("Review", "verdict"),
        ("Vlog/Other", "GIFTED| parcel"),
        ("Vlog/Other", "never seen"),
        ("Vlog/Other", "|"),
        ("Vlog/Other", ""),
        ("Short", "parcel"),
    ]
    rows = [
        {"video_id": str(i), "content_format": label, "tags": tags}
        for i, (label, tags) in enumerate(videos)
    ]
    youtube = make_df(
        spark, YOUTUBE_EXTRACTS, rows, published_date=date(2025, 1, 1), snapshot_ts=NOON
    )
    predictions = tag_formats.predict_formats(
        tag_formats.tagged_videos(youtube)
    ).orderBy("video_id")
    assert values(predictions, "predicted_format") == [
        "Haul",
        "Review",
        "Review",
        "Haul",
        "Review",
        "Review",
    ]
    untrained = tag_formats.predict_formats(
        tag_formats.tagged_videos(youtube, test_from=date(2020, 1, 1))
    )
    assert values(untrained, "predicted_format") == [None] * 6


def test_segments_are_compact_converged_and_deterministic(facts, tmp_path):
    assignments = studies.segment_creators(facts, f"{tmp_path}/first")
    assert_same_rows(
        assignments,
        studies.segment_creators(facts.repartition(7), f"{tmp_path}/second"),
    )
    keys = list(segments.CREATOR)
    means = (
        facts.toArrow()
        .to_pandas()
        .groupby(keys)[list(segments.FEATURES)]
        .mean()
        .dropna()
    )
    points = (means - means.mean()) / means.std(ddof=0)
    actual = assignments.toArrow().to_pandas().set_index(keys).sort_index()
    assert actual.index.equals(points.index)
    centroids = points.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert actual.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert (actual.centre_distance**2).sum() <= 0.6 * (points.to_numpy() ** 2).sum()
    sizes = {
        int(row["segment"]): int(row["creators"])
        for row in read_exported_rows(tmp_path / "first/centres")
    }
    assert sizes == actual.segment.value_counts().to_dict()


@pytest.mark.parametrize(
    "rates", [[0.1], [0.1, 0.2, 0.3], [0.1, 0.10001, 0.10002, 0.10003, 900.0]]
)
def test_segment_count_matches_distinct_point_count(spark, rates):
    rows = [
        {"creator_handle": str(i), "engagement_rate": rate}
        for i, rate in enumerate([0.1] * 300 + rates)
    ]
    facts = make_facts_df(
        spark, rows, view_reach_ratio=0.1, watch_time_index=0.7, cost_per_engagement=0.3
    )
    actual = segments.segment_creators(facts)
    assert set(values(actual, "segment")) == set(range(len(rates)))
    assert max(values(actual, "centre_distance")) < 1e-9


def test_discovers_topic_and_product_themes_with_lift(spark):
    def make_video(video_id, *fields):
        return dict(
            zip(("creator_handle", "title", "tags", "engagement_rate"), fields),
            video_id=str(video_id),
        )

    rows = [
        make_video(1, "a", "Dew &amp; Co LIP OIL!", "lip oil|vlog|mine", 0.03),
        make_video(2, "b", "My Dew & Co lip-oil 🧴", "Lip Oil|mine", 0.06),
        make_video(3, "c", None, "lip oil|vlog", 0.09),
        make_video(4, "a", "lip oil again, lip oil", None, 0.03),
        make_video(5, "b", "", "vlog", 0.02),
    ]
    stale_rows = [
        make_video(5, "b", "lip oil", "lip oil", 0.9)
        | {"snapshot_ts": NOON - timedelta(weeks=1)}
    ]
    youtube = make_df(
        spark,
        YOUTUBE_EXTRACTS,
        rows * 2 + stale_rows,
        snapshot_ts=NOON,
        brand="Dew & Co",
        view_count=10,
    )
    assert sorted(values(themes.discover_themes(youtube))) == [
        ("lip oil", "product", 4, 3, 3, 3, 40, 0.0525, 1.105),
        ("vlog", "topic", 3, 3, 3, 0, 30, 0.04667, 0.875),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_theme_discovery_handles_null_brand(spark, ansi):
    rows = [{"video_id": name, "creator_handle": name} for name in "abc"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        youtube = make_df(
            spark,
            YOUTUBE_EXTRACTS,
            rows,
            snapshot_ts=NOON,
            title="My toner",
            tags="toner",
        )
        assert values(
            themes.discover_themes(youtube), "theme", "theme_kind", "title_videos"
        ) == [("toner", "topic", 3)]


def test_long_phrases_and_untagged_products_are_found_at_any_corpus_size(spark):
    titles = [
        "Dew no fuss all day gel, tested",
        "I love Dew No-Fuss All Day Gel",
        "Dew no fuss all day gel fails",
    ]
    titles += [
        "Get ready with me for work",
        "Date night: get ready with me",
        "get ready with me",
    ]
    titles += [
        "Dew travel",
        *(f"{number} travel {number + 50}" for number in range(7)),
        "one two three four five six",
    ]
    tags = "travel|one two three four five six"
    rows = [
        {"creator_handle": "abc"[i % 3], "title": title, "video_id": str(i)}
        for i, title in enumerate(titles)
    ]
    youtube = make_df(
        spark, YOUTUBE_EXTRACTS, rows, snapshot_ts=NOON, brand="Dew", tags=tags
    )
    for copies in (1, 100):
        new_id = explode(
            expr(
                f"transform(sequence(1, {copies}), copy -> concat(video_id, '-', copy))"
            )
        )
        actual = themes.discover_themes(youtube.withColumn("video_id", new_id))
        assert sorted(values(actual, "theme", "theme_kind", "title_videos")) == [
            ("get ready with me", "topic", 3 * copies),
            ("no fuss all day gel", "product", 3 * copies),
            ("one two three four five six", "topic", copies),
            ("travel", "topic", 8 * copies),
        ]


def test_stop_words_are_not_themes_but_are_kept_in_product_names(spark):
    templates = [
        "{} on a {}",
        "{} the state of play in {}",
        "{} Dew and {}",
        "{} Dew vitamin a {}",
    ]
    titles = [template.format(i, i + 50) for i, template in enumerate(templates * 3)]
    rows = [
        {"creator_handle": "abc"[i % 3], "title": title, "video_id": str(i)}
        for i, title in enumerate(titles)
    ]
    actual = themes.discover_themes(
        make_df(spark, YOUTUBE_EXTRACTS, rows, snapshot_ts=NOON, brand="Dew")
    )
    assert sorted(values(actual, "theme", "theme_kind")) == [
        ("state of play", "topic"),
        ("vitamin a", "product"),
    ]


def test_theme_discovery_on_sample_data(spark, sample_dir):
    theme_kinds = dict(
        values(
            estimates.title_theme_discovery(spark, sample_dir), "theme", "theme_kind"
        )
    )
    assert theme_kinds["skincare"] == "topic"
    assert "product" in theme_kinds.values()


def test_holdout_assignment_is_unbiased_and_deterministic(spark, tmp_path):
    rows = [
        {"campaign": str(number), "creator_handle": name}
        for number in range(1000)
        for name in "aaaabcde"
    ]
    rows += [
        {"campaign": campaign, "creator_handle": name}
        for campaign in ("pair", None)
        for name in "ab"
    ]
    roster = make_df(spark, ROSTER, rows)
    arms = studies.assign_holdouts(roster, str(tmp_path), seed=9)
    holdout_pdf = arms.where("arm = 'holdout'").toArrow().to_pandas()
    assert holdout_pdf.campaign.value_counts().to_dict() == {
        str(number): 2 for number in range(1000)
    }
    assert holdout_pdf.creator_handle.value_counts().to_dict() == pytest.approx(
        dict.fromkeys("abcde", 400), abs=50
    )
    assert sorted(values(arms.groupBy("campaign_creators").count())) == [
        (2, 2),
        (5, 5000),
    ]
    assert set(values(spark.read.parquet(f"{tmp_path}/assignment"), "seed")) == {9}
    subset_filter = col("campaign") < "3"
    assert_same_rows(
        holdout.assign_arms(roster.where(subset_filter).distinct(), seed=9),
        arms.where(subset_filter),
    )
    assert sorted(values(holdout.assign_arms(roster, seed=10))) != sorted(values(arms))
