"""Test skew-resistant algorithms against brute-force references, with data spread across many partitions."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import spark_partition_id

from reachledger.models import strong_er
from reachledger.operators import content, identity, ordering, pull
from reachledger.operators.components import connected_components
from reachledger.operators.keyed import attach, attach_salted
from reachledger.queries import (
    dashboard,
    dashboard_sql,
    scorecards,
    scorecards_sql,
    spend,
    spend_sql,
)
from reachledger.schemas import COUNT, TEXT, layout
from reachledger.workspace import create_small_df, work_table
from tests.support import (
    assert_same_table,
    make_facts_df,
    final_plan,
    run_sql,
    settings,
    values,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            scorecards.scored_scorecard, scorecards_sql.RANKED_SCORECARD, id="scorecard"
        ),
        pytest.param(dashboard.vw_alerts, dashboard_sql.ALERTS, id="alerts"),
        pytest.param(
            spend.spend_concentration, spend_sql.SPEND_CONCENTRATION, id="concentration"
        ),
        pytest.param(
            spend.capped_budget_plan, spend_sql.CAPPED_BUDGET_PLAN, id="budget"
        ),
    ],
)
def test_rankings_match_sql_across_partitions(spark, awkward_dir, query, statement):
    assert_same_table(
        query(spark, awkward_dir).toArrow(), run_sql(awkward_dir, statement)
    )


def test_running_totals_for_skewed_small_and_null_groups(spark):
    rng = random.Random(1)
    teams = [
        rng.choice(["hot", "hot", None, str(rng.randrange(50))]) for _ in range(2000)
    ]
    rows = [(team, i, rng.randint(-5, 9)) for i, team in enumerate(teams)]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), layout(team=TEXT, id=COUNT, x=COUNT)
    )
    expected = {}
    for team in {row[0] for row in rows}:
        _, ids, amounts = zip(*(row for row in rows if row[0] == team))
        expected |= {
            i: (i, running_total, sum(amounts))
            for i, running_total in zip(ids, accumulate(amounts))
        }
    totals_df = ordering.with_running_totals(df, "team", ["id"], ["x"])
    assert sorted(values(totals_df, "id", "x_running", "x_overall")) == sorted(
        expected.values()
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_joining_back_aggregate_uses_aqe_skew_join(spark, match_nulls):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS payload"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_conf):
        joined_df = attach(
            df, df.groupBy("key").count(), ["key"], match_nulls=match_nulls
        )
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in final_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_identical_rows_and_matches_plain_join(spark, how):
    df = spark.range(0, 90_000, 1, 8).selectExpr("array(id, 0, NULL)[id % 3] AS key")
    lookup_df = spark.range(0, 1000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = attach_salted(df, lookup_df, ["key"], how)
    assert_same_table(joined_df.toArrow(), df.join(lookup_df, "key", how).toArrow())
    sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(sizes) < 0.4 * sum(sizes)


def test_skipped_creators_distributes_skewed_channel_across_partitions(spark):
    roster_exprs = (
        f"'x' AS {name}"
        for name in ("creator_handle", "search_text", "campaign", "channel_id")
    )
    channels = spark.range(0, 90_000, 1, 8).selectExpr(
        *roster_exprs, "id AS subscriber_count"
    )
    recent = spark.range(3).selectExpr(
        "string(id) AS channel_id", "'v' AS video_id", "1 AS recency_rank"
    )
    sizes = values(
        pull.skipped_creators(work_table(channels), recent)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert max(sizes) <= 0.5 * sum(sizes) == 45_000


@pytest.mark.parametrize("creator", ["'network'", "string(NULL)"])
def test_scoring_distributes_skewed_creator_across_partitions(spark, tmp_path, creator):
    fixed = [
        *(f"'x' AS {name}" for name in ("platform", "tier")),
        "9 AS audience_size",
        "9 AS duration_sec",
    ]
    varying = [
        "string(id % 499) AS content_format",
        f"if(id % 5 > 0, {creator}, 'other') AS creator_handle",
    ]
    videos = work_table(
        spark.range(0, 90_000, 1, 8).selectExpr(
            *fixed, *varying, "id % 5 > 0 AS is_strong"
        )
    )
    strong_er.train(videos, str(tmp_path))
    scored = (
        strong_er.score(videos, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert scored.task.value_counts().max() < 0.6 * len(scored) == 54_000
    assert (scored.strong_probability > 0.9).equals(scored.is_strong)


def test_top_videos_with_ties_and_duplicates(spark):
    rng = random.Random(8)
    rows = [
        (str(campaign), str(rng.randrange(num_videos)), rng.randrange(12))
        for campaign, num_videos in enumerate([3, 10, 11, 30, 2000])
        for _ in range(4 * num_videos)
    ]
    max_engagements = defaultdict(dict)
    for campaign, video_id, engagements in sorted(rows):
        max_engagements[campaign][video_id] = engagements
    expected = [
        (campaign, rank, video_id)
        for campaign, videos in max_engagements.items()
        for rank, video_id in enumerate(
            sorted(videos, key=videos.get, reverse=True)[:10], start=1
        )
    ]
    facts = make_facts_df(
        spark,
        [dict(zip(("campaign", "video_id", "total_engagements"), row)) for row in rows],
    )
    assert (
        sorted(values(content.top_videos(facts), "campaign", "video_rank", "video_id"))
        == expected
    )


@pytest.mark.parametrize("shape", ["chain", "scattered", "star", "nothing"])
def test_connected_components(spark, shape):
    rng = random.Random(2)
    nodes = rng.sample(range(200), 200)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "scattered": [tuple(rng.choices(nodes, k=2)) for _ in range(120)],
        "star": [(nodes[0], node) for node in nodes],
        "nothing": [],
    }[shape]
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    actual = connected_components(
        create_small_df(spark, edges, layout(a=COUNT, b=COUNT))
    )
    assert sorted(values(actual)) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        previous, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(previous[j] + (left != right), previous[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_fuzzy_matching_with_many_similar_handles(spark):
    rng = random.Random(3)

    def generate_handle():
        stem = "".join(
            rng.choices("aé𠮷", weights=[6, 2, 1], k=rng.choice([0, 2, 5, 6, 6, 7, 8]))
        )
        return (
            rng.choice([stem, stem.upper(), f"_{stem}.", f"{stem}YT", f"{stem} tt"]),
            stem,
        )

    handles = {
        platform: dict(generate_handle() for _ in range(150))
        for platform in ("YouTube", "TikTok")
    }
    expected = [
        (left, right, edit_distance(a, b))
        for (left, a), (right, b) in product(
            handles["YouTube"].items(), handles["TikTok"].items()
        )
        if a and left != right and edit_distance(a, b) <= (min(len(a), len(b)) >= 6)
    ]
    rows = [
        {"platform": platform, "creator_handle": handle}
        for platform, names in handles.items()
        for handle in names
    ]
    assert len(expected) > 100
    assert sorted(
        values(identity.handle_match_candidates(make_facts_df(spark, rows * 2)))
    ) == sorted(expected)


@pytest.mark.parametrize("hot_rows", [1, 11, 10**6])
def test_breakout_video_medians_for_regular_and_skewed_creators(spark, hot_rows):
    rng = random.Random(4)
    views = defaultdict(list)
    for _ in range(6000):
        creator = rng.choice([0, rng.randrange(400), rng.randrange(400)])
        views[str(creator)].append(
            rng.randint(-3, 10 ** rng.randint(0, 1 + creator % 11))
        )
    rows = [
        {"creator_handle": creator, "video_id": str(video_id), "view_count": count}
        for creator, counts in views.items()
        for video_id, count in enumerate(counts)
    ]
    medians = {
        creator: statistics.median(counts)
        for creator, counts in views.items()
        if len(counts) >= 5
    }
    expected = [
        (creator, str(video_id), median)
        for creator, median in medians.items()
        for video_id, count in enumerate(views[creator])
        if count >= 5 * median > 0
    ]
    actual = content.breakout_videos(make_facts_df(spark, rows), hot_rows=hot_rows)
    assert sorted(
        values(actual, "creator_handle", "video_id", "median_views")
    ) == sorted(expected)
