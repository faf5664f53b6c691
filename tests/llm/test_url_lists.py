"""Test the point-in-time URL list join against a replay of the list history. All hosts and entries are synthetic."""

import random
from datetime import timedelta

import pytest

from reachledger.llm import url_lists
from tests.llm.support import add_conflicting_columns, table
from tests.support import NOON, values

ENTRIES = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp"
TICK = timedelta(microseconds=1)


def day(offset):
    return NOON + timedelta(days=offset)


def judged(spark, captures, entries):
    intervals_df = url_lists.build_validity_intervals(
        add_conflicting_columns(
            table(spark, ENTRIES, entries), "labels", "rank", "start"
        )
    )
    return url_lists.apply_url_lists(
        add_conflicting_columns(table(spark, CAPTURES, captures), "pattern", "blocked"),
        intervals_df,
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("l", "HTTP://user@A.example:80/x/?q#f", "block", None, None),
        *[("l", "a.example/x", " Remove", day(1), None)] * 2,
        ("l", "a.example/x", "remove", day(2), None),
        ("l", "a.example/x", "block", day(2), day(3)),
        ("l", "a.example/x", "allow", day(4), None),
        (None, "*.b.example.", "block", day(1), None),
        (None, "b.example", "block", day(6), day(5)),
        *[
            ("l", None, "block", None, None),
            ("l", "/x", "block", None, None),
            ("l", "c.example", None, None, None),
        ],
    ]
    assert set(
        values(url_lists.build_validity_intervals(table(spark, ENTRIES, entries)))
    ) == {
        ("l", "a.example/x", "block", None, day(1)),
        ("l", "a.example/x", "block", day(2), day(3)),
        ("l", "a.example/x", "allow", day(4), None),
        (None, "b.example", "block", day(1), day(6)),
    }


def test_interval_boundaries_precedence_and_edge_case_captures(spark):
    entries = [
        ("l", "a.example", "block", day(0), day(2)),
        ("m", "a.example/ok", "allow", day(1), None),
    ]
    cases = [
        ("http://a.example", day(0) - TICK, False),
        *[("http://a.example", day(0), True)] * 2,
        ("https://b.example@WWW.A.example.:8/ok", day(1) - TICK, True),
        ("https://www.a.example/ok/page?x", day(1), False),
        ("https://a.example/okay", day(2) - TICK, True),
        ("https://a.example/okay", day(2), False),
        ("https://nota.example/a.example", day(1), False),
        ("https://" + "x." * 20_000 + "a.example" + "/y" * 20_000, day(1), True),
        *[
            (None, day(1), False),
            ("", day(1), False),
            ("http://a.example", None, False),
        ],
    ]
    captures = [(None, url, fetched_at) for url, fetched_at, _ in cases]
    assert (
        values(judged(spark, captures, entries), "url", "fetched_at", "blocked")
        == cases
    )


@pytest.mark.parametrize(
    ("captures", "expected"), [([], []), ([(1, "a.example", NOON)], [False])]
)
def test_empty_tables(spark, captures, expected):
    assert values(judged(spark, captures, []), "blocked") == expected


@pytest.mark.parametrize("plan", ["spark", "without_broadcasts"])
def test_join_matches_replay_of_long_history(request, spark, plan):
    request.getfixturevalue(plan)
    rng = random.Random(0)

    def random_timestamp():
        return NOON + TICK * rng.randrange(
            -(10 ** rng.randrange(5, 16)), 10 ** rng.randrange(5, 16)
        )

    actions = ["block", "allow", "remove"]
    patterns = [
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "w.a.example",
        "w.a.example/x",
    ]
    entries = [
        (
            rng.choice("lm"),
            pattern,
            rng.choice(actions),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for pattern in rng.choices(patterns, [5, 1, 1, 1, 1], k=400)
    ]
    timestamps = [
        *(random_timestamp() for _ in range(400)),
        *(entry[3] for entry in entries[:200]),
    ]
    captures = [
        (page_id, rng.choice(patterns), fetched_at)
        for page_id, fetched_at in enumerate(timestamps)
    ]
    sorted_entries = sorted(entries, key=lambda entry: entry[3])

    def replay(url, as_of):
        state = {
            entry[:2]: entry
            for entry in sorted_entries
            if entry[3] <= as_of and entry[1] in url
        }
        active_rules = [
            entry[:3]
            for entry in state.values()
            if entry[2] != "remove" and (not entry[4] or as_of < entry[4])
        ]
        return min(
            active_rules,
            key=lambda rule: (-patterns.index(rule[1]), rule[2] != "block", rule[0]),
            default=(None,) * 3,
        )

    result_df = judged(spark, captures, entries).orderBy("page_id")
    assert values(result_df, "list_name", "pattern", "action") == [
        replay(url, fetched_at) for _, url, fetched_at in captures
    ]
