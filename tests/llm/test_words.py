"""Test the batching helpers and compare the vectorized word splitters with pure Python references."""

import re
import unicodedata
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reachledger.llm import tasks, words
from reachledger.llm.links import least_reachable
from tests.llm.support import EDGE_CASE_TEXTS, find_connected_components

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


def to_word_lists(spans: words.WordSpans) -> list[list[str]]:
    all_words = [
        spans.data[start : start + size].tobytes().decode()
        for start, size in zip(spans.starts, spans.lengths)
    ]
    return [all_words[start:stop] for start, stop in pairwise(spans.bounds)]


@fast_settings
@given(st.lists(st.none() | st.text() | st.text("aB é\n-’")))
@example(EDGE_CASE_TEXTS)
def test_word_splitters_match_python_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(words.split_on_whitespace(array)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    runs_per_text = (
        groupby(text or "", lambda c: unicodedata.category(c)[0] in "LMN")
        for text in pc.utf8_lower(array).tolist()
    )
    assert to_word_lists(words.split_normalized_words(array)) == [
        ["".join(run) for is_word, run in runs if is_word] for runs in runs_per_text
    ]


def test_word_hashes_use_every_byte_and_ignore_word_position():
    variants = ["x" * size for size in range(1, 40)] + [
        "x" * i + "y" + "x" * (39 - i) for i in range(40)
    ]
    variants += ["a", "a\x00", "12345678abcdefghABCDEFGH", "12345678ABCDEFGHabcdefgh"]
    forward_hashes, reversed_hashes = (
        words.split_on_whitespace(pa.array([" ".join(word_list)])).hashes()
        for word_list in (variants, variants[::-1])
    )
    assert len(set(forward_hashes)) == len(variants)
    assert forward_hashes.tolist() == reversed_hashes.tolist()[::-1]


def test_batch_splitting_preserves_whole_texts_and_order():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 30, "", "cc", "dddddddd"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in tasks.split_text_batches([batch, batch[:0]], 10)
    ]
    assert chunks == [["aaaa", None, "b" * 30], ["", "cc", "dddddddd"]]


def test_consecutive_groups_span_batch_boundaries():
    batch = pa.record_batch({"key": [1, 1, 2, 2, 2, 3]})
    groups = tasks.consecutive_groups(
        [batch[:3], batch[3:3], batch[3:4], batch[4:]], ["key"]
    )
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2, 2], [3]]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=40))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(least_reachable(25, left, right))
    ) == find_connected_components(range(25), edges)
