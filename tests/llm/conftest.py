"""Fixtures for the corpus tests."""

import os

import pytest

from reachledger.llm import joins
from reachledger.llm.queries import TOKENIZER_FILE


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
