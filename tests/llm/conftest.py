"""Fixtures for the corpus operators."""

import pytest

from demandlab.llm import frames
from demandlab.operators import joins


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, setting):
    """Disable broadcast joins and lower the salting threshold to simulate a large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
