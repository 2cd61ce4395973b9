"""Settings that make a small corpus exercise the code paths used for large ones."""

import pytest

from paylens.llm import corpus, hot_keys


@pytest.fixture
def cluster_like(cluster_like: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins and salt every key that occurs in more than one row."""
    monkeypatch.setattr(hot_keys, "PART_ROWS", 1)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
