import pytest

from feedloom.llm import corpus


@pytest.fixture
def large_lookups(monkeypatch, without_broadcast):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
