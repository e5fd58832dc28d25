import pytest

from depotlake.llm import parcels


@pytest.fixture
def short_hops(monkeypatch):
    """Lower ``HOP_BITS`` so that even a few blocks and shards need multi-hop routing, as millions would."""
    monkeypatch.setattr(parcels, "HOP_BITS", 2)
