import pytest

from skyledger.llm import parcels


@pytest.fixture(params=[parcels.FAN_OUT, 2], ids=["one hop", "many hops"])
def any_route(request, monkeypatch):
    """Run with the default fan-out and a small one that forces the multi-hop routing used for large corpora."""
    monkeypatch.setattr(parcels, "FAN_OUT", request.param)
