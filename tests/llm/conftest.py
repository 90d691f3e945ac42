import pytest

from nearcast.llm import joins
from nearcast.operators import hot_keys


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture
def as_if_large(scattered, monkeypatch):
    """Force the large-corpus code paths: disable broadcast joins and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(hot_keys, "_NEVER_HOT", 3)
