"""Fixtures that reduce size limits, so that a few hundred rows exercise the code paths for very large corpora."""

import pytest

TINY_LIMITS = {
    "decontamination.INDEX_BYTES": 2000,
    "embedding_dedup.SHARD_BYTES": 12_000,
    "frames.CHUNK_BYTES": 3000,
    "frames.MAX_BROADCAST_VALUES": 0,
    "jaccard_join.PRODUCT_WIDTH": 50,
    "jaccard_join.SMALL_BUCKET": 12,
    "language_model.SHARD_TOKENS": 1500,
    "line_dedup.BLOCK_LINES": 8,
    "linking.BLOCK_NODES": 16,
    "toxicity.HELD_CONTEXTS": 500,
    "toxicity.SHARD_BYTES": 30_000,
    "vocabulary.BLOCK_BYTES": 4000,
    "vocabulary.SHARD_ENTRIES": 500,
    "warc.MIN_SHARD_BYTES": 20_000,
    "warc.SAMPLES_PER_SHARD": 2,
}


@pytest.fixture
def tiny_limits(monkeypatch):
    for name, value in TINY_LIMITS.items():
        monkeypatch.setattr(f"shardfit.llm.{name}", value)
    monkeypatch.setattr("shardfit.operators.joins.HOT_KEY_ROWS", 3)


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request):
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
