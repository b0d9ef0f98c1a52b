"""Tests that SimHash query plans do not broadcast tables that grow with the corpus."""

import pytest

from salesnest.llm.simhash import components, dedup, links
from salesnest.plans.lineage import materialize
from tests.llm.corpus import make_numbered_documents, generate_prose
from tests.support import get_executed_plan


@pytest.fixture
def docs(spark):
    return make_numbered_documents(
        spark,
        [generate_prose(3000), generate_prose(3000) + " end", generate_prose(300, 1)],
    )


def test_deduplication_broadcasts_only_skewed_keys(docs, monkeypatch):
    broadcast_labels = set()

    def materialize_spy(df, label):
        if "BroadcastExchange" in get_executed_plan(df):
            broadcast_labels.add(label)
        return materialize(df, label)

    for module in (components, dedup, links):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    assert dedup.drop_near_duplicates(docs).count() == 2
    assert broadcast_labels == {"fingerprint-blocks"}


def test_group_ids_are_not_broadcast(docs):
    assert "BroadcastExchange" not in get_executed_plan(
        dedup.near_duplicate_groups(docs)
    )
