"""Test the files written when collections are published."""

import gzip
import json

from salesnest.migration.queries import publish_collections
from salesnest.plans import lineage


def test_published_and_replaced_outputs_are_gzipped_json_lines(
    spark, shop_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(lineage, "shared_folder", lambda session: str(tmp_path))
    publish_collections(spark, shop_folder)
    for pattern in (
        "published-*/orders/part-*",
        "unpublished-*/orders/*/replaced/part-*",
    ):
        content = b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.rglob(pattern)
        )
        documents = [json.loads(line) for line in content.splitlines()]
        assert documents and all("payments" in document for document in documents)
