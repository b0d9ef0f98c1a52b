"""Tests for SimHash fingerprints, links and clusters against brute-force references."""

import re
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import lit

from salesnest.llm import queries
from salesnest.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprint,
)
from salesnest.llm.simhash.components import EDGES_SCHEMA, connected_components
from salesnest.llm.simhash.links import link_fingerprints
from tests.llm.corpus import (
    documents,
    make_df,
    collect_ordered_column,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, collect_rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_clusters(fingerprints: dict, max_distance: int) -> dict:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += [
                    neighbor
                    for neighbor, value in fingerprints.items()
                    if ((value ^ fingerprints[node]) & ALL_BITS).bit_count()
                    <= max_distance
                ]
    return component_ids


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÉCOLE Two",
        "a b c d",
        "a\xa0b\x0bc\x1cd e",
        generate_prose(70_000),
    ]
    actual = collect_ordered_column(
        with_fingerprint(make_numbered_documents(spark, texts)), "fingerprint"
    )
    assert [value & ALL_BITS for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, block_size", [(0, 512), (1, 512), (3, 512), (3, 4), (4, 512)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, block_size):
    rng, values = Random(distance), [0, -1]
    values += [rng.getrandbits(64) - 2**63 for _ in range(6)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(((rng.choice(values[:40]) + 2**63) ^ flip_mask) - 2**63)
    fingerprints_df = make_df(spark, zip(values), "fingerprint long")
    roots = dict(
        collect_rows(
            connected_components(
                link_fingerprints(fingerprints_df, distance, block_size)
            )
        )
    )
    expected = reference_clusters(dict(zip(values, values)), distance)
    assert {value: roots.get(value, value) for value in values} == expected


def test_long_randomly_ordered_chain_forms_one_component(spark, large_tables):
    nodes = Random(1).sample(range(2000), 2000)
    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGES_SCHEMA
    )
    assert_rows_equal(
        connected_components(edges_df), [(node, 0) for node in range(1, 2000)]
    )


def test_handles_edge_cases_and_column_name_conflicts(spark):
    text = generate_prose(3000)
    other_text = generate_prose(300, 1)
    rows = [(5, text), (5, text), (None, text), (9, text + " end"), (2, None), (3, "")]
    docs = documents(spark, [*rows, (None, other_text), (5, "its own group")])
    docs = docs.withColumns(
        dict.fromkeys(["fingerprint", "identity", "key", "group"], lit("x"))
    )
    groups_df = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df,
        [(5, 5), (5, 5), (None, 5), (9, 5), (2, 2), (3, 2), (None, None), (5, 5)],
    )
    expected = [(5, text), (2, None), (None, other_text), (5, "its own group")]
    assert_rows_equal(drop_near_duplicates(docs), [(*row, *"xxxx") for row in expected])


def test_handles_empty_input(spark):
    docs = make_numbered_documents(spark, [])
    assert (
        near_duplicate_groups(docs).isEmpty() and drop_near_duplicates(docs).isEmpty()
    )


def test_sample_corpus_near_duplicates_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    component_ids = reference_clusters(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
