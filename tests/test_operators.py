"""Test the nesting, join, crosstab, hierarchy and co-occurrence operators against plain Python."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from salesnest.operators import crosstab, nesting
from salesnest.operators.cooccurrence import find_frequent_pairs
from salesnest.operators.hierarchy import ancestors, compute_subtree_totals
from salesnest.operators.joins import natural_join
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def parents(spark):
    return spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "id int, key int")


@pytest.fixture(scope="module")
def children(spark):
    rows = [(1, "b"), (1, None), (1, "b"), (1, "a"), (9, "orphan"), (None, "no key")]
    return spark.createDataFrame(rows, "key int, `odd.name` string")


@pytest.mark.parametrize("embed", [nesting.embed_many, nesting.embed_shared])
def test_embedded_arrays_are_sorted_keep_duplicates_and_are_never_null(
    parents, children, embed
):
    matches = [(None,), ("a",), ("b",), ("b",)]
    expected = [(1, 1, matches), (2, 1, matches), (3, 2, []), (4, None, [])]
    assert_rows_equal(embed(parents, children, "key", "found"), expected)


def test_embed_many_rejects_existing_column_name(parents, children):
    with pytest.raises(ValueError, match="already have"):
        nesting.embed_many(parents, children, "key", "id")


def test_embed_one_uses_first_match_per_key(parents, children):
    embedded_df = nesting.embed_one(
        parents, nesting.first_per_key(children, "key"), "key", "child"
    )
    assert_rows_equal(
        embedded_df,
        [(1, 1, (1, None)), (2, 1, (1, None)), (3, 2, None), (4, None, None)],
    )


def test_extend_lists_matches_full_embedding(parents, children):
    is_initial = col("`odd.name`").eqNullSafe("b")
    initial_df = nesting.embed_many(
        parents, children.filter(is_initial), "key", "found"
    )
    extended_df = nesting.extend_lists(
        initial_df, children.filter(~is_initial), "key", "found"
    )
    assert_rows_equal(
        extended_df, nesting.embed_many(parents, children, "key", "found")
    )
    with pytest.raises(ValueError, match="elements"):
        nesting.extend_lists(
            initial_df, children.withColumn("extra", lit(1)), "key", "found"
        )


def test_embed_by_key_list_handles_duplicates_nulls_and_empty_arrays(spark):
    rows = [(1, [2, 1, 2, None, 9]), (2, []), (3, None)]
    documents_df = spark.createDataFrame(rows, "id int, keys array<int>")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, name string"
    )
    embedded_df = nesting.embed_by_key_list(
        documents_df, "id", col("keys"), lookup_df, "key", "found"
    )
    assert_rows_equal(
        embedded_df.drop("keys"), [(1, [(1, "a"), (2, "b")]), (2, []), (3, [])]
    )


def test_pagination_of_hot_key_keeps_all_children_in_order(spark):
    skewed_df = spark.range(10_000).select(
        lit(1).alias("key"), (col("id") % 10).alias("value")
    )
    sorted_values = [(value,) for value in range(10) for _ in range(1_000)]
    expected = [
        (1, page, sorted_values[page * 300 : page * 300 + 300]) for page in range(34)
    ]
    assert_rows_equal(nesting.paginate_lists(skewed_df, "key", "values", 300), expected)


def test_unwind_explodes_array_nested_in_struct(spark):
    rows = [(1, ([5, None],)), (2, ([],)), (3, None)]
    documents_df = spark.createDataFrame(rows, "id int, body struct<items: array<int>>")
    exploded_df = nesting.unwind(
        documents_df, "body.items", "item", "place", keep_empty=True
    )
    assert_rows_equal(
        exploded_df.drop("body"),
        [(1, 0, 5), (1, 1, None), (2, None, None), (3, None, None)],
    )
    assert_rows_equal(
        nesting.unwind(documents_df, "body.items", "item").drop("body"),
        [(1, 5), (1, None)],
    )


def test_natural_join_ignores_case_of_column_names_but_not_values(spark):
    left_df = spark.createDataFrame(
        [(1, "x", "l"), (1, None, "n")], "a int, b string, l string"
    )
    right_df = spark.createDataFrame(
        [("x", 1, "r"), ("X", 1, "R"), (None, 1, "n")], ["B", "A", "r"]
    )
    joined_df = natural_join(left_df, right_df)
    assert joined_df.columns == ["a", "b", "l", "r"]
    assert_rows_equal(joined_df, [(1, "x", "l", "r")])
    with pytest.raises(ValueError, match="share no column"):
        natural_join(left_df.select("l"), right_df)


def test_full_grid_spans_multiple_tiles(spark):
    num_columns = crosstab.TILE_WIDTH * 2 + 1
    grid_df = crosstab.build_full_grid(
        spark.range(3).toDF("row"), spark.range(num_columns).toDF("column")
    )
    assert_rows_equal(
        grid_df, [(row, column) for row in range(3) for column in range(num_columns)]
    )


def generate_random_hierarchy(seed: int) -> dict:
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(80)]) for node in range(80)}


HIERARCHIES = {
    "long chain": {node: node + 1 if node < 69 else None for node in range(70)},
    "loop of sixteen": {node: (node + 1) % 16 for node in range(16)},
    "long loop under low tail": {
        node: node + 1 if node < 49 else 9 for node in range(50)
    },
    "no links": {1: None, 2: 2, 3: 999},
    "unknown parent beside a loop": {0: 6, 6: 999, 1: 1, 7: 1},
    "random": generate_random_hierarchy(1),
    "random again": generate_random_hierarchy(2),
}


def get_ancestors(parent_by_node: dict, node: int) -> list[int]:
    visited = [node]
    while (
        parent_by_node[visited[-1]] in parent_by_node
        and parent_by_node[visited[-1]] not in visited
    ):
        visited.append(parent_by_node[visited[-1]])
    return visited


@pytest.mark.parametrize("name", HIERARCHIES)
def test_hierarchy_traversal_matches_python_reference(spark, name):
    parent_by_node = HIERARCHIES[name]
    rows = [(node, parent, node * node + 1) for node, parent in parent_by_node.items()]
    nodes_df = spark.createDataFrame(rows, "node long, parent long, weight long")
    expected_ancestors = []
    expected_totals = Counter()
    for node, _, weight in rows:
        for distance, ancestor in enumerate(get_ancestors(parent_by_node, node)):
            expected_totals[ancestor] += weight
            if distance:
                expected_ancestors.append((node, ancestor, distance))
    assert_rows_equal(ancestors(nodes_df), expected_ancestors)
    assert_rows_equal(
        compute_subtree_totals(nodes_df, ["weight"]), list(expected_totals.items())
    )


@pytest.mark.parametrize(
    "min_baskets, block_size",
    [(1, 4), (2, 4), (3, 4), (3, 12), (5, 3), (6, 3), (3, 64)],
)
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, block_size):
    rng = random.Random(min_baskets)
    sizes = [40, 40, 30, 13, 13, *(rng.randint(1, 8) for _ in range(40))]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for _, item in rows)
    basket_items_df = spark.createDataFrame(
        rows + rng.sample(rows, 60), "basket long, item long"
    )
    assert_rows_equal(
        find_frequent_pairs(basket_items_df, min_baskets, block_size),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_frequent_pairs_count_baskets_too_large_to_enumerate(spark):
    large_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    small_df = spark.range(2).selectExpr("2L AS basket", "id AS item")
    assert_rows_equal(
        find_frequent_pairs(large_df.union(small_df), 3), [(0, 1, 3, 3, 3)]
    )
