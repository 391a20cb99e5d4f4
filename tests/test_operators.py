"""Test the iterative and combinatorial operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, session_settings
from tillhouse.marts.baskets import find_frequent_product_pairs
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.operators.pairs import find_frequent_pairs, generate_basket_pairs


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket long, item long")


def count_frequent_itemsets(baskets, sizes, min_support: int) -> dict:
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(sorted(basket), size)
    )
    return {items: count for items, count in counts.items() if count >= min_support}


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = pairwise(rng.sample(range(1000, 1200), 200))
    star = [(2**63 - 1, leaf) for leaf in (-(2**63), *range(2000, 2100))]
    edges = [
        *chain,
        *star,
        (5, 5),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(170)),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(
        find_component_roots(create_df(spark, edges, "one long, other long")).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("min_together", "block_size"), [(3, 512), (3, 4), (1, 4), (5, 7)]
)
def test_frequent_pair_counts_are_exact_for_any_block_size(
    spark, min_together, block_size
):
    rng = random.Random(min_together)
    baskets = [
        rng.sample(range(-5, 45), size)
        for size in [50, 30, 30, 25, 12, 9, *rng.choices(range(1, 6), k=60)]
    ]
    actual = find_frequent_pairs(
        create_basket_items_df(spark, baskets), min_together, block_size
    ).collect()
    assert sorted(((row.item_a, row.item_b), row.together) for row in actual) == sorted(
        count_frequent_itemsets(baskets, [2], min_together).items()
    )


def test_lift_includes_rare_product_baskets_and_ignores_null_returned_and_duplicate_lines(
    spark,
):
    purchases = [
        (order_id, product_id, 1) for order_id in (1, 2, 3) for product_id in (7, 8, 8)
    ]
    edge_cases = [
        (4, 9, 1),
        (None, 7, 1),
        (None, 8, 1),
        (5, None, 1),
        (6, 7, 0),
        (6, 8, -1),
        (7, 7, None),
    ]
    order_lines_df = create_df(
        spark, purchases + edge_cases, "order_id long, product_id long, quantity int"
    )
    assert to_multiset(find_frequent_product_pairs(order_lines_df)) == to_multiset(
        [(7, 8, 3, 3, 3, 1.0, 4 / 3)]
    )
    assert find_frequent_product_pairs(order_lines_df.filter("order_id > 4")).isEmpty()
    assert find_frequent_product_pairs(order_lines_df.limit(0)).isEmpty()


def test_frequent_pairs_avoids_pair_explosion_on_large_basket(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    basket_items_df = large_basket_df.union(
        create_basket_items_df(spark, [[1, 2, 3], [1, 2], [3, 4]])
    )
    assert find_frequent_pairs(basket_items_df, 3).select(
        "item_a", "item_b", "together"
    ).collect() == [(1, 2, 3)]


@pytest.mark.parametrize("block_size", [512, 3])
def test_finds_frequent_itemsets_of_every_size(spark, block_size):
    rng = random.Random(2)
    baskets = [rng.sample(range(-3, 12), rng.randint(1, 7)) for _ in range(80)]
    baskets += [[9, 10, 20, 21, 22, 23, 100 + offset] for offset in range(4)]
    actual = find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 4, block_size
    ).collect()
    expected = count_frequent_itemsets(baskets, range(1, 8), 4)
    assert max(map(len, expected)) == 6
    assert sorted((tuple(row["items"]), row.baskets) for row in actual) == sorted(
        expected.items()
    )


def test_frequent_itemsets_avoids_pair_explosion_on_large_basket_of_frequent_items(
    spark,
):
    large_basket_df = spark.range(50_000).selectExpr("-1L AS basket", "id AS item")
    singletons_df = spark.range(10, 100_010).selectExpr(
        "id AS basket", "id % 50000 AS item"
    )
    itemsets_df = find_frequent_itemsets(
        large_basket_df.union(singletons_df).union(
            create_basket_items_df(spark, [[1, 2, 3]] * 2)
        ),
        3,
    )
    assert dict(itemsets_df.groupBy(F.size("items")).count().collect()) == {
        1: 50_000,
        2: 3,
        3: 1,
    }


def test_pair_generation_for_one_basket_is_distributed_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            generate_basket_pairs(create_basket_items_df(spark, [range(400)]), 40)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 400 * 399 // 2
    assert max(count for _, count in partition_counts) < 400 * 399 // 6


def test_row_numbers_follow_sort_order_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_row_numbers(
            spark.range(300, 0, -3), ["id"], "number", first=1
        ).collect()
    assert sorted(actual) == [
        (3 * row_number, row_number) for row_number in range(1, 101)
    ]
