"""Tests comparing the distributed algorithms with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from tallyhouse.operators.baskets import products_ordered_together
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.product_identity import resolve_product_names
from tallyhouse.operators.ranking import assign_surrogate_keys, rank_rows
from tallyhouse.schema import DIM_PRODUCT
from tests.support import delivery, facts, create_dataframe, line, collect_sorted_rows


@pytest.mark.parametrize("within", [[], ["team"]])
def test_rank_rows_matches_window_functions(spark, within):
    df = spark.range(3000, numPartitions=7).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, hash(id) % 200) AS team",
        "if(id % 3 = 0, 0, hash(id, 1) % 50) AS score",
    )
    partition_clause = f"PARTITION BY {within[0] if within else 'true'}"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY score DESC, id)",
        f"sum(score) OVER ({partition_clause} ORDER BY score DESC, id)",
        f"count(*) OVER ({partition_clause})",
        f"sum(score) OVER ({partition_clause})",
    )
    assert collect_sorted_rows(
        rank_rows(df, ["-score", "id"], within, "score")
    ) == collect_sorted_rows(expected_df)


def test_surrogate_keys_are_assigned_in_sort_order_with_nulls_last(spark):
    dimension_df = spark.createDataFrame(
        [(None, "a"), ("b", None), ("b", "a"), ("", "z")], ["x", "y"]
    )
    assert collect_sorted_rows(
        assign_surrogate_keys(dimension_df, "key", start_after=10)
    ) == [
        (11, "", "z"),
        (12, "b", "a"),
        (13, "b", None),
        (14, None, "a"),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_product_pair_counts_match_brute_force(spark, block_size):
    rng = random.Random(5)
    order_sizes = [30, 25, 25, 12, *rng.choices([1, 2, 3, 5], k=25)]
    orders = [rng.sample([f"P{i}" for i in range(45)], size) for size in order_sizes]
    items = [
        {"order_id": str(i), "product_id": product_id}
        for i, product_ids in enumerate(orders)
        for product_id in product_ids
    ]
    pair_counts = Counter(
        pair for product_ids in orders for pair in combinations(sorted(product_ids), 2)
    )
    result_df = products_ordered_together(facts(spark, *items, *items[::3]), block_size)
    assert collect_sorted_rows(
        result_df, "product_a", "product_b", "orders_together"
    ) == sorted((*pair, count) for pair, count in pair_counts.items() if count > 1)


def test_order_containing_every_product_avoids_pair_explosion(spark):
    # A single order with 200,000 products would expand to 20 billion pairs.
    order_id_col = explode(array(lit(-1), floor(col("id") / 2))).alias("order_id")
    items_df = spark.range(200_000).select(col("id").alias("product_id"), order_id_col)
    counts_df = products_ordered_together(items_df).groupBy("orders_together").count()
    assert collect_sorted_rows(counts_df) == [(2, 100_000)]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = random.Random(2).sample(range(1000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    isolated = nodes[690:]
    edges = [(node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)]
    edges += [(node, -1) for node in star] + [(node, None) for node in isolated]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "node int, tie int"), "node", "tie"
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


def test_merges_spelling_variants_and_splits_distinct_products(spark):
    # Synthetic product names, several of them intentionally misspelled.
    canonical_name = "Rugged Kettle KX12, pack of 6"
    expected_verdicts = {
        canonical_name: "main",
        "RUGGED\N{NO-BREAK SPACE}KETTLE KX12 pack of 6 ": "spelling",
        "Ruged Kettle KX12, pack of 6": "spelling",
        "Rugged Kettel KX12, pack of 6": "spelling",
        "Rugged Kettle KX13, pack of 6": "other_product",
        "Rugged Kettle KX12, pack of 8": "other_product",
        "Folding Ladder": "other_product",
        "Folding Laddder": "other_product",
        "Unlisted": "placeholder",
        "": "placeholder",
    }
    long_name = "Tent " + "with a very long description " * 100
    products = [("P1", name) for name in [*expected_verdicts, "Folding Ladder", None]]
    products += [(f"U{i}", "Unlisted") for i in range(5)]
    products += [("P2", "Sled"), ("P2", "Sled"), ("P2", "sled")]
    products += [("P3", long_name + "in red"), ("P3", long_name + "in blue")]
    batch_df = delivery(
        spark, *(line(product_id=key, product_name=name) for key, name in products)
    )
    existing_df = create_dataframe(
        spark, [line(product_name=canonical_name)], DIM_PRODUCT.types
    )
    resolved = {
        row.product_name: row
        for row in resolve_product_names(batch_df, existing_df).collect()
    }

    assert {
        name: resolved[name].verdict for name in expected_verdicts
    } == expected_verdicts
    for name, verdict in expected_verdicts.items():
        maps_to_canonical = (
            resolved[name].resolved_product_id,
            resolved[name].resolved_name,
        ) == ("P1", canonical_name)
        assert maps_to_canonical == (verdict != "other_product")
    assert resolved["Folding Laddder"].resolved_name == "Folding Ladder"
    assert len({resolved[name].resolved_product_id for name in expected_verdicts}) == 4
    assert resolved["sled"].resolved_name == "Sled"
    decisions = {(row.product_id, row.decision) for row in resolved.values()}
    assert decisions == {("P1", "split"), ("P2", "merge"), ("P3", "split")}


def test_name_classification_depends_on_tokens_not_product_id_count(spark):
    # Synthetic cases: (existing name, incoming name, expected verdict for the incoming name).
    cases = [
        *(
            (f"Hose {id_count}", f"Folding Ladder {id_count}", "other_product")
            for id_count in (4, 5, 500)
        ),
        ("Black Table", "Black Cable", "other_product"),
        ("Steel Staple", "Steel Stable", "other_product"),
        ("Brass Staple", "Brass Stapel", "spelling"),
        ("Café Mug", "Cafe\N{COMBINING ACUTE ACCENT} Mug", "spelling"),
    ]
    existing = [(f"P{i}", name) for i, (name, _, _) in enumerate(cases)]
    incoming = [(f"P{i}", name) for i, (_, name, _) in enumerate(cases)]
    for id_count in (4, 5, 500):
        incoming += [
            (f"L{id_count}-{i}", f"Folding Ladder {id_count}")
            for i in range(1, id_count)
        ]
    incoming += [("S1", "Stable Door")]

    def to_order_lines(products):
        return [line(product_id=key, product_name=name) for key, name in products]

    existing_df = create_dataframe(spark, to_order_lines(existing), DIM_PRODUCT.types)
    result_df = resolve_product_names(
        delivery(spark, *to_order_lines(incoming)), existing_df
    )
    verdicts = dict(
        collect_sorted_rows(
            result_df.filter("NOT is_stored"), "product_name", "verdict"
        )
    )
    assert verdicts == {name: verdict for _, name, verdict in cases}
