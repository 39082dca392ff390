"""Market basket analysis: products that are bought in the same order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.sources.scratch import keep


def products_ordered_together(facts: DataFrame, block_size: int = 64) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift.

    Prefix filtering gives an exact result without generating every pair in a large order (one with
    more than ``block_size`` products). Each product is excluded from its largest order if that
    order is large. Two products that share two orders both remain in the smaller one, so no
    qualifying pair is missed. The possibly uncounted order is then looked up for each candidate
    pair. An order far larger than all others therefore generates no pairs.
    """
    lines = facts.select("order_id", "product_id").dropna()
    items = repartition_by_row_count(lines, facts.count(), *lines.columns).distinct()
    order_sizes = items.groupBy("order_id").agg(count("*").alias("size"))
    items = keep(skew_aware_join(items, order_sizes, "order_id", "inner"))

    large_order = when(col("size") > block_size, struct("size", "order_id"))
    products = keep(
        items.groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            F.max(large_order).alias("aside"),
            F.sum(col("size") - 1).alias("partners"),
        )
        .filter("orders > 1")
    )
    (max_pairs,) = products.selectExpr(
        "sum(partners - nvl(aside.size - 1, 0)) div 2"
    ).first()
    products = products.drop("partners")
    prefix_items = (
        items.filter("size > 1")
        .join(products, "product_id")
        .filter("NOT order_id <=> aside.order_id")
        .withColumn(
            "item", struct("product_id", col("aside").isNotNull().alias("has_aside"))
        )
    )
    pairs = _generate_item_pairs(prefix_items, block_size).select(
        col("a.product_id").alias("product_a"),
        col("b.product_id").alias("product_b"),
        expr("a.has_aside AND b.has_aside").alias("may_share_more"),
    )
    # Repartition first: most pairs occur once, so map-side aggregation would buffer nearly all.
    candidates = (
        repartition_by_row_count(pairs, max_pairs or 0, "product_a", "product_b")
        .groupBy(pairs.columns)
        .count()
        .filter("count > 1 OR may_share_more")
        .join(products.toDF("product_a", "orders_a", "aside_a"), "product_a")
        .join(products.toDF("product_b", "orders_b", "aside_b"), "product_b")
    )
    total_orders = items.agg(count_distinct("order_id")).scalar()
    expected_count = col("orders_a").cast("double") * col("orders_b") / total_orders
    return (
        _add_excluded_order_count(candidates, items.filter(col("size") > block_size))
        .filter("orders_together > 1")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (col("orders_together") / expected_count).alias("lift"),
        )
    )


def _generate_item_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Generate all item pairs ``a`` < ``b`` within each order.

    Each order is hash-partitioned into blocks of about ``block_size`` items. Each pair of blocks is
    processed independently, which spreads a large order's memory and compute across tasks.
    """
    blocks = (
        items.withColumn("blocks", ceil(col("size") / block_size))
        .groupBy(
            "order_id", "blocks", pmod(xxhash64("product_id"), "blocks").alias("block")
        )
        .agg(collect_list("item").alias("items"))
    )
    single_block = blocks.filter("blocks = 1").selectExpr(
        "items AS left", "items AS right"
    )
    multi_block = blocks.filter("blocks > 1").selectExpr(
        "order_id", "items", "block", "explode(sequence(0, blocks - 1)) AS partner"
    )
    block_pairs = multi_block.toDF(
        "order_id", "left", "left_block", "right_block"
    ).join(
        multi_block.toDF("order_id", "right", "right_block", "left_block"),
        ["order_id", "left_block", "right_block"],
    )
    return (
        single_block.union(block_pairs.select("left", "right"))
        .select(explode("left").alias("a"), "right")
        .select("a", explode("right").alias("b"))
        .filter("a.product_id < b.product_id")
    )


def _add_excluded_order_count(
    candidates: DataFrame, large_order_items: DataFrame
) -> DataFrame:
    """Add ``orders_together``: each pair's count plus any shared order that was excluded.

    Only the smaller of the two excluded orders can contain both products, because the larger one
    exceeds every order of the other product. It is therefore enough to check whether the smaller
    order also contains the pair's other product.
    """
    a_is_smaller = col("aside_a") <= col("aside_b")
    with_join_keys = candidates.withColumns(
        {
            "order_id": when(
                col("may_share_more"), least("aside_a", "aside_b")["order_id"]
            ),
            "product_id": when(a_is_smaller, col("product_b")).otherwise(
                col("product_a")
            ),
        }
    )
    joined = with_join_keys.join(large_order_items, ["order_id", "product_id"], "left")
    return joined.withColumn("orders_together", expr("count + if(size IS NULL, 0, 1)"))
