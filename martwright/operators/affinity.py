"""Exact co-occurrence counts for frequent item pairs, avoiding a pair explosion on very large baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from martwright.operators.joins import lookup
from martwright.operators.star import union_all
from martwright.runtime import materialize, run_concurrently, get_shuffle_partitions

# Approximate upper bound on the number of basket items collected into a single row.
BLOCK_SIZE = 256


def find_frequent_pairs(
    items_df: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find pairs ``item_a < item_b`` that share at least ``min_baskets`` baskets, given ``basket`` and ``item`` rows.

    The result includes ``baskets_both``, ``baskets_a``, ``baskets_b`` and ``baskets_all``. Items
    below the minimum support are pruned first. Baskets of up to ``block_size`` items are then
    exploded into pairs directly, at a bounded cost per item. Larger baskets, such as a test
    transaction containing every product, are also counted exactly, using
    :func:`_count_pairs_with_prefix_filter`.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    items_df = materialize(items_df.select("basket", "item").distinct())
    basket_sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
    item_counts_df = (
        items_df.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    # Numeric IDs are faster to pair than strings. Materialize them so that a retry cannot reassign them.
    support_df, (basket_count, max_basket_size) = run_concurrently(
        items_df.sparkSession,
        lambda: materialize(
            item_counts_df.withColumn("number", monotonically_increasing_id())
        ),
        basket_sizes_df.agg(count("*"), F.max("size")).first,
    )
    frequent_items_df = lookup(items_df, support_df, ["item"], "inner").select(
        "basket", col("number").alias("item")
    )
    if (max_basket_size or 0) <= block_size:
        pairs_df = _count_pairs(
            _generate_pairs_within_blocks(
                _collect_item_blocks(frequent_items_df, ["basket"])
            )
        )
    else:
        large_baskets_df = materialize(basket_sizes_df.filter(col("size") > block_size))
        pairs_df = _count_pairs_with_prefix_filter(
            frequent_items_df, large_baskets_df, min_baskets, block_size
        )
    frequent_pairs_df = _resolve_pair_items(
        pairs_df.filter(col("baskets_both") >= min_baskets), support_df
    )
    return frequent_pairs_df.withColumn("baskets_all", lit(basket_count))


def _resolve_pair_items(pairs_df: DataFrame, support_df: DataFrame) -> DataFrame:
    """Map each pair's numeric IDs back to the items, in sorted order, and add their basket counts."""
    item_lookup_df = support_df.select("number", struct("item", "baskets"))
    with_item_a_df = lookup(
        materialize(pairs_df), item_lookup_df.toDF("item_a", "one"), ["item_a"]
    )
    joined_df = lookup(
        with_item_a_df, item_lookup_df.toDF("item_b", "other"), ["item_b"]
    )
    sides = {"a": least("one", "other"), "b": greatest("one", "other")}
    columns = [
        sides[side][name].alias(f"{name}_{side}")
        for name in ("item", "baskets")
        for side in sides
    ]
    return joined_df.select(*columns, "baskets_both")


def _count_pairs_with_prefix_filter(
    items_df: DataFrame, large_baskets_df: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs using prefix filtering, as in set-similarity joins.

    For each item, its top ``min_baskets - 1`` large baskets by size (the suffix) are excluded from
    candidate generation. All items use the same basket ordering, so two items that share
    ``min_baskets`` baskets are still paired in the smallest one. Only candidate pairs are then
    checked against their few suffix baskets.
    """
    large_basket_items_df = materialize(
        lookup(items_df, large_baskets_df, ["basket"], "inner")
    )
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    # Spark also applies a row_number filter before the shuffle, so a hot item does not cause skew.
    ranked_df = large_basket_items_df.withColumn(
        "rank", row_number().over(size_desc_window)
    )
    suffix_df = materialize(
        ranked_df.filter(col("rank") < min_baskets).select("basket", "item")
    )

    small_pairs_df = _generate_pairs_within_blocks(
        _collect_item_blocks(
            lookup(items_df, large_baskets_df, ["basket"], "anti"), ["basket"]
        )
    )
    tiled_pairs_df = _generate_tiled_pairs(
        materialize(large_basket_items_df.join(suffix_df, ["basket", "item"], "anti")),
        block_size,
    )
    candidates_df = materialize(
        _count_pairs(small_pairs_df.unionByName(tiled_pairs_df))
    )

    suffix_lists_df = suffix_df.groupBy("item").agg(collect_list("basket"))
    pairs_df = candidates_df
    for side in ("a", "b"):
        pairs_df = lookup(
            pairs_df,
            suffix_lists_df.toDF(f"item_{side}", f"withheld_{side}"),
            [f"item_{side}"],
            "inner",
        )
    # An item is always in its own suffix baskets, so only the other item of the pair needs a lookup.
    probe_specs = [
        ("item_b", col("withheld_a")),
        ("item_a", array_except("withheld_b", "withheld_a")),
    ]
    probes_df = union_all(
        pairs_df.select(
            "item_a",
            "item_b",
            col(item_col).alias("item"),
            explode(baskets).alias("basket"),
        )
        for item_col, baskets in probe_specs
    )
    matches_df = _count_pairs(
        lookup(
            probes_df,
            large_basket_items_df.select("basket", "item"),
            ["basket", "item"],
            "semi",
        )
    )
    return (
        candidates_df.unionByName(matches_df)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets_both").alias("baskets_both"))
    )


def _generate_tiled_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Pair the remaining items of large baskets two blocks at a time, so that no task processes a whole basket."""
    block_count = ceil(col("size") / block_size)
    blocks_df = _collect_item_blocks(
        items_df.withColumn("block", pmod(xxhash64("item"), block_count)),
        ["basket", "block"],
    )
    tiles_df = (
        blocks_df.filter(col("block") > 0)
        .withColumn("other_block", explode(sequence(lit(0), col("block") - 1)))
        .join(
            blocks_df.toDF("basket", "other_block", "other_items"),
            ["basket", "other_block"],
        )
        .repartition(
            get_shuffle_partitions(items_df.sparkSession),
            "basket",
            "block",
            "other_block",
        )
    )
    pairs_df = tiles_df.select(explode("items").alias("one"), "other_items").select(
        "one", explode("other_items").alias("other")
    )
    ordered_df = pairs_df.select(
        least("one", "other").alias("item_a"), greatest("one", "other").alias("item_b")
    )
    return ordered_df.unionByName(_generate_pairs_within_blocks(blocks_df))


def _collect_item_blocks(items_df: DataFrame, block_cols: list[str]) -> DataFrame:
    # Use a fixed partition count, because AQE would size tasks from the data before it is exploded into pairs.
    repartitioned_df = items_df.repartition(
        get_shuffle_partitions(items_df.sparkSession), *block_cols
    )
    return repartitioned_df.groupBy(*block_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _generate_pairs_within_blocks(blocks_df: DataFrame) -> DataFrame:
    left_df = blocks_df.select("items", posexplode("items").alias("position", "item_a"))
    return left_df.select(
        "item_a",
        explode(F.slice("items", col("position") + 2, size("items"))).alias("item_b"),
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(count("*").alias("baskets_both"))
