"""Find item pairs that co-occur in two or more baskets without enumerating a huge basket's pairs.

A basket is *large* if its size exceeds the square root of the total row count, which also bounds
the number of large baskets. A qualifying pair occurs either in a small basket or in the
intersection of two large ones, where every pair qualifies. Only these candidates are generated, in
blocks of bounded size. The contribution of large baskets to a pair's count is computed by
intersecting the two items' short lists of large baskets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from shopstream.plans.lineage import stage, unstage
from shopstream.plans.sizing import repartition_for_growth
from shopstream.plans.skew import LookupTable

_BLOCK_SIZE = 256


def count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Return pairs with ``item < other`` whose ``shared`` basket count is at least two.

    ``basket_items`` must hold distinct, non-null ``basket`` and ``item`` rows. It is read several
    times.
    """
    is_large = col("size") > math.isqrt(basket_items.count())
    sized = stage(_with_group_size(basket_items, ["basket"]))
    large = (
        sized.filter(is_large)
        .groupBy("item")
        .agg(collect_list("basket").alias("baskets"))
    )
    item_lookup = LookupTable(large, ["item"])
    other_lookup = LookupTable(
        item_lookup.rows.toDF("other", "other_baskets"), ["other"]
    )

    overlaps = item_lookup.rows.withColumn("one", explode("baskets"))
    overlaps = overlaps.select("item", "one", explode("baskets").alias("two")).filter(
        "one < two"
    )
    overlap_pairs = _generate_pairs(
        _with_group_size(overlaps, ["one", "two"]), ["one", "two"]
    )
    small_pairs = _generate_pairs(sized.filter(~is_large), ["basket"])
    candidates = small_pairs.withColumn("small", lit(1)).union(
        overlap_pairs.withColumn("small", lit(0))
    )
    pairs = stage(
        candidates.groupBy("item", "other").agg(F.sum("small").alias("small"))
    )
    unstage(sized)

    large_count = zeroifnull(array_size(array_intersect("baskets", "other_baskets")))
    joined = other_lookup.join(item_lookup.join(pairs, "left"), "left")
    pair_counts = joined.select(
        "item", "other", (col("small") + large_count).alias("shared")
    )
    return pair_counts.filter("shared >= 2")


def _with_group_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's group ``size`` and drop groups with fewer than two rows."""
    sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    return LookupTable(sizes.filter("size >= 2"), keys).join(df)


def _generate_pairs(sized: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate each group's item pairs by hashing items into blocks and expanding block pairs."""
    num_blocks = ceil(col("size") / _BLOCK_SIZE)
    block_id = pmod(xxhash64("item"), num_blocks)
    by_block = sized.groupBy(*keys, num_blocks.alias("strips"), block_id.alias("strip"))
    replicated = by_block.agg(collect_list("item").alias("items")).selectExpr(
        "*", "explode(sequence(0, strips - 1)) AS partner"
    )
    block_pairs = replicated.selectExpr(
        "*", "least(strip, partner) AS x", "greatest(strip, partner) AS y"
    )
    block_pair_keys = [*keys, "x", "y"]
    item_lists = [
        expr(f"first(if(strip = {side}, items, NULL), true) AS {side}s")
        for side in "xy"
    ]
    return (
        repartition_for_growth(block_pairs, *block_pair_keys, growth=_BLOCK_SIZE)
        .groupBy(*block_pair_keys)
        .agg(*item_lists)
        .selectExpr("x < y AS is_apart", "ys", "explode(xs) AS a")
        .selectExpr("is_apart", "a", "explode(ys) AS b")
        .filter("is_apart OR a < b")
        .selectExpr("least(a, b) AS item", "greatest(a, b) AS other")
    )
