"""Co-occurrence counts for item pairs within groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tallyhouse.operators.joins import join_null_safe, with_group_totals
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.tuning import repartition_for_fanout
from tallyhouse.sources.scratch import materialize

BLOCK_SIZE = 256


def explode_item_pairs(
    df: DataFrame, items_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Explode a sorted array column into pairs ``a`` < ``b``. Scans ``df`` twice.

    Arrays longer than ``block_size`` are split across tasks, each handling a block of ``a`` items.
    """
    small_sets = df.filter(size(items_col) <= block_size)
    block_starts = explode(sequence(lit(1), size(items_col), lit(block_size)))
    large_sets = df.filter(size(items_col) > block_size).withColumn(
        "_start", block_starts
    )
    suffix = F.slice(items_col, "_start", size(items_col))
    suffixes = repartition_for_fanout(
        large_sets, F.hash(items_col), "_start"
    ).withColumn(items_col, suffix)
    return explode_block_pairs(
        small_sets.union(suffixes.drop("_start")), items_col, block_size
    )


def explode_block_pairs(df: DataFrame, items_col: str, block_size: int) -> DataFrame:
    """Pair each of the first ``block_size`` items of an array with every subsequent item."""
    exploded = df.select(
        "*", posexplode(F.slice(items_col, 1, block_size)).alias("_at", "a")
    )
    later_items = F.slice(items_col, col("_at") + 2, size(items_col))
    return exploded.withColumn("b", explode(later_items)).drop(items_col, "_at")


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the exact set of item pairs that co-occur in at least ``min_support`` groups.

    ``memberships`` must contain distinct (group, item) rows and is scanned several times. Returns
    ``a`` < ``b``, the pair count ``together``, and per-item support ``groups_a`` and ``groups_b``.

    Infrequent items are pruned first. Groups of up to ``block_size`` items are exploded into pairs
    directly. Larger groups, such as a catch-all order, use prefix filtering: each item is excluded
    from pair generation in its ``min_support - 1`` largest groups, since a frequent pair must also
    occur in another group. Excluded groups are only probed for candidate pairs found elsewhere.
    """
    memberships = memberships.toDF("group", "item")
    support = materialize(
        memberships.groupBy("item").count().filter(col("count") >= min_support)
    )
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > block_size))
    pruned = memberships.join(support, "item", "left_semi")

    small_group_items = join_null_safe(pruned, large_groups, ["group"], "left_anti")
    item_sets = small_group_items.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )
    small_group_pairs = explode_block_pairs(
        item_sets.select("items"), "items", block_size
    )
    if large_groups.isEmpty():
        counts = small_group_pairs.groupBy("a", "b").count()
    else:
        large_group_items = materialize(pruned.join(large_groups, "group"))
        counts = _count_with_large_groups(
            small_group_pairs, large_group_items, min_support, block_size
        )

    frequent_pairs = counts.toDF("a", "b", "together").filter(
        col("together") >= min_support
    )
    for side in ("a", "b"):
        frequent_pairs = frequent_pairs.join(support.toDF(side, f"groups_{side}"), side)
    return frequent_pairs.select("a", "b", "together", "groups_a", "groups_b")


def _count_with_large_groups(
    small_group_pairs: DataFrame,
    large_group_items: DataFrame,
    min_support: int,
    block_size: int,
) -> DataFrame:
    largest = top_per_group(
        large_group_items, ["item"], [desc("size"), "group"], min_support - 1
    )
    excluded = materialize(largest.select("group", "item"))
    prefix_items = materialize(
        large_group_items.select("group", "item").join(
            excluded, excluded.columns, "left_anti"
        )
    )
    candidates = small_group_pairs.union(_pairs_by_blocks(prefix_items, block_size))
    candidates = materialize(candidates.groupBy("a", "b").count())

    excluded_by_item = excluded.groupBy("item").agg(collect_list("group"))
    probes = candidates
    for side in ("a", "b"):
        probes = join_null_safe(
            probes, excluded_by_item.toDF(side, f"aside_{side}"), [side]
        )
    probes = probes.select(
        "a", "b", explode(array_union("aside_a", "aside_b")).alias("group")
    )
    for side in ("a", "b"):
        probes = probes.join(
            large_group_items.withColumnRenamed("item", side),
            ["group", side],
            "left_semi",
        )
    return (
        candidates.union(probes.select("a", "b", lit(1))).groupBy("a", "b").sum("count")
    )


def _pairs_by_blocks(memberships: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs within groups of any size, parallelizing over pairs of blocks."""
    annotated = with_group_totals(
        memberships, ["group"], {"blocks": ceil(count("*") / block_size)}
    )
    block = pmod(xxhash64("item"), col("blocks")).alias("block")
    blocks = annotated.groupBy("group", "blocks", block).agg(
        collect_list("item").alias("items")
    )
    left_blocks = blocks.selectExpr(
        "group",
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
        "items AS xs",
    )
    right_blocks = blocks.selectExpr(
        "group", "explode(sequence(0, block)) AS i", "block AS j", "items AS ys"
    )
    block_pairs = left_blocks.join(right_blocks.hint("merge"), ["group", "i", "j"])
    pairs = block_pairs.withColumn("x", explode("xs")).withColumn("y", explode("ys"))
    return pairs.filter("i < j OR x < y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    )
