"""An exact Jaccard self-join by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

With items sorted by ascending frequency, two similar sets must share an item in their prefixes.
Prefix items serve as blocking keys and only sets in the same block are compared, so an item common
to all sets adds no comparisons. Sets stay one row per item and are never collected into arrays.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups
from orderstar.operators.partitioning import repartition_by_hash
from orderstar.sources.scratch import materialize

# Blocks with more sets than this may be split on an additional item.
BLOCK_SETS = 200
# Approximate cost of writing and shuffling one sub-block row, measured in comparisons.
COMPARISONS_PER_ROW = 10
# Target number of rows per task for a single join key.
TILE_ROWS = 200
# Maximum number of items from one set to rank in a single task.
SHARD_ITEMS = 5000

_CONTENT = ("size", "parity", "hash_1", "hash_2")


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return (`set_a`, `set_b`, `shared`, `jaccard`) for each pair with similarity >= `threshold`.

    `members` has non-null (`set_id`, `item`) rows and may contain duplicates. Sets with fewer than
    `min_size` items are excluded. Each pair has `set_a` < `set_b`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    bound = Fraction(threshold).limit_denominator()
    members = materialize(members.select("set_id", "item").distinct())
    sets = materialize(_group_identical_sets(members, min_size))
    ranked = materialize(_rank_items_by_frequency(members, sets, bound))
    blocks = _blocks(ranked, max_depth=math.ceil(bound * min_size))
    matches = _verify_candidates(_candidates(blocks, bound), ranked, bound)
    return _expand_to_duplicate_sets(matches, sets)


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return one row per set with its canonical set id (`original`) and number of `copies`.

    Identical sets are detected by a 128-bit content hash.
    """
    sets = (
        members.groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(shiftleft(1L, hash(item)))").alias("parity"),
            F.bit_xor(F.xxhash64("item")).alias("hash_1"),
            F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("hash_2"),
        )
        .filter(F.col("size") >= min_size)
    )
    canonical_sets = sets.groupBy(*_CONTENT).agg(
        F.min("set_id").alias("original"), F.count("*").alias("copies")
    )
    matched = join_lookups(sets, Lookup(canonical_sets, _CONTENT, derived_from=members))
    return matched.select("set_id", "size", "parity", "original", "copies")


def _rank_items_by_frequency(
    members: DataFrame, sets: DataFrame, bound: Fraction
) -> DataFrame:
    """Return the shared items of each canonical set, with their `position` by ascending frequency.

    `slack` is the maximum number of a set's items that a similar set can be missing. Very large
    sets are ranked in shards, which can only underestimate positions and so never drops a match.
    """
    canonical_sets = sets.filter("set_id = original").select("set_id", "size", "parity")
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    items = join_lookups(
        members,
        Lookup(canonical_sets, ["set_id"]),
        Lookup(frequencies, ["item"], derived_from=members),
    )
    shard = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / SHARD_ITEMS))
    frequency_window = Window.partitionBy("set_id", shard).orderBy("frequency", "item")
    max_distance = 1 - bound
    ranked = items.withColumns(
        {
            "position": F.row_number().over(frequency_window),
            "rarity": F.struct("frequency", "item"),
            "slack": F.expr(
                f"size * {max_distance.numerator} DIV {max_distance.denominator}"
            ),
        }
    )
    return ranked.filter("frequency > 1").drop("frequency")


def _blocks(ranked: DataFrame, max_depth: int) -> DataFrame:
    """Assign each set to every block that could contain a similar set.

    The k-th item shared by two similar sets is among the first `slack` + k items of both, so an
    oversized block can be split on the next shared item. The benefit is estimated per block before
    any sub-block rows are generated, and checked again after the split.
    """
    prefixes = ranked.filter("position <= slack + 1").withColumn(
        "block", F.xxhash64("item")
    )
    blocks = _sized(prefixes.drop("item"))
    final_blocks = blocks.limit(0)
    for depth in range(2, max_depth + 1):
        blocks_to_split = materialize(_find_blocks_to_split(blocks, depth))
        if blocks_to_split.isEmpty():
            break
        oversized = join_lookups(
            blocks, Lookup(blocks_to_split.select("block"), ["block"])
        )
        sub_blocks = _sized(_split_blocks(oversized, ranked, depth))
        remaining_costs = sub_blocks.groupBy(F.col("parent").alias("block")).agg(
            _estimate_comparisons().alias("left")
        )
        replaced = blocks_to_split.join(remaining_costs, "block", "left").filter(
            "coalesce(left, 0) < comparisons"
        )
        replaced = materialize(replaced.select("block", F.col("block").alias("parent")))
        flagged = join_lookups(blocks, Lookup(replaced, ["block"]), how="left")
        final_blocks = final_blocks.unionByName(
            flagged.filter("parent IS NULL").drop("parent")
        )
        blocks = join_lookups(
            sub_blocks, Lookup(replaced.drop("block"), ["parent"])
        ).drop("parent")
    return final_blocks.unionByName(blocks)


def _find_blocks_to_split(blocks: DataFrame, depth: int) -> DataFrame:
    """Return oversized blocks whose `comparisons` cost more than generating sub-block rows."""
    num_shards = F.ceil(F.col("size") / SHARD_ITEMS)
    remaining_items = num_shards * (F.col("slack") + depth) - F.col("position")
    oversized = blocks.filter(F.col("sets") > BLOCK_SETS).groupBy("block")
    costs = oversized.agg(
        _estimate_comparisons().alias("comparisons"),
        F.sum(remaining_items).alias("rows"),
    )
    return costs.filter(F.col("rows") * COMPARISONS_PER_ROW < F.col("comparisons"))


def _split_blocks(oversized: DataFrame, ranked: DataFrame, depth: int) -> DataFrame:
    """Assign each entry to one sub-block per later prefix item, keeping its block as `parent`."""
    next_items = ranked.filter(f"position <= slack + {depth}").select(
        "set_id", "item", "position", "rarity", (F.col("slack") + depth).alias("prefix")
    )
    entries = oversized.selectExpr(
        "block AS parent", "rarity AS reached", "set_id", "size", "parity", "slack"
    ).withColumn("prefix", F.col("slack") + depth)
    split = _tiled_join(entries, next_items, "set_id", "prefix", "item").filter(
        "rarity > reached"
    )
    return split.withColumn("block", F.xxhash64("parent", "item")).drop(
        "item", "reached", "prefix"
    )


def _sized(entries: DataFrame) -> DataFrame:
    """Add the block size (`sets`) to `entries` and drop singleton blocks."""
    sizes = entries.groupBy("block").agg(F.count("*").alias("sets")).filter("sets > 1")
    return materialize(
        join_lookups(entries, Lookup(sizes, ["block"], derived_from=entries))
    )


def _estimate_comparisons() -> Column:
    """Return an aggregate that estimates the number of pairwise comparisons within blocks."""
    return F.sum(F.col("sets") / 2)


def _candidates(blocks: DataFrame, bound: Fraction) -> DataFrame:
    """Generate candidate pairs that share a block and pass the size and parity filters.

    Each item flips one bit of its set's parity, so the Hamming distance is a lower bound on the
    symmetric difference. Both filters run in the join condition, so pruned pairs are never emitted.
    """
    entries = blocks.select("block", "sets", "set_id", "size", "parity")
    left, right = (
        entries.toDF("block", "sets", f"set_{side}", f"size_{side}", f"parity_{side}")
        for side in "ab"
    )
    min_diff_size = F.expr(
        "greatest(abs(size_a - size_b), bit_count(parity_a ^ parity_b))"
    )
    pairs = _tiled_join(left, right, "block", "sets", "set_b")
    pairs = pairs.filter("set_a < set_b").filter(_meets_threshold(min_diff_size, bound))
    return pairs.select("set_a", "set_b", "size_a", "size_b").distinct()


def _verify_candidates(
    candidates: DataFrame, ranked: DataFrame, bound: Fraction
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `bound`."""
    items_a = ranked.select("set_id", "size", "item").toDF("set_a", "size_a", "item")
    items_b = ranked.select("set_id", "item").toDF("set_b", "item")
    candidate_items = _tiled_join(candidates, items_a, "set_a", "size_a", "item")
    shared_items = candidate_items.join(items_b, ["set_b", "item"])
    overlaps = shared_items.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    intersection_size = F.col("shared")
    union_size = F.expr("size_a + size_b - shared")
    matches = overlaps.filter(_meets_threshold(union_size - intersection_size, bound))
    return matches.select(
        "set_a", "set_b", "shared", (intersection_size / union_size).alias("jaccard")
    )


def _meets_threshold(diff_size: Column, bound: Fraction) -> Column:
    """Check if sets differing in `diff_size` items meet `bound`, using exact integer arithmetic."""
    max_ratio = (1 - bound) / (1 + bound)
    return (
        diff_size * max_ratio.denominator
        <= F.expr("size_a + size_b") * max_ratio.numerator
    )


def _expand_to_duplicate_sets(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand matches between canonical sets to their duplicates and add pairs of identical sets."""
    duplicated_sets = sets.filter("set_id = original AND copies > 1")
    pairs = matches.union(
        duplicated_sets.select("set_id", "original", "size", F.lit(1.0))
    )
    pairs = pairs.toDF("original_a", "original_b", "shared", "jaccard")
    canonical_sets = sets.filter("set_id = original").select("original", "copies")
    count_lookups = (
        Lookup(
            canonical_sets.toDF(f"original_{side}", f"copies_{side}"),
            [f"original_{side}"],
        )
        for side in "ab"
    )
    pairs = join_lookups(materialize(pairs), *count_lookups)
    for side in "ab":
        cols = f"original_{side}", f"copies_{side}", f"set_{side}"
        pairs = _tiled_join(
            pairs, sets.select("original", "copies", "set_id").toDF(*cols), *cols
        )
    return pairs.filter("original_a != original_b OR set_a < set_b").select(
        F.least("set_a", "set_b").alias("set_a"),
        F.greatest("set_a", "set_b").alias("set_b"),
        "shared",
        "jaccard",
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, count_col: str, right_id_col: str
) -> DataFrame:
    """Join on `key`, salting the right side into tiles to spread large keys across tasks.

    `count_col` holds the number of right-side rows per key.
    """
    num_tiles = F.ceil(F.col(count_col) / TILE_ROWS)
    left = left.withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    right = right.withColumn("_tile", F.pmod(F.xxhash64(right_id_col), num_tiles)).drop(
        count_col
    )
    return (
        repartition_by_hash(left, key, "_tile")
        .join(right.hint("merge"), [key, "_tile"])
        .drop("_tile")
    )
