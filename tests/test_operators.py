"""Test the generic operators against brute-force results on random data with hot keys and nulls."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from orderstar.operators import set_similarity
from orderstar.operators.components import connected_components
from orderstar.operators.concurrency import run_concurrently
from orderstar.operators.edit_blocks import one_edit_blocks
from orderstar.operators.joins import (
    Lookup,
    join_lookups,
    find_new_keys,
    prefilter_by_batch_keys,
)
from orderstar.operators.numbering import add_sequential_ids, with_running_total
from orderstar.operators.quantiles import exact_quantiles
from orderstar.operators.ranking import get_label_ranks, top_n_dense_ranks_per_group
from orderstar.operators.sampling import stratified_sample
from tests.builders import Outage, make_dataframe
from tests.comparison import sort_rows, collect_rows, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookups_matches_standard_joins(spark, rng, either_size, how):
    rows = [
        (k, rng.choice([1, 1, None, k]), rng.choice(["a", "b", None]))
        for k in range(300)
    ]
    df = make_dataframe(spark, "id int, x int, y string", rows)
    x_lookup = make_dataframe(
        spark, "x int, p int", [(None, 0), *((k, -k) for k in range(1, 300, 2))]
    )
    xy_lookup = make_dataframe(
        spark, "x int, y string, q int", [(1, "a", 5), (1, None, 6), (999, "b", 7)]
    )
    joined_df = join_lookups(
        df, Lookup(x_lookup, ["x"]), Lookup(xy_lookup, ["x", "y"], x_lookup), how=how
    )
    expected_df = df.join(x_lookup, "x", how).join(xy_lookup, ["x", "y"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        expected_df.select(joined_df.columns)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize(
    ("price", "partitions"),
    [("id", 1), ("100", 200)],
    ids=["distinct rows", "exact copies"],
)
def test_join_lookups_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key, price, partitions
):
    """Distinct rows are distributed individually, and exact duplicates by input partition."""
    skewed_df = spark.range(0, 8000, numPartitions=partitions).selectExpr(
        f"{price} AS price", f"if(id % 4 = 0, id, {hot_key}) AS id"
    )
    names_df = spark.range(8000).selectExpr("id", "string(id) AS name")
    joined_df = join_lookups(skewed_df, Lookup(names_df, ["id"]), how="left")
    partition_sizes = Counter(
        pid for pid, _ in collect_rows(joined_df.select(F.spark_partition_id(), "name"))
    )
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 0.3 * 8000


def test_find_new_keys_uses_null_safe_equality(spark, either_size):
    stored_df = make_dataframe(
        spark, "x int, y int", [(1, None), (1, None), (2, 2), (None, None)]
    )
    batch_df = make_dataframe(
        spark, "x int, y int", [(1, None), (None, 1), (2, 3), (None, None)]
    )
    assert collect_sorted_rows(find_new_keys(stored_df, batch_df, ["x", "y"])) == [
        (None, 1),
        (2, 3),
    ]


def test_large_table_is_prefiltered_by_small_batch_keys(spark):
    stored_df = spark.range(3_000_000).selectExpr("nullif(id, 7) AS id")
    batch_df = make_dataframe(spark, "id bigint", [(5,), (5,), (None,), (-1,)])
    assert collect_sorted_rows(
        prefilter_by_batch_keys(stored_df, batch_df, ["id"])
    ) == [(None,), (5,)]
    assert collect_rows(find_new_keys(stored_df, batch_df, ["id"])) == [(-1,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_ids_do_not_depend_on_partitioning(spark, rng, as_if_large, partitions):
    names = [
        (None,),
        ("",),
        ("Z",),
        ("a",),
        ("￿",),
        ("🌶",),
        *((str(k),) for k in range(200)),
    ]
    rng.shuffle(names)
    df = make_dataframe(spark, "name string", names).repartition(partitions)
    expected = [(k, name) for k, (name,) in enumerate(sort_rows(names), 11)]
    assert (
        collect_sorted_rows(add_sequential_ids(df, "id", ["name"], after=10))
        == expected
    )


def test_unordered_ids_are_contiguous_and_stable(spark):
    df = spark.range(0, 1000, numPartitions=9).filter(
        "id % 7 = 0 AND id NOT BETWEEN 200 AND 600"
    )
    numbered_df = add_sequential_ids(df, "n")
    assert [n for n, _ in collect_sorted_rows(numbered_df)] == list(
        range(1, df.count() + 1)
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(numbered_df)


def test_running_totals_accumulate_across_partitions(spark, rng, as_if_large):
    values = [rng.randint(-50, 100) for _ in range(200)]
    df = make_dataframe(spark, "id int, value int", enumerate(values)).repartition(5)
    expected = [
        (k, values[k], k + 1, total, sum(values))
        for k, total in enumerate(accumulate(values))
    ]
    assert collect_sorted_rows(with_running_total(df, "value", ["id"])) == expected


def test_tied_rows_get_same_dense_rank(spark):
    scores_df = make_dataframe(
        spark, "menu string, score int", [(None, n) for n in (6, 6, 5, 4, 3, 2, 2, 1)]
    )
    ranks_df = top_n_dense_ranks_per_group(scores_df, ["menu"], "score", 5).select(
        "rnk"
    )
    assert [rank for (rank,) in collect_sorted_rows(ranks_df)] == [1, 1, 2, 3, 4, 5, 5]


def test_label_ranks_match_full_sort(spark, rng):
    scores = {label: rng.randint(1, 4) for label in [None, *"abcdefghij"]}
    ranked_labels = [
        label
        for _, label in sort_rows((-score, label) for label, score in scores.items())
    ]
    scores_df = make_dataframe(
        spark,
        "city string, name string, n int",
        [(None, *item) for item in scores.items()],
    )
    labels_df = make_dataframe(
        spark, "city string, name string", [(None, None), (None, "h"), (None, "new")]
    )
    assert collect_sorted_rows(
        get_label_ranks(labels_df, scores_df, ["city"], "n", "name")
    ) == [(None, label, ranked_labels.index(label) + 1) for label in (None, "h")]


def test_exact_quantiles_match_full_sort(spark, rng, as_if_large):
    groups = {
        None: [Decimal(rng.randint(-300_000, 900_000)) / 100 for _ in range(100)],
        "ties": [rng.choice([0, 999, 1000, 1001]) for _ in range(301)],
        "one": [5],
    }
    quantiles = {"q07": 0.07, "q50": 0.5, "q99": 0.99, "top": 1}
    counts = [
        (name, *item)
        for name, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram_df = make_dataframe(
        spark, "name string, value decimal(10,2), n bigint", counts
    )

    def compute_quantiles(values):
        ranks = (math.ceil(Fraction(str(q)) * len(values)) for q in quantiles.values())
        return [sorted(values)[rank - 1] for rank in ranks]

    expected = sort_rows(
        (name, len(values), *compute_quantiles(values))
        for name, values in groups.items()
    )
    assert (
        collect_sorted_rows(
            exact_quantiles(histogram_df, ["name"], "value", "n", quantiles)
        )
        == expected
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    def draw_sample(partitions: int, seed: int) -> list[tuple]:
        df = spark.range(0, 50_000, numPartitions=partitions).selectExpr(
            "id",
            "CASE WHEN id < 3 THEN 'tiny' WHEN id < 40 THEN 'small' END AS stratum",
        )
        sample_df = stratified_sample(
            df, ["stratum"], "id", lambda n: F.ceil(n / 10) + 5, seed
        )
        return collect_sorted_rows(sample_df)

    sample = draw_sample(partitions=3, seed=1)
    sample_sizes = Counter(row[1:] for row in set(sample))
    assert sample_sizes == {("tiny", 3): 3, ("small", 37): 9, (None, 49_960): 5001}
    decile_counts = Counter(row[0] // 5000 for row in sample)
    assert all(410 < decile_counts[decile] < 590 for decile in range(10))
    assert (
        sample == draw_sample(partitions=8, seed=1) != draw_sample(partitions=3, seed=2)
    )


def test_connected_components_handles_long_chain_hub_and_pair(spark, rng):
    nodes = rng.sample(range(-500, 500), 402)
    chain = nodes[:300]
    hub = nodes[300:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *product(hub[:1], hub),
        pair,
        pair[::-1],
        (900, 900),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, hub, pair)
        for node in component
    ]
    components_df = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_strings_share_block_iff_within_edit_distance_one(spark):
    texts = ["".join(letters) for n in range(5) for letters in product("a🌶é", repeat=n)]
    blocks = defaultdict(set)
    blocks_df = one_edit_blocks(
        make_dataframe(spark, "text string", [(text,) for text in texts]), "text"
    )
    for text, block in blocks_df.collect():
        blocks[block].add(text)

    def generate_edits(text: str) -> set[str]:
        edit_ops = product(range(len(text) + 1), (0, 1), ["", *"a🌶é"])
        return {
            text[:pos] + letter + text[pos + num_deleted :]
            for pos, num_deleted, letter in edit_ops
        }

    candidate_pairs = {
        pair for members in blocks.values() for pair in product(members, repeat=2)
    }
    assert candidate_pairs == {
        (text, other) for text in texts for other in generate_edits(text) & set(texts)
    }


@pytest.mark.parametrize(
    ("threshold", "min_size", "block_sets", "shard_items"),
    [(0.7, 5, 200, 100_000), (0.7, 5, 3, 8), (0.5, 1, 3, 100_000), (1, 2, 3, 8)],
)
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, rng, monkeypatch, threshold, min_size, block_sets, shard_items
):
    monkeypatch.setattr(set_similarity, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(set_similarity, "COMPARISONS_PER_ROW", 1)
    monkeypatch.setattr(set_similarity, "TILE_ROWS", block_sets)
    monkeypatch.setattr(set_similarity, "SHARD_ITEMS", shard_items)
    sets = [{0, *rng.sample(range(1, 16), rng.randint(0, 9))} for _ in range(250)]
    sets += [set(range(20, 26))] * 9 + [set(range(20, 27))] * 4
    sets += [set(range(100, 200)), set(range(100, 170)), set(range(131, 200))]
    rng.shuffle(sets)
    members = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ] * 2
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size
        and Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))
    ]
    members_df = make_dataframe(spark, "set_id bigint, item bigint", members)
    assert (
        collect_sorted_rows(
            set_similarity.find_similar_sets(members_df, threshold, min_size)
        )
        == expected
    )


def test_block_row_count_scales_linearly_with_set_size(spark, monkeypatch):
    def count_block_rows(set_size: int) -> int:
        row_counts = []
        monkeypatch.setattr(
            set_similarity,
            "_sized",
            lambda df: row_counts.append(df.count()) or original_sized(df),
        )
        members_df = spark.range(300 * set_size * 5 // 4).selectExpr(
            "id % 300 set_id", "id DIV 300 item"
        )
        set_similarity.find_similar_sets(
            members_df.filter("pmod(hash(set_id, item), 5) > 0"), 0.7, 5
        )
        return sum(row_counts)

    original_sized = set_similarity._sized
    original_candidates = set_similarity._candidates
    # Only the blocking stage is measured, so skip candidate pair verification.
    monkeypatch.setattr(
        set_similarity, "_candidates", lambda *args: original_candidates(*args).limit(0)
    )
    small_count = count_block_rows(200)
    large_count = count_block_rows(800)
    assert large_count <= 4.5 * small_count and large_count <= 300 * 800


def test_run_concurrently_raises_after_other_steps_finish(spark):
    def fail():
        raise Outage

    results = []
    with pytest.raises(Outage):
        run_concurrently(spark, fail, lambda: results.append(spark.range(5).count()))
    assert results == [5]
