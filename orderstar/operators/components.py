"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups
from orderstar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`, `size`) for each node with an edge (`a`, `b`) to another node.

    The component id is its smallest node id. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours. This shrinks any graph, even a long chain, by a
    constant factor, so it takes O(log n) iterations, each cheaper than the last.
    """
    mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not mappings or not edges.isEmpty():
        mapping = _merge_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        lookups = (Lookup(mapping.toDF(end, f"{end}_group"), [end]) for end in "ab")
        edges = _deduplicate_edges(
            join_lookups(edges, *lookups).select("a_group", "b_group").toDF("a", "b")
        )

    groups = _resolve_final_groups(mappings)
    components = groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookups(
        groups, Lookup(components, ["group"], derived_from=groups)
    ).drop("group")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges.filter("a != b").select(*endpoints).distinct())


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("id")) for end in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("group"))
    )


def _resolve_final_groups(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final group, working backwards from the last (smallest) mapping."""
    groups = mappings[-1]
    for later, earlier in pairwise(reversed(mappings)):
        final_groups = Lookup(
            groups.toDF("group", "final"), ["group"], derived_from=later
        )
        joined = join_lookups(earlier, final_groups, how="left")
        groups = joined.select("node", F.coalesce("final", "group").alias("group"))
    return materialize(groups)
