"""Resolve LSH buckets into exact connected components, verifying about one pair per document.

Each bucket is processed in tiles of bounded size. Within a tile, a bitmap filter prunes pairs with
no false negatives. The remaining pairs are verified on their full shingle sets, most likely first,
skipping those already connected. A tile therefore emits fewer links than it has documents.

The first pass compares documents only within small partitions of a bucket, which connects nearly
every duplicate cluster. The second pass is exhaustive but covers only unconnected pairs: members
outside a bucket's largest component are compared with all other members.

The cost is quadratic only for a large bucket whose members are similar but below the threshold,
and that work consists of bitmap comparisons distributed across all tasks.
"""

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.shingles import bitmap_word_count, parity_bitmap, shingle_sets
from orderstar.llm.tasks import Columns, map_partitions, map_texts
from orderstar.operators.components import connected_components
from orderstar.operators.joins import Lookup, join_lookups
from orderstar.operators.partitioning import repartition_by_hash
from orderstar.sources.scratch import materialize

# Target weight per tile side in the first and second pass. A document's weight is its shingle count
# (8 bytes per shingle) plus a fixed overhead that limits the number of short documents per tile.
FIRST_TILE = 100_000
TILE = 250_000
DOCUMENT_WEIGHT = 200
# Buckets per document in the first pass. Their partitions overlap, connecting documents across tiles.
FIRST_BUCKETS = 3
# Maximum links between roots to merge in one task (16 MB). Above this, the merge is distributed.
LINKS_PER_TASK = 1_000_000

_MEMBERSHIP = "node long, component long"


class SimilarityConfig(NamedTuple):
    """Shingle size in words and the minimum Jaccard similarity, in percent, to link two texts."""

    shingle_words: int = 5
    percent: int = 80

    def allows(self, overlap, total_size):
        """Check if two sets of combined `total_size` sharing `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def link_candidates(
    node_buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `component`) for linked nodes, equivalent to verifying all same-bucket pairs.

    `node_buckets` has one row per `node` (a `doc_id` in `texts`) with an array of its `buckets`.
    """
    candidates = materialize(_with_shingles(node_buckets, texts, similarity))

    first_buckets = F.slice("buckets", 1, FIRST_BUCKETS)
    singletons = candidates.withColumns(
        {"buckets": first_buckets, "component": F.col("node")}
    )
    links = materialize(
        _find_verified_links(_assign_tiles(singletons, exhaustive=False), similarity)
    )
    components = _components(links)

    clustered = candidates.join(components, "node", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    new_links = materialize(
        _find_verified_links(_assign_tiles(clustered, exhaustive=True), similarity)
    )
    return components if new_links.isEmpty() else _components(links.union(new_links))


def _with_shingles(
    node_buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each node's shingle set and its size, using the minimum text if an id has several."""

    def shingle_batch(batch: pa.RecordBatch, batch_texts: pa.Array):
        doc_shingles = shingle_sets(batch_texts, similarity.shingle_words)
        return {
            "node": batch["node"],
            "buckets": batch["buckets"],
            "size": [len(shingles) for shingles in doc_shingles],
            "shingles": [shingles.tobytes() for shingles in doc_shingles],
        }

    # Candidates grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    joined = texts.withColumnRenamed("doc_id", "node").join(
        node_buckets.hint("shuffle_hash"), "node"
    )
    deduplicated = joined.groupBy("node", "buckets").agg(F.min("text").alias("text"))
    return map_texts(
        deduplicated,
        shingle_batch,
        "node long, buckets array<long>, size long, shingles binary",
    )


def _assign_tiles(candidates: DataFrame, exhaustive: bool) -> DataFrame:
    """Assign the members of each bucket with multiple components to tiles (`row`, `column`).

    A member is on the probe side (`asks`) in the tiles of its row and on the build side (`answers`)
    in the tiles of its column. The first pass uses only the diagonal tiles.
    """
    members = candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(F.col("size") + DOCUMENT_WEIGHT).alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.sum("weight").alias("weight"),
        F.max(F.struct("weight", "component")).alias("largest"),
    )
    bucket_stats = materialize(bucket_stats.filter("largest.weight < weight"))
    bucket_weights = bucket_stats.withColumnRenamed("weight", "count")
    unresolved = join_lookups(
        members, Lookup(bucket_stats, ["bucket"], key_counts=bucket_weights)
    )

    member_hash = F.xxhash64("bucket", "node")
    if exhaustive:
        num_rows = F.ceil((F.col("weight") - F.col("largest.weight")) / TILE)
        num_columns = F.ceil(F.col("weight") / TILE)
        is_outside_largest = F.col("component") != F.col("largest.component")
        is_probe = is_outside_largest & (F.col("row") == F.pmod(member_hash, num_rows))
        column = F.pmod(member_hash, num_columns)
        tile_columns = F.when(
            is_probe, F.sequence(F.lit(0), num_columns - 1)
        ).otherwise(F.array(column))
        assignments = unresolved.withColumn(
            "row", F.explode(F.sequence(F.lit(0), num_rows - 1))
        )
        assignments = assignments.withColumn("column", F.explode(tile_columns))
        side_flags = {"asks": is_probe, "answers": F.col("column") == column}
    else:
        tile_index = F.pmod(member_hash, F.ceil(F.col("weight") / FIRST_TILE))
        assignments = unresolved.withColumns({"row": tile_index, "column": tile_index})
        side_flags = {"asks": F.lit(True), "answers": F.lit(True)}
    return assignments.withColumns(side_flags).drop("weight", "largest")


def _find_verified_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tile_keys = ("bucket", "row", "column")
    grouped = repartition_by_hash(tiles, *tile_keys).groupBy(*tile_keys)
    return grouped.applyInArrow(
        lambda tile: _link_tile(tile, similarity), "a long, b long"
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough verified links to connect each probe row to all similar build-side rows."""
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, components, sizes, is_probe, is_build = (
        tile[name].to_numpy().copy()
        for name in ("node", "component", "size", "asks", "answers")
    )
    doc_shingles = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    build_indices = np.flatnonzero(is_build)
    build_sizes = sizes[build_indices]

    @cache
    def get_build_bitmaps(num_words: int) -> np.ndarray:
        return np.array(
            [parity_bitmap(doc_shingles[index], num_words) for index in build_indices]
        )

    def find_candidates(probe: int) -> np.ndarray:
        """Return rows in other components that pass the size and bitmap filters, closest first."""
        size = int(sizes[probe])
        size_bounds = (
            -(-size * similarity.percent // 100),
            size * 100 // similarity.percent + 1,
        )
        eligible = np.arange(*np.searchsorted(build_sizes, size_bounds))
        eligible = eligible[components[build_indices[eligible]] != components[probe]]
        if not len(eligible):
            return eligible
        num_words = bitmap_word_count(size)
        diff_bits = get_build_bitmaps(num_words)[eligible] ^ parity_bitmap(
            doc_shingles[probe], num_words
        )
        hamming_dist = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        total_size = size + build_sizes[eligible]
        may_match = similarity.allows((total_size - hamming_dist) // 2, total_size)
        return build_indices[
            eligible[may_match][np.argsort(hamming_dist[may_match], kind="stable")]
        ]

    links = []
    for probe in np.flatnonzero(is_probe):
        candidates = find_candidates(probe)
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(
                np.intersect1d(
                    doc_shingles[probe], doc_shingles[candidate], assume_unique=True
                )
            )
            if similarity.allows(overlap, sizes[probe] + sizes[candidate]):
                links.append((nodes[probe], nodes[candidate]))
                components[components == components[candidate]] = components[probe]
                candidates = candidates[components[candidates] != components[probe]]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with its `component`, the smallest node id reachable from it.

    A tile's links are stored together, so a local union-find per batch resolves most components.
    The remaining step merges the roots that different batches assigned to the same node.
    """
    local_components = map_partitions(
        links, lambda batches: (_union_find([b]) for b in batches), _MEMBERSHIP
    )
    min_component = F.min("component").over(Window.partitionBy("node"))
    node_roots = materialize(
        local_components.repartition("node")
        .distinct()
        .withColumn("root", min_component)
    )
    root_links = (
        node_roots.filter("component != root")
        .select("component", "root")
        .toDF("a", "b")
    )
    merged_roots = _merge_component_roots(root_links).toDF("root", "component")
    members = node_roots.filter("component = root").drop("component")
    resolved = join_lookups(members, Lookup(merged_roots, ["root"]), how="left")
    return materialize(
        resolved.select("node", F.coalesce("component", "root").alias("component"))
    )


def _merge_component_roots(root_links: DataFrame) -> DataFrame:
    if root_links.count() > LINKS_PER_TASK:
        return materialize(connected_components(root_links).select("node", "component"))
    single_partition = root_links.repartition(1)
    return materialize(
        map_partitions(
            single_partition, lambda batches: [_union_find(batches)], _MEMBERSHIP
        )
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Columns:
    """Merge each link's larger root into its smaller one and compress paths until convergence."""
    endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, links = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *endpoints]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (roots := np.sort(parent[links], axis=1)).size and (
        roots[:, 0] < roots[:, 1]
    ).any():
        np.minimum.at(parent, roots[:, 1], roots[:, 0])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return {"node": nodes, "component": nodes[parent]}
