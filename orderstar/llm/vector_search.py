"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Each vector is augmented with one component that gives all vectors the same norm, which reduces
maximum inner product search to nearest neighbor search. Vectors are keyed by their nearest pivot
and their radius (the distance to that pivot), then sorted by that key into shards. By the triangle
inequality, the difference between two radii is a lower bound on the query-to-vector distance.

A query first searches one shard of its nearest pivot. That yields a search radius: the distance
within which its top k must lie. It is then routed only to shards that overlap the search radius,
scans their annuli nearest first, and stops once they fall outside the shrinking search radius.
Most clustered data is pruned. No exact index can prune uniformly distributed high-dimensional
data, and in that case the search degrades to a blocked matrix multiplication.

Vectors are integer arrays, so scores are exact. Vectors that are null or contain a null are
ignored, and shorter ones are zero-padded. Rows are not deduplicated by id.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.tasks import map_partitions
from orderstar.operators.joins import fits_broadcast
from orderstar.operators.partitioning import get_shuffle_partitions, repartition_by_hash
from orderstar.sources.scratch import materialize

QUERIES_PER_BLOCK = 1024
VECTORS_PER_ANNULUS = 256
SALTS_PER_PIVOT = 128

_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
# Widen each search radius by this fraction of the vector norm to allow for rounding error.
_TOLERANCE = 1e-6


class PivotSpace(NamedTuple):
    """The pivots in augmented space and the squared norm shared by all augmented vectors."""

    pivots: np.ndarray
    squared_length: float

    @property
    def dimensions(self) -> int:
        return self.pivots.shape[1] - 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Append the norm-equalizing component to indexed `vectors`. For queries it is 0."""
        remainder = np.maximum(self.squared_length - _squared_norms(vectors), 0)
        return np.column_stack([vectors, np.sqrt(remainder)])

    def radii(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each query or augmented vector to each pivot."""
        products = points @ self.pivots[:, : points.shape[1]].T
        squared = (
            _squared_norms(points)[:, None] + _squared_norms(self.pivots) - 2 * products
        )
        return np.sqrt(np.maximum(squared, 0))

    def reach(
        self, query_squared_norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return each query's search radius: the largest distance meeting its score threshold."""
        sum_sq = query_squared_norms + self.squared_length
        return np.sqrt(np.maximum(sum_sq - 2.0 * thresholds, 0)) + _TOLERANCE * np.sqrt(
            sum_sq
        )


class PivotIndex(NamedTuple):
    """The broadcast pivot space and the shard table.

    Each `shard` row holds its `pivot`, `inner` and `outer` radius, and `vectors` sorted by radius.
    """

    space: Broadcast
    shards: DataFrame


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Null and non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame,
    pivots: int = 32,
    sample_size: int = 8192,
    shard_size: int = 8192,
) -> PivotIndex:
    """Index every row of `vectors` (`vec_id`, `vector`), in shards of at most `shard_size`.

    Only the pivots are fitted on a sample, of at most `sample_size` rows; they affect performance
    but never the results. Duplicate vectors are distributed across shards by id.
    """
    valid = _filter_valid_vectors(vectors)
    space = vectors.sparkSession.sparkContext.broadcast(
        _fit_pivot_space(valid, pivots, sample_size)
    )

    def add_keys(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            radii = space.value.radii(
                space.value.lifted(_to_matrix(batch, space.value.dimensions))
            )
            keys = {"pivot": radii.argmin(axis=1), "radius": radii.min(axis=1)}
            yield {**keys, "vec_id": batch["vec_id"], "vector": batch["vector"]}

    def to_shards(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            radius = batch["radius"].to_numpy()
            pivot_starts = np.flatnonzero(np.diff(pivot, prepend=-1))
            offsets = np.union1d(
                pivot_starts, [*range(0, len(batch), shard_size), len(batch)]
            )
            for start, end in pairwise(offsets):
                yield {
                    "pivot": [pivot[start]],
                    "inner": [radius[start]],
                    "outer": [radius[end - 1]],
                    "vectors": [
                        _serialize_batch(
                            batch.slice(start, end - start).drop_columns("pivot")
                        )
                    ],
                }

    sort_keys = ("pivot", "radius", "vec_id")
    keyed = map_partitions(
        valid, add_keys, "pivot int, radius double, vec_id long, vector array<long>"
    )
    partitioned = keyed.repartitionByRange(get_shuffle_partitions(keyed), *sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    shards = map_partitions(
        ordered, to_shards, "pivot int, inner double, outer double, vectors binary"
    )
    shards_with_ids = shards.withColumn("shard", F.monotonically_increasing_id())
    return PivotIndex(space, materialize(shards_with_ids))


def search_top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return up to `k` top matches per query as (`query_id`, 1-based `rank`, `vec_id`, `score`).

    `queries` has the same columns as the indexed table. A query never matches its own id, and ties
    are broken by the smaller `vec_id`. Query rows with the same id share one ranking.
    """
    queries = _filter_valid_vectors(queries)
    initial = _search(
        index,
        queries.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)),
        k,
        home_only=True,
    )
    thresholds = (
        initial.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    joined = queries.join(thresholds.hint("shuffle_hash"), "vec_id", "left")
    joined = joined.withColumn("floor", F.coalesce("floor", F.lit(_NO_SCORE_THRESHOLD)))
    return _search(index, joined, k, home_only=False)


def search_shard(
    space: PivotSpace, shard: pa.RecordBatch, block: pa.RecordBatch, k: int
) -> tuple[np.ndarray, int]:
    """Find the top `k` matches in `shard` for each query in `block`.

    Returns rows of (query id, vector id, score) and the number of pairs scored.
    """
    ids = shard["vec_id"].to_numpy()
    radii = shard["radius"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    query_radii = block["radius"].to_numpy()[:, None]
    vectors = _to_matrix(shard, space.dimensions)
    queries = _to_matrix(block, space.dimensions)
    thresholds = block["floor"].to_numpy().copy()
    squared_norms = _squared_norms(queries)
    max_score = np.sqrt(squared_norms.max() * space.squared_length)
    if max_score >= 2.0**62:
        raise OverflowError(
            "the scores do not fit 64 bits; quantize with a smaller scale"
        )
    if max_score < 2.0**52:
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    starts = np.arange(0, len(ids), VECTORS_PER_ANNULUS)
    inner = radii[starts]
    outer = np.maximum.reduceat(radii, starts)
    lower_bounds = np.maximum(inner - query_radii, query_radii - outer)
    top_k, num_scored = np.empty((0, 3), np.int64), 0
    for annulus in np.argsort(lower_bounds.min(axis=0), kind="stable"):
        search_radii = space.reach(squared_norms, thresholds)
        if lower_bounds[:, annulus].min() > search_radii.max():
            break
        active = np.flatnonzero(lower_bounds[:, annulus] <= search_radii)
        annulus_rows = slice(starts[annulus], starts[annulus] + VECTORS_PER_ANNULUS)
        scores = (queries[active] @ vectors[annulus_rows].T).astype(np.int64)
        num_scored += scores.size
        not_self = query_ids[active, None] != ids[annulus_rows]
        if scores.shape[1] >= k:
            kth = np.partition(
                np.where(not_self, scores, _NO_SCORE_THRESHOLD), -k, axis=1
            )[:, -k]
            thresholds[active] = np.maximum(thresholds[active], kth)
        row, column = np.nonzero(not_self & (scores >= thresholds[active, None]))
        candidates = np.column_stack(
            [active[row], ids[annulus_rows][column], scores[row, column]]
        )
        top_k = np.vstack([top_k, candidates])
        top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
        rank = np.arange(1, len(top_k) + 1) - np.searchsorted(top_k[:, 0], top_k[:, 0])
        thresholds[top_k[rank == k, 0]] = top_k[rank == k, 2]
        top_k = top_k[rank <= k]
    return np.column_stack([query_ids[top_k[:, 0]], top_k[:, 1:]]), num_scored


def _search(
    index: PivotIndex, queries: DataFrame, k: int, home_only: bool
) -> DataFrame:
    """Route query blocks to their shards and rank the matches.

    Each task holds one shard and one block at a time.
    """
    space = index.space

    def route(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from _build_query_blocks(space.value, batch, home_only)

    def search_partition(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for is_block, payload in zip(
                batch["is_block"].to_pylist(), batch["vectors"]
            ):
                if not is_block:
                    shard = _deserialize_batch(payload)
                    continue
                top_k, _ = search_shard(
                    space.value, shard, _deserialize_batch(payload), k
                )
                yield {
                    "query_id": top_k[:, 0],
                    "vec_id": top_k[:, 1],
                    "score": top_k[:, 2],
                }

    metadata = index.shards.drop("vectors")
    if home_only:
        innermost = F.min(F.struct("inner", "outer", "shard")).alias("first")
        metadata = metadata.groupBy("pivot").agg(innermost).select("pivot", "first.*")
    blocks = map_partitions(
        queries, route, "pivot int, near double, far double, vectors binary"
    )
    routed = _join_on_pivot(blocks, materialize(metadata)).filter(
        "near <= outer AND far >= inner"
    )
    combined = index.shards.select(
        "shard", F.lit(False).alias("is_block"), "vectors"
    ).union(routed.select("shard", F.lit(True), "vectors"))
    ordered = repartition_by_hash(combined, "shard").sortWithinPartitions(
        "shard", "is_block"
    )
    hits = map_partitions(
        ordered, search_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _join_on_pivot(blocks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join query blocks to shard metadata on `pivot`, broadcasting the metadata if it fits.

    Otherwise salt the join to avoid skew, since the join key has low cardinality.
    """
    if fits_broadcast(metadata):
        return blocks.join(F.broadcast(metadata), "pivot")
    salted = blocks.withColumn(
        "lane", F.pmod(F.hash("vectors"), F.lit(SALTS_PER_PIVOT))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS_PER_PIVOT - 1)))
    replicated = metadata.withColumn("lane", all_salts)
    return salted.join(replicated.hint("shuffle_hash"), ["pivot", "lane"])


def _build_query_blocks(
    space: PivotSpace, batch: pa.RecordBatch, home_only: bool
) -> Iterator[dict]:
    """Yield per-pivot blocks of queries with similar radii, and the radius range each searches."""
    queries = _to_matrix(batch, space.dimensions)
    radii = space.radii(queries)
    search_radii = space.reach(_squared_norms(queries), batch["floor"].to_numpy())
    nearest_pivot = radii.argmin(axis=1)
    for pivot, radius in enumerate(radii.T):
        order = np.argsort(radius, kind="stable")
        order = order[nearest_pivot[order] == pivot] if home_only else order
        for start in range(0, len(order), QUERIES_PER_BLOCK):
            rows = order[start : start + QUERIES_PER_BLOCK]
            yield {
                "pivot": [pivot],
                "near": [(radius[rows] - search_radii[rows]).min()],
                "far": [(radius[rows] + search_radii[rows]).max()],
                "vectors": [
                    _serialize_batch(
                        batch.take(rows).append_column("radius", radius[rows])
                    )
                ],
            }


def _fit_pivot_space(vectors: DataFrame, pivots: int, sample_size: int) -> PivotSpace:
    """Find the maximum size and norm of all vectors, then fit pivots by k-means on a sample."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    dimensions, max_squared_norm = vectors.agg(
        F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    space = PivotSpace(np.zeros((1, (dimensions or 0) + 1)), max_squared_norm or 0.0)
    if dimensions is None:
        return space
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    points = space.lifted(
        _to_matrix(sample.combine_chunks().to_batches()[0], dimensions)
    )
    space = space._replace(pivots=points[:pivots])
    for _ in range(5):
        nearest = space.radii(points).argmin(axis=1)
        centroids = [
            points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)
        ]
        space = space._replace(pivots=np.array(centroids))
    return space


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return the batch's vectors as matrix rows, zero-padded or truncated to `dimensions`.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    lengths = batch["vector"].value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        batch["vector"].flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()
