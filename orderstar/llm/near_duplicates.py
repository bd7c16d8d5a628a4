"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are deduplicated, so exact copies collapse to one row.
2. Each set's MinHash collections are paired into hash table keys, and sets that share a key are
   candidates. With the default banding, the false negative rate is 8e-6 at similarity 0.8 and
   3e-8 at 0.85.
3. Candidates are verified on their full shingle sets until the groups are exact (see `linking`).

Bucket sizes are not capped, and no step needs a whole bucket in one task or emits all its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderstar.llm.linking import SimilarityConfig, link_candidates
from orderstar.llm.shingles import Banding, shingle_sets
from orderstar.llm.tasks import map_texts
from orderstar.operators.joins import join_salted
from orderstar.sources.scratch import eager_shuffle_cleanup, materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: Banding = Banding(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every input row.

    `component_id` is the smallest id in the connected component and identifies the document to
    keep. Texts that are null or have no words are never linked. Duplicate input rows are preserved.
    A row with a null id joins the group of its exact duplicates if any of them has an id, and is
    kept otherwise.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with eager_shuffle_cleanup(docs.sparkSession):
        signatures = materialize(_compute_signatures(texts, similarity, banding))
        unique_signatures = materialize(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "halves")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("count"))
        )
        components = link_candidates(
            _assign_lsh_buckets(unique_signatures), texts, similarity
        )
        groups = unique_signatures.join(
            components.hint("shuffle_hash"), "node", "left"
        ).select("digest", F.coalesce("component", "node").alias("component"))
        doc_groups = join_salted(
            signatures.drop("halves"), groups, ["digest"], unique_signatures, how="left"
        )
    component = F.coalesce("component", "doc_id")
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    return doc_groups.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: Banding = Banding(),
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest `doc_id` in each group.

    If several rows share a retained id, including null, only the minimum row is kept.
    """
    groups = find_near_duplicate_groups(docs, similarity, banding)
    keep_flags = materialize(
        groups.groupBy("doc_id").agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("count")
        )
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    if not keep_flags.filter("count > 1").isEmpty():
        rows = rows.groupBy("doc_id").agg(F.min("row").alias("row"))
    # The dropped ids grow with the corpus, so never broadcast them.
    dropped_ids = keep_flags.filter("NOT kept").hint("shuffle_hash")
    return rows.join(dropped_ids, "doc_id", "left_anti").select("row.*")


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, banding: Banding
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch, batch_texts: pa.Array):
        doc_shingles = shingle_sets(batch_texts, similarity.shingle_words)
        half_keys = banding.half_keys(doc_shingles)
        offsets = np.arange(len(doc_shingles) + 1) * banding.collections
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in doc_shingles],
            "digest": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in doc_shingles
            ],
            "halves": pa.LargeListArray.from_arrays(offsets, half_keys.ravel()),
        }

    return map_texts(
        texts,
        hash_batch,
        "doc_id long, n_shingles long, digest binary, halves array<long>",
    )


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return (`node`, `buckets`) so that sets matching in two MinHash collections share a bucket.

    Before pairing, each half key is replaced by the smallest node id that has it, or dropped if it
    is unique to one node. This leaves most sets with no pairs. Near duplicates collide in hundreds
    of hash tables, but relabeling collapses those buckets into a few distinct keys.
    """
    half_keys = signatures.select("node", F.explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").agg(
        F.min("node").alias("name"), F.count("*").alias("count")
    )
    shared_keys = materialize(shared_keys.filter("count > 1"))
    relabeled = join_salted(
        half_keys, shared_keys.drop("count"), ["half"], key_counts=shared_keys
    )
    node_keys = relabeled.groupBy("node").agg(
        F.sort_array(F.collect_list("name")).alias("names")
    )

    def hash_key_pairs(first: Column, index: Column) -> Column:
        subsequent_keys = F.slice("names", index + 2, F.size("names"))
        return F.transform(subsequent_keys, lambda second: F.xxhash64(first, second))

    bucket_keys = F.array_distinct(F.flatten(F.transform("names", hash_key_pairs)))
    return node_keys.filter(F.size("names") >= 2).select(
        "node", bucket_keys.alias("buckets")
    )
