"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

Totals are additive, so each batch only needs to tokenize the documents that changed:

    totals = TokenTotals(spark, "hdfs:///corpus/token_totals")
    totals.commit("crawl-07", compute_token_deltas(inserted=count_tokens(new_docs, vocabulary)))
    totals.commit("takedown-3", compute_token_deltas(deleted=count_tokens(old_docs, vocabulary)))
    totals.read()
"""

import re
from functools import reduce
from urllib.parse import quote, unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.tasks import text_udf
from orderstar.llm.tokenizing import Vocabulary
from orderstar.sources.files import resolve

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_chars")

_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} long" for name in MEASURES)]
)
_COMMIT_NAME = re.compile(r"\d{10}-(.+)")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `KEYS` and `MEASURES` for each row. Null text has zero tokens."""
    count_udf = text_udf(
        lambda texts: pa.array(np.diff(vocabulary.encode(texts)[1])), "long"
    )
    return docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(vocabulary.version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("n_docs"),
        count_udf("text").alias("n_tokens"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
    )


def compute_token_deltas(
    inserted: DataFrame | None = None,
    deleted: DataFrame | None = None,
    revised: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Compute a batch's net change to each total from `count_tokens` results.

    `revised` is a (before, after) pair of counts for updated documents; an update may change
    their text, source, language or tokenizer. Rows are not deduplicated.
    """
    before, after = revised or (None, None)
    deltas = [
        counts.select(*KEYS, *((sign * F.col(name)).alias(name) for name in MEASURES))
        for sign, counts in ((1, inserted), (-1, deleted), (-1, before), (1, after))
        if counts is not None
    ]
    if not deltas:
        raise ValueError("a batch needs inserted, deleted or revised counts")
    return _sum_counts(reduce(DataFrame.union, deltas))


class TokenTotals:
    """Per-batch snapshots of the totals, stored in numbered subfolders of `folder`.

    Each snapshot is written to a staging path and renamed once complete. That single rename both
    publishes the totals and records the batch, so retries are idempotent. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._commits())

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read `KEYS` and `MEASURES` from the latest snapshot, or from that of batch `as_of`.

        Null keys form their own group. Groups whose documents were all deleted are omitted.
        """
        commits = self._commits()
        paths = list(commits.values())[-1:] if as_of is None else [commits[as_of]]
        return self._spark.read.schema(_SCHEMA).parquet(*paths)

    def commit(self, batch: str, deltas: DataFrame) -> bool:
        """Apply `deltas` and return True, or return False if `batch` is already committed.

        A batch that subtracts more than a total holds is rejected, leaving the totals unchanged.
        """
        if not batch:
            raise ValueError("a batch needs a name")
        commits = self._commits()
        if batch in commits:
            return False
        staging = f"{self._folder}/draft-{uuid4().hex}"
        file_system, staging_path = resolve(self._spark.sparkContext, staging)
        commit_name = f"{len(commits):010d}-{quote(batch, safe='')}"
        _, final_path = resolve(
            self._spark.sparkContext, f"{self._folder}/{commit_name}"
        )
        try:
            _sum_counts(
                self.read().union(deltas.select(*KEYS, *MEASURES))
            ).write.parquet(staging)
            staged = self._spark.read.schema(_SCHEMA).parquet(staging)
            if invalid := staged.filter(
                (F.least(*MEASURES) < 0) | (F.col("n_docs") == 0)
            ).first():
                raise ValueError(
                    f"batch {batch!r} removes what was never counted: {invalid}"
                )
            if not file_system.rename(staging_path, final_path):
                raise OSError(f"could not commit batch {batch!r} to {self._folder}")
        finally:
            file_system.delete(staging_path, True)
        return True

    def _commits(self) -> dict[str, str]:
        file_system, folder = resolve(self._spark.sparkContext, self._folder)
        entries = file_system.listStatus(folder) if file_system.exists(folder) else ()
        names = sorted(entry.getPath().getName() for entry in entries)
        matches = filter(None, map(_COMMIT_NAME.fullmatch, names))
        return {unquote(match[1]): f"{self._folder}/{match[0]}" for match in matches}


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
