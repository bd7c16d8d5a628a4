"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir` is
the dataset directory, which also holds the toxicity labels. All stages except the last return the
document schema and drop any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import mixing, near_duplicates, pii, queries, tables, toxicity
from orderstar.llm.pii_examples import generate_synthetic_examples
from orderstar.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    model = queries.train_toxicity_model(docs, tables.labels(spark, sf_dir))
    return toxicity.drop_toxic(docs.select(*COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Identical rows are reduced to one. Texts without words are never treated as near-duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    redacted = pii.redact(
        docs.select(*COLUMNS), pii.fit_span_model(generate_synthetic_examples(spark))
    )
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times.

    Documents are not split and keep their ids. Those without words belong to no block and are
    dropped.
    """
    return mixing.select_whole_documents(
        docs.select(*COLUMNS), queries.build_weighted_mix(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence.

    Every occurrence of a repeated document is packed.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result to shared storage."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
