"""Queries that run the corpus operators with production settings, given `(spark, data_dir)`."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import (
    language_id,
    mixing,
    packing,
    pii,
    tables,
    toxicity,
    vector_search,
)
from orderstar.llm.linking import SimilarityConfig
from orderstar.llm.near_duplicates import find_near_duplicate_groups
from orderstar.llm.pii_candidates import HIGH_CONFIDENCE_RECOGNIZERS
from orderstar.llm.pii_examples import generate_synthetic_examples
from orderstar.llm.tokenizing import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` marks the 25% reserved for evaluation."""
    docs = tables.documents(spark, data_dir).withColumn(
        "held_out", tables.assign_fold(4) == 2
    )
    model = language_id.fit_languages(docs.filter("NOT held_out"))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(tables.documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `held_out` marks the 20% whose labels are not trained on."""
    docs = tables.documents(spark, data_dir)
    score = toxicity.toxicity_score(
        "text", train_toxicity_model(docs, tables.labels(spark, data_dir))
    )
    scored = docs.select(
        "doc_id", (tables.assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbors of every 50th embedding, quantized to 8 fractional bits."""
    vector = vector_search.quantize("embedding", scale=256).alias("vector")
    vectors = tables.embeddings(spark, data_dir).select("vec_id", vector)
    index = vector_search.build_index(vectors)
    return vector_search.search_top_k(index, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity on four-word shingles."""
    return find_near_duplicate_groups(
        tables.documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII `spans`, with counts and a digest of the high-confidence ones.

    Spans are formatted as `kind:start:end` and ordered by kind, then by start.
    """
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    detected = pii.find_personal_data(tables.documents(spark, data_dir), model)

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_RECOGNIZERS
        ),
        F.sha2(format_spans(HIGH_CONFIDENCE_RECOGNIZERS), 256).alias("base_sha256"),
        format_spans(pii.KINDS).alias("spans"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix the same size as the corpus."""
    sampled_counts = mixing.count_sampled_tokens(
        build_weighted_mix(tables.documents(spark, data_dir))
    )
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out 20% of `labels`."""
    return toxicity.fit_toxicity(docs, labels.filter(tables.assign_fold(5) != 0))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token IDs with their CRC-32 checksum."""
    pieces = packing.tokenize_and_split(
        docs, Vocabulary(docs.sparkSession, VOCABULARY_FILE)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def build_weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Mix `docs` by `SOURCE_WEIGHTS`, measured in words and capped at three epochs per source."""
    sized_docs = mixing.measure(docs)
    source_sizes = mixing.source_sizes(sized_docs)
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.mix_sources(
        sized_docs, mixing.compute_capped_targets(source_sizes, weights, max_epochs=3)
    )
