"""End-to-end tests of the five pipeline stages. The injected texts and addresses are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from orderstar.llm import tables
from orderstar.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    random_words,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, plain_ids):
    words = random_words(random.Random(1), 400)
    base_text = " ".join(words[:200])
    injected_texts = {
        -1: base_text + " the end",
        -2: base_text.upper().replace("É", "é"),
        -3: base_text,
        -4: " ".join(words[200:300]) + " you pathetic idiot, you worthless scum",
        -5: " ".join(words[300:]) + " write to ann@example.org",
        -6: make_long_text(5000),
        **dict(enumerate(EDGE_CASE_TEXTS, 5000)),
    }
    rows = [(doc_id, text, None, None) for doc_id, text in injected_texts.items()]
    sample = tables.documents(spark, sample_dir)
    docs = with_conflicting_columns(sample).union(documents(spark, rows * 2))

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        assert name == "packing" or docs.dtypes == sample.dtypes
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }

    assert set(injected_texts) - set(id_counts["toxicity"]) == {-4}
    assert 0.8 < id_counts["toxicity"].total() / sample.count() < 0.95
    assert set(injected_texts) - set(id_counts["near_dedup"]) == {-1, -2, -4}
    assert (
        set(id_counts["near_dedup"].values()) == {1}
        and id_counts["pii"] == id_counts["near_dedup"]
    )

    texts = {row.doc_id: row.text for row in outputs["pii"]}
    assert texts[-5].endswith("write to [EMAIL]") and texts[-3] == base_text
    assert all(
        row.n_chars == len(row.text) for row in outputs["pii"] if row.text is not None
    )

    assert set(outputs["mixing"]) < set(outputs["pii"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2, 3}
    token_counts = Counter()
    for segment in outputs["packing"]:
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {
        k: n * (len(plain_ids(texts[k])) + 1) for k, n in id_counts["mixing"].items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
