"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re

import pytest

from orderstar.llm import pii, queries
from orderstar.llm.pii_examples import generate_synthetic_examples
from tests.comparison import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_table


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# Sentences outside the training set, mapped to their expected redacted output.
REDACTION_CASES = {
    "Mail ann@example.org or ring +44 20 7946 0958.": "Mail [EMAIL] or ring [PHONE].",
    "🌶 4111 1111 1111 1111 from 10.0.0.1": "🌶 [CARD] from [IP]",
    "a.b@1.2.3.4 overlaps": "[EMAIL] overlaps",
    "Two cards: 4111111111111111 5500005555555559": "Two cards: [PAYMENT] [PAYMENT]",
    "You can call her at (212) 555-0147 tonight": "You can call her at [TELEPHONE] tonight",
    "My mobile is 9876543210.": "My mobile is [TELEPHONE].",
    "Try ravi [at] example [dot] org instead": "Try [MAILBOX] instead",
    "His SSN is 123-45-6789": "His SSN is [IDENTITY]",
    "Wire it to DE89 3704 0044 0532 0130 00 today": "Wire it to [IBAN] today",
    'export TOKEN="0f1e2d3c4b5a69788796a5b4c3d2e1f0"': 'export TOKEN="[SECRET]"',
    "She was born 1984-03-17 in Pune": "She was born [BIRTHDAY] in Pune",
    "Login from 2001:db8:85a3:8d3:1319:8a2e:370:7348 failed": "Login from [HOST] failed",
}
NON_PII_TEXTS = [
    "Your order 9876543210 has shipped.",
    "Fixed in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0aabbccdd yesterday",
    "Published 2021-03-17 at 10:30:15, version 3.11.4",
    "The file has 123456789 bytes",
    "A number like 4111111111111112 fails the check; 999.1.1.1 is no address",
    "Find us at example.com or read the-quick-brown-fox-2024-edition",
]


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_rules(spark, model):
    rng = random.Random(8)
    fragments = [*"@.-+ ()a0🌶\n", "4111", "111111111111", "255", "256", "1.2."]
    fragments += ["x.yz", "+1 ", "a@b.c", "007"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(3000)),
    ]
    detections_df = pii.find_personal_data(documents(spark, enumerate(texts)), model)
    detected_kinds = set()
    for text, spans in collect_rows(detections_df.select("text", "spans")):
        rule_spans = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_RULES
        ]
        assert sorted(rule_spans) == sorted(find_reference_spans(text))
        detected_kinds.update(kind for kind, *_ in rule_spans)
    assert detected_kinds == set(REFERENCE_RULES)


def test_redaction_uses_context_and_preserves_other_columns(spark, model, capsys):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 2
    docs_df = documents(spark, [(None, text) for text in texts]).repartition(2)
    redacted_df = pii.redact(docs_df, model)
    assert sorted(collect_rows(redacted_df), key=str) == sorted(
        (
            (None, REDACTION_CASES.get(text, text), *rest)
            for _, text, *rest in collect_rows(docs_df)
        ),
        key=str,
    )
    redacted_df.explain()
    assert not re.search("Python|Arrow|Pandas|UDF", capsys.readouterr().out)


def test_probabilities_are_calibrated_on_held_out_examples(spark, model):
    held_out_df = (
        generate_synthetic_examples(spark, 12_000)
        .offset(8000)
        .withColumnRenamed("spans", "true_spans")
    )
    detections_df = pii.find_personal_data(
        held_out_df, model, dict.fromkeys(pii.KINDS, 0.0)
    )
    scored_spans = [
        (span["probability"], bool(true_spans))
        for true_spans, spans in collect_rows(
            detections_df.select("true_spans", "spans")
        )
        for span in spans
        if span["kind"] not in REFERENCE_RULES
    ]
    for low, high in ((0, 0.3), (0.3, 0.7), (0.7, 1)):
        predicted, observed = map(
            sum, zip(*(bin_spans := [s for s in scored_spans if low <= s[0] <= high]))
        )
        assert abs(predicted - observed) / len(bin_spans) < 0.1


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    n = 300_000
    long_texts = [
        "1" * n,
        "1 " * (n // 2),
        "a" * n + "@",
        "a@" + "b." * (n // 3),
        "+1" + "(" * n,
    ]
    texts = [*long_texts, "é x@y.zz" * 20_000]
    redacted_df = pii.redact(documents(spark, enumerate(texts)), model).select(
        "doc_id", "text"
    )
    expected = [*long_texts[:3], "[EMAIL].", long_texts[4], "é [EMAIL]" * 20_000]
    matches = [
        text == expected_text
        for (_, text), expected_text in zip(collect_sorted_rows(redacted_df), expected)
    ]
    assert matches == [True] * 6


def test_sample_dataset_report_matches_reference_spans(
    spark, sample_dir, model, monkeypatch
):
    monkeypatch.setattr(pii, "fit_span_model", lambda examples: model)
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    rows = collect_rows(queries.personal_data_report(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = find_reference_spans(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and reported_spans.startswith(serialized)
        assert reported_spans.count("secret") == texts[doc_id].lower().count(
            'token = "'
        )


def test_handles_empty_input_and_rejects_insufficient_training_data(spark, model):
    assert pii.redact(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="need more candidates"):
        pii.fit_span_model(generate_synthetic_examples(spark, 2))
