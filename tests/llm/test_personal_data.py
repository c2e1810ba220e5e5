"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import time
from collections import defaultdict

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.llm import personal_data, queries
from shelfwatch.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    RULE_KINDS,
    extract_context_patterns,
    find_mentions,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_documents_with_ids,
    generate_text,
)

FRAGMENTS = [
    *"a_@.+- ()é٣",
    "1",
    "007",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "b.c",
    "+1 555",
]

SEED_TEXTS = [
    f"{generate_text(3, n)} Please call me on +1 555 010 {n:04}" for n in range(40)
]
FIRST_HOP_TEXTS = [
    f"Please call me on 0171 55501{n}\nThe night line: 0171 55501{n}" for n in range(6)
]
SECOND_HOP_TEXTS = ["The night line: 0171 999999", "Scribbled 0171 999999 somewhere"]


def extract_pii_matches(spark, texts, **config_kwargs):
    findings_df = personal_data.find_personal_data(
        make_documents(spark, texts), personal_data.BootstrapConfig(**config_kwargs)
    )
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, column(findings_df, "spans"), strict=True)
    ]


@settings(max_examples=500)
@for_all(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_seed_spans_match_reference_regexes(text):
    seeds = sorted(
        (span for span in find_mentions(text) if span[0]), key=lambda span: span[1]
    )
    assert seeds == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "+1", "a.", "1 ", "(12)", "a-", "+"]
)
def test_adversarial_input_runs_in_linear_time(unit):
    start = time.process_time()
    find_mentions(f"@ {unit * 100_000}")
    assert time.process_time() - start < 3


def test_prefilter_matches_all_mentions_and_skips_ordinary_numbers(spark):
    rng = random.Random(1)
    fragments = [*FRAGMENTS, "/", ",", "23", " 45", "(67)", " (89)"]
    texts = (
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(50_000)
    )
    positives = [
        *filter(find_mentions, texts),
        "+1 (2) - 3 . 4  5 ( 6 ) 7--8..9 0",
        "1.2.3.4",
    ]
    negatives = [
        "In 2024, 15 of 1,250,000 paid 12.50 on 3 May at 10:45.",
        f"1{'a' * 500_000}",
    ]
    docs = make_documents(spark, [*positives, *negatives])
    passed = column(
        docs.withColumn("passed", F.col("text").rlike(PII_PREFILTER_PATTERN)), "passed"
    )
    assert len(positives) > 10_000
    assert passed == [True] * len(positives) + [False] * len(negatives)


def test_bootstrap_discovers_identifiers_iteratively(spark):
    texts = [
        *SEED_TEXTS,
        *FIRST_HOP_TEXTS,
        *SECOND_HOP_TEXTS,
        "Order 48213377",
        "Please call me on 2026-03-04",
    ]
    first_round = extract_pii_matches(spark, texts, rounds=1, min_confidence=0.6)
    assert first_round[0] == [("phone", "+1 555 010 0000")]
    assert first_round[40] == [("context", "0171 555010")] * 2
    assert first_round[46:] == [[], [], [], []]
    expected = [("context", "0171 999999")]
    assert extract_pii_matches(spark, texts, min_confidence=0.6)[46:] == [
        expected,
        expected,
        [],
        [],
    ]


def test_bootstrap_follows_multi_hop_pattern_chain(spark):
    """Each pattern becomes trusted only after the previous one discovers a shared identifier."""
    words = ["amber", "birch", "cedar", "delta", "ember"]
    texts = []
    for hop, word in enumerate(words):
        values = [f"+1 555 010 {hop}00{n}" for n in range(6)]
        values += [f"0171 55501{n}" for n in range(max(hop - 1, 0), hop + 1)]
        texts += [f"{word} {word} {value}" for value in values]
    assert extract_pii_matches(spark, texts)[-1] == [("context", "0171 555014")]


def test_bootstrap_continues_when_only_confidences_increase(spark):
    seeds = [f"amber amber +1 555 010 {n:04}" for n in range(22)]
    shared = [
        f"{word} {word} 0171 55501{n}" for word in ("amber", "birch") for n in range(8)
    ]
    matches = extract_pii_matches(spark, [*seeds, *shared, "birch birch 0171 999999"])
    assert matches[-1] == [("context", "0171 999999")]


def test_duplicates_and_ambiguous_contexts_yield_no_trusted_patterns(spark):
    duplicates = ["Write to a@example.org"] * 50
    ambiguous = [
        f"It is {value}"
        for n in range(9)
        for value in (f"10.0.0.{n}", f"u{n}@example.org")
    ]
    docs = make_documents(
        spark,
        [*duplicates, *ambiguous, *SEED_TEXTS, "Write to 48213377", "It is 48213378"],
    )
    trusted = {
        (row.pattern, row.kind)
        for row in personal_data.learn_context_patterns(docs).collect()
    }
    assert trusted == {("me on _", "phone"), ("call me on _", "phone")}


def test_redaction_preserves_rows_and_columns(spark, as_on_a_cluster):
    long_text = generate_text(50_000, 1)
    pii_rows = [
        (None, "𝔸 a@10.0.0.1 b"),
        *[(20, f"{long_text} 4111-1111-1111-1111, 1.2.3.4.")] * 2,
    ]
    docs = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), *pii_rows, (20, "Version 2.0")]
    )
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("spans", "_spans", "_text_key", "kind")}
    )
    redacted_df = personal_data.redact_personal_data(docs)
    expected = [*enumerate(EDGE_CASE_TEXTS), (None, "𝔸 [EMAIL] b"), (20, "Version 2.0")]
    expected += [(20, f"{long_text} [CARD], [IP].")] * 2
    assert redacted_df.columns == docs.columns
    assert sorted((row[:2] for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_redacts_long_list_of_emails(spark):
    docs = make_documents(
        spark, ["é ".join(f"u{n}@example.org" for n in range(30_000))]
    )
    (row,) = personal_data.redact_personal_data(docs).collect()
    assert row.text == "é ".join(["[EMAIL]"] * 30_000)


def test_empty_input_returns_no_rows(spark):
    assert extract_pii_matches(spark, []) == []


def test_dataset_findings_match_reference_regexes(spark, dataset, given):
    rows = queries.personal_data_findings(spark, dataset).collect()
    assert len(rows) == len(given) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.find_pii_spans(given[row.doc_id]["text"])
        kinds = [kind for kind, *_ in spans]
        assert list(row[1:5]) == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row.spans == brute_force.format_spans(spans)
        assert row.base_sha256 == brute_force.sha256(row.spans)


def reference_bootstrap(texts):
    """Run a naive bootstrap that rescores every pattern each round until convergence."""
    instances, known = defaultdict(set), {}
    for text in texts:
        for kind, start, end in find_mentions(text):
            for pattern in extract_context_patterns(text, start, end):
                instances[pattern].add(text[start:end])
            if kind:
                known[text[start:end]] = (1.0, kind)
    while True:
        trusted, previous = {}, dict(known)
        for pattern, members in instances.items():
            for kind in RULE_KINDS:
                confidences = [
                    previous[m][0]
                    for m in members
                    if m in previous and previous[m][1] == kind
                ]
                if (
                    len(confidences) >= 3
                    and (score := round(sum(confidences) / (len(members) + 1), 9))
                    >= 0.7
                ):
                    trusted[pattern] = max((score, kind), trusted.get(pattern, ()))
            for member in members if pattern in trusted else ():
                known[member] = max(trusted[pattern], known.get(member, ()))
        if known == previous:
            return trusted, known


def test_bootstrap_matches_reference_implementation(spark):
    texts = [
        *SEED_TEXTS,
        *FIRST_HOP_TEXTS,
        *SECOND_HOP_TEXTS,
        "Order number 4471 002299",
        "Sent 0171 555010",
    ]
    trusted, known = reference_bootstrap(texts)
    patterns = personal_data.learn_context_patterns(
        make_documents(spark, texts)
    ).collect()
    assert {row.pattern: row.kind for row in patterns} == {
        p: k for p, (_, k) in trusted.items()
    }
    assert all(
        row.confidence == pytest.approx(trusted[row.pattern][0]) for row in patterns
    )
    spans = column(
        personal_data.find_personal_data(make_documents(spark, texts)), "spans"
    )
    detected = {
        text[start:end]
        for text, doc_spans in zip(texts, spans)
        for _, start, end in doc_spans
    }
    assert detected == known.keys() > {"0171 999999"}
