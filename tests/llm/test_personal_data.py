"""Tests for PII detection: rules checked against reference regexes, and bootstrapped identifier discovery.

All addresses, numbers and identifiers in this module are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts_by_id,
    table,
)
from tests.support.results import sort_rows, rows
from tests.support.sessions import get_executed_plan
from tillhouse.llm import queries
from tillhouse.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact,
    find_rule_spans,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_redacted_rows(docs, **options):
    spans_df = find_personal_data(docs, **options)
    return rows(
        spans_df.select("doc_id", redact(F.col("text"), F.col("spans")).alias("text"))
    )


def test_query_matches_reference_rules_without_python_udfs(spark, sample):
    expected = []
    for doc_id, text in sorted(read_texts_by_id(sample).items()):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.personal_data_spans(spark, sample)
    assert rows(result) == expected
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_rule_spans_match_reference_on_fuzzed_text(spark):
    rng = Random(0)
    fragments = [
        *"..@@+-_ ()a1025é😀\n",
        "255",
        "256",
        "x.y",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 123456",
        "0" * 13,
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 30 + ".1.1.1"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select("doc_id", find_rule_spans(F.col("text")))
        .collect()
    )
    assert [list(map(tuple, spans)) for _, spans in sorted(actual)] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_redaction_handles_edge_case_rows_long_runs_and_overlapping_spans(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "1.300" * 50_000,
        "version 1.2.3.400 of 2024-01-31",
    ]
    redactions = {
        "😀 a@b.example, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "x 10.0.0.1@10.0.0.2.example y": "x [IP] y",
        "+4111111111119": "[PHONE]",
        "a@b.c; " * 20_000: "[EMAIL]; " * 20_000,
        "x@" + "a." * 100_000 + "a": "[EMAIL]",
    }
    records = [
        *enumerate([*clean_texts, *redactions]),
        (None, "+4111111111119"),
        (None, "+4111111111119"),
    ]
    assert collect_redacted_rows(documents(spark, records)) == sort_rows(
        (doc_id, redactions.get(text, text)) for doc_id, text in records
    )
    assert collect_redacted_rows(documents(spark, [])) == []


def test_bootstrapped_patterns_discover_unseen_identifiers_iteratively(spark):
    rng = Random(1)
    handles = [f"user_{i}x" for i in range(4)]
    phrases = [f"reach me at +44 20 7946 09{i:02}" for i in range(30)]
    phrases += [f"Reach me at: {handle}" for handle in handles] + [
        f"my handle {handle}" for handle in handles
    ]
    phrases += [
        "my handle zz-77-top",
        "stop at 12:30 or at 2024-01-31",
        "the 2024-01-31",
        "order ORD-123456",
    ]
    phrases += [f"the 10.0.0.{i} the end at the start at once" for i in range(30)]
    texts = [
        f"{generate_text(rng, 5)} {phrase} {generate_text(rng, 5)}"
        for phrase in phrases
    ]
    docs = documents(spark, enumerate(texts))

    def find_identifiers(**options):
        spans_df = (
            find_personal_data(docs, **options)
            .select("text", F.inline("spans"))
            .where("kind = 'identifier'")
        )
        return sorted(text[start:end] for text, _, start, end in spans_df.collect())

    assert find_identifiers(bootstrap=BootstrapConfig(iterations=1)) == handles
    assert find_identifiers() == sorted([*handles, *handles, "zz-77-top"])


def test_custom_seeds_bootstrap_patterns_not_covered_by_rules(spark):
    docs = documents(spark, [(i, f"badge no. B-{1000 + i}, thanks") for i in range(5)])
    seeds = table(spark, [(f"B-{1000 + i}",) for i in range(3)], value=pa.string())
    assert collect_redacted_rows(docs, seeds=seeds) == [
        (i, "badge no. [IDENTIFIER], thanks") for i in range(5)
    ]
