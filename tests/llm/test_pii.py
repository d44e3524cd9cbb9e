"""PII masking tests. All addresses, card numbers, phone numbers and names are synthetic."""

import random
import re

from pyspark.sql.functions import col

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, physical_plan, rows
from tillbook.llm.pii import entity_spans, sanitise

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [*"a1. -+@(_é🙂\n", "25", "256", "0000000000007", "1.2.3", "a@b.c"]
    parts.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    result_df = table(spark, enumerate(texts)).withColumn(
        "spans", entity_spans(col("text"))
    )
    kinds_seen = set()
    for row in collect_records(result_df):
        expected = sorted(
            (*match.span(), kind)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row["text"])
            if is_valid(kind, match[0])
        )
        assert [
            (span["start"], span["end"], span["kind"]) for span in row["spans"]
        ] == expected
        kinds_seen |= {kind for _, _, kind in expected}
    assert kinds_seen == set(REFERENCE_PATTERNS)


def test_identifying_terms_are_generalised_or_redacted(spark):
    pii_texts = [
        f"🙂 the harpist Quorra: Quorra@example.com, note {word}" for word in "abc"
    ]
    clean_texts = [f"the harbour note {random_text(3, seed=n)}" for n in range(40)]
    duplicates = ["Zebulon is at 10.0.0.1"] * 5
    result_df = sanitise(table(spark, enumerate(pii_texts + clean_texts + duplicates)))
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
    actual = sorted(collect_records(result_df), key=lambda row: row["doc_id"])
    masked = [f"🙂 the har* [REDACTED]: [EMAIL], note {word}" for word in "abc"]
    assert [row["text"] for row in actual] == masked + clean_texts + [
        "Zebulon is at [IP]"
    ] * 5
    spans = [
        (span["start"], span["end"], span["kind"]) for span in actual[0]["pii_spans"]
    ]
    assert spans == [(6, 13, "term"), (14, 20, "term"), (22, 40, "email")]


def test_term_redaction_requires_cooccurrence_in_two_texts(spark):
    pii_texts = [f"the note {word} of Quorra: q@example.com" for word in "ab"]
    clean_texts = [f"the note of {random_text(3, seed=n)}" for n in range(40)]
    result_df = sanitise(
        table(spark, enumerate([*pii_texts, "Zebulon is at 10.0.0.1", *clean_texts]))
    )
    masked = [f"the note {word} of [REDACTED]: [EMAIL]" for word in "ab"]
    expected = [*masked, "Zebulon is at [IP]", *clean_texts]
    assert rows(result_df, "doc_id", "text") == sort_rows(enumerate(expected))


def test_handles_edge_case_rows(spark):
    unchanged = [None, "", "a" * 300_000 + " @", "1" * 300_000, "+1" + " " * 300_000]
    masked_by_text = {
        "+1 10.20.30.40 1 end": "[PHONE] end",
        "﻿x a@b.cc﻿y a@b.cc": "﻿x [EMAIL]﻿y [EMAIL]",
        "é 1.1.1.1, " * 20_000: "é [IP], " * 20_000,
        "me@" + "a." * 50_000 + "b": "[EMAIL]",
    }
    documents = [
        *enumerate([*unchanged, *masked_by_text]),
        *[(None, "+1 10.20.30.40 1 end")] * 2,
    ]
    result_df = sanitise(
        with_conflicting_columns(table(spark, documents)), spans_column=None
    )
    assert rows(result_df) == sort_rows(
        (n, masked_by_text.get(text, text), *CONFLICTING_COLUMNS)
        for n, text in documents
    )
