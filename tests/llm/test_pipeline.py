"""End-to-end corpus pipeline tests. The "toxic" word and the email address are synthetic."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import sort_rows, rows
from tillbook.llm.frames import materialize
from tillbook.llm.queries import WORD_VOCABULARY
from tillbook.llm.vocabularies import vocabulary_file

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
FOOTER = "All rights reserved."


def make_clean_text(seed: int, length: int = 80) -> str:
    return " ".join(random.Random(seed).choices(random_words(200, seed=0), k=length))


def test_applies_each_stage_and_preserves_edge_case_rows(spark, tmp_path):
    clean = [(n, make_clean_text(n)) for n in range(120)]
    toxic = [(n, make_clean_text(n) + " grumph") for n in range(200, 240)]
    edge_cases = [
        (300, None),
        (301, ""),
        (None, make_clean_text(302)),
        (303, make_clean_text(303, length=50_000)),
    ]
    duplicates = [
        (400, make_clean_text(1)),
        (401, make_clean_text(2) + " " + random_text(1, seed=9)),
        clean[3],
    ]
    with_footer = [(n, f"{make_clean_text(n)}\n{FOOTER}") for n in range(500, 512)]
    footer_only_and_pii = [
        (600, FOOTER),
        (601, make_clean_text(601) + " me@example.com"),
    ]
    documents = [
        *clean,
        *toxic,
        *edge_cases,
        *duplicates,
        *with_footer,
        *footer_only_and_pii,
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(*row, None, None, None) for row in documents], DOCUMENT_SCHEMA)
    )
    labels = [(n, None, int(n >= 200)) for n in [*range(100), *range(200, 230)]]
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    row_counts, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        row_counts.append(docs_df.count())
    assert row_counts == [
        len(documents) - num_dropped for num_dropped in (40, 42, 44, 44)
    ]
    without_footer = [(n, make_clean_text(n)) for n in range(501, 512)]
    expected = sort_rows(
        [
            *clean,
            *edge_cases,
            with_footer[0],
            *without_footer,
            (601, make_clean_text(601) + " [EMAIL]"),
        ]
    )
    assert rows(docs_df, "doc_id", "text") == expected
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    chunks = collect_records(
        corpus_pipeline.packed(spark, docs_df, str(tmp_path)).orderBy("piece")
    )
    tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_VOCABULARY)))
    for doc_id, text in expected:
        token_bytes = b"".join(
            chunk["tokens"] for chunk in chunks if chunk["doc_id"] == doc_id
        )
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(token_bytes, "<u4").tolist() == [*ids, 0]


def test_empty_input_returns_no_chunks(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
