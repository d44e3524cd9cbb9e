"""Tests for toxicity filtering. The "toxic" words are harmless, made-up placeholders."""

import random
from unittest.mock import Mock

import numpy as np

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_records,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import rows
from tillbook.llm import text_cnn, toxicity
from tillbook.llm.toxicity import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, toxic int"
VOCABULARY = random_words(300, seed=0)


def make_text_with_phrases(phrases: list[str], seed: int, length: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_corpus() -> list[tuple]:
    toxic_phrases = [["Grumph!"], ["snarkle"], *[[]] * 6]
    return [
        (
            n,
            make_text_with_phrases(toxic_phrases[n % 8], seed=n),
            ["en", "de", None][n % 3],
        )
        for n in range(900)
    ]


def test_classifies_held_out_and_edge_case_documents(spark):
    long_text = make_text_with_phrases([], seed=1, length=100_000)
    edge_cases = [
        (1000, None, "en"),
        (1001, "", None),
        (1002, long_text, "xx"),
        (None, "snarkle", "en"),
    ]
    edge_cases += [(1003, long_text + " grumph", "en")] * 2
    labels = [
        *((n, int(n % 8 < 2)) for n in range(600)),
        (0, 0),
        (700, None),
        (None, 1),
        (5000, 1),
    ]
    documents = with_conflicting_columns(
        table(spark, make_corpus() + edge_cases, DOCUMENT_SCHEMA)
    )
    scores = collect_records(
        score_toxicity(
            documents, table(spark, labels, LABEL_SCHEMA), TrainingConfig(100)
        )
    )
    assert len(scores) == 906 and all(0 <= row["score"] <= 1 for row in scores)
    rejected_ids = {row["doc_id"] for row in scores if row["rejected"]}
    assert rejected_ids == {n for n in range(900) if n % 8 < 2} | {None, 1003}


def test_training_sample_respects_size_limits(spark, monkeypatch):
    original_fit, fit_calls = text_cnn.TextCnn.fit, []
    monkeypatch.setattr(
        toxicity,
        "TextCnn",
        Mock(fit=lambda *args: fit_calls.append(args) or original_fit(*args)),
    )
    documents = [
        (n, "grumph" if n % 2 else make_text_with_phrases([], seed=n), None)
        for n in range(200)
    ]
    labels = table(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    score_toxicity(
        table(spark, documents, DOCUMENT_SCHEMA),
        labels,
        TrainingConfig(20, max_example_bytes=5000),
    )
    ((_, targets, positive_share),) = fit_calls
    assert (targets.count(True), targets.count(False), positive_share) == (20, 10, 0.5)


def test_keeps_all_rows_when_labels_have_single_class(spark):
    documents = with_conflicting_columns(
        table(spark, make_corpus()[:5], DOCUMENT_SCHEMA)
    )
    filtered_df = drop_toxic(documents, table(spark, [(0, 1)], LABEL_SCHEMA))
    assert rows(filtered_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in make_corpus()[:5]
    ]


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"low": (0.05, 0.2), "high": (0.7, 0.9), "easy": (0.1, 0.9)}
    scored = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (False, True)
    ]
    scored = scored * 10 + [("rare", 0.9, True), ("rare", 0.8, False)]
    thresholds = calibrate_thresholds(
        table(spark, scored, "language string, score double, toxic boolean")
    )
    assert rows(thresholds) == [("easy", 0.5), ("high", 0.71), ("low", 0.2)]


def test_cnn_detects_phrases_across_chunk_boundaries(monkeypatch):
    texts = [
        make_text_with_phrases(["go away"] if n % 2 else ["go", "away"], n, length=12)
        for n in range(800)
    ]
    labels = ["go away" in text for text in texts]
    model = text_cnn.TextCnn.fit(texts[:600], labels[:600], positive_share=0.5)
    scores = np.array([model.score(text) for text in texts[600:]])
    assert np.mean((scores >= 0.5) == labels[600:]) > 0.9
    monkeypatch.setattr(text_cnn, "WORDS_PER_PASS", 2)
    assert np.allclose([model.score(text) for text in texts[600:]], scores, atol=1e-4)
