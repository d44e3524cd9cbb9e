import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillbook.llm.packing import (
    best_fit_decreasing,
    tokenize_and_split,
    lower_bound,
    pack_sequences,
)
from tillbook.llm.queries import WORD_VOCABULARY
from tillbook.llm.vocabularies import vocabulary_file


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def validate_and_count_sequences(packed_chunks: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return their count."""
    sequences = defaultdict(list)
    for chunk in packed_chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"] or 0))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 20), min_size=1, max_size=8), st.sampled_from([20, 21, 30])
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    optimum = optimal_bin_count(lengths, capacity)
    assert lower_bound(np.array(lengths), capacity) <= optimum <= max(bins) + 1


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15


def test_assigns_each_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([12, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


def test_exchanges_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(1, 100, 1200).tolist()
    chunks_df = table(spark, enumerate(lengths), "piece long, length long")
    baseline, repacked = (
        collect_records(pack_sequences(chunks_df, 100, 60, exchanges))
        for exchanges in (0, 3)
    )
    assert sorted((chunk["piece"], chunk["length"]) for chunk in repacked) == [
        *enumerate(lengths)
    ]
    assert validate_and_count_sequences(repacked, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert {chunk["certified"] for chunk in baseline} == {True, False}


def test_handles_edge_case_chunks(spark):
    chunks_df = table(
        spark, [(5,), (5,), (5,), (5,), (10,), (0,), (None,)], "length long"
    )
    packed_chunks = collect_records(
        pack_sequences(
            with_conflicting_columns(chunks_df).withColumnRenamed("id", "offset"),
            capacity=10,
        )
    )
    assert (
        len(packed_chunks) == 7 and validate_and_count_sequences(packed_chunks, 10) == 3
    )
    assert all(
        chunk["certified"] and chunk["item"] in CONFLICTING_COLUMNS
        for chunk in packed_chunks
    )
    with pytest.raises(ValueError, match="length from 0 to 9"):
        pack_sequences(chunks_df, capacity=9)


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_match_full_text_tokenization(spark, by_word):
    rng = random.Random(0)
    path = vocabulary_file(WORD_VOCABULARY)
    alphabet = [*"aBs'1.!é中Σİ🙂 \n\t\x0b\x1c\x85\xa0́", "<|endoftext|>"]
    texts = [
        None,
        "",
        " ",
        "a " * 63,
        "a " * 64,
        "x" * 5000,
        random_text(20_000, seed=0),
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(100)]
    documents = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            expected.append((doc_id, start // 64, start, len(chunk), chunk.tobytes()))
    result_df = tokenize_and_split(
        with_conflicting_columns(table(spark, documents)),
        path,
        capacity=64,
        by_word=by_word,
    )
    assert rows(result_df) == sort_rows(expected)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_and_split(
            table(spark, []), vocabulary_file("byte_bpe_50k.json"), by_word=True
        )
