import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    reachable_nodes,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import sort_rows, rows
from tillbook.llm import jaccard
from tillbook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def make_near_duplicates() -> list[str]:
    """Generate clusters of texts near the similarity threshold by editing earlier variants."""
    rng = random.Random(0)
    texts = []
    shared_prefix = random_words(25, seed=999)
    for cluster_id, (length, num_variants) in enumerate(
        [(70, 60), (130, 25), (34, 25), (9, 10), (400, 8)]
    ):
        variants = [random_words(length, seed=cluster_id)]
        for _ in range(num_variants):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 35)):
                i = rng.randrange(len(variant))
                variant[i : i + rng.randint(0, 2)] = random_words(
                    rng.randint(0, 2), rng.random()
                )
            variants.append(variant or ["gone"])
        texts += variants
    texts += [
        shared_prefix + random_words(rng.randint(1, 9), seed=1000 + n)
        for n in range(40)
    ]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def brute_force_groups(
    texts: list[str], shingle_size: int, percent: int
) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {
            tuple(s[i : i + shingle_size])
            for i in range(max(len(s) - shingle_size + 1, 1))
        }
        for s in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    components = reachable_nodes(range(len(shingles)), edges)
    return [(n, len(shingles[n]), min(components[n])) for n in range(len(shingles))]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85, block_sets=4), SimilarityConfig(2, 40)]
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_near_duplicates()
    result_df = group_near_duplicates(table(spark, enumerate(texts)), similarity)
    assert rows(result_df) == brute_force_groups(
        texts, similarity.shingle_words, similarity.percent
    )


def test_bitmap_false_positives_do_not_cause_missed_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "bitmap", lambda shingles: bytes(8))
    texts = make_near_duplicates()
    result_df = group_near_duplicates(
        table(spark, enumerate(texts)), SimilarityConfig(5, 80, block_sets=3)
    )
    assert rows(result_df) == brute_force_groups(texts, 5, 80)


@given(
    st.lists(
        st.sets(st.integers(-500, 500), min_size=1, max_size=200),
        min_size=1,
        max_size=5,
    )
)
def test_bitmaps_give_upper_bound_on_overlap(sets):
    bitmaps = [jaccard.bitmap(np.array(sorted(shingles))) for shingles in sets]
    bounds = jaccard.overlap_bounds(bitmaps, np.array(list(map(len, sets))))
    assert np.all(bounds >= [[len(a & b) for a in sets] for b in sets])


LONG_TEXT = random_text(100_000, seed=1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two WORDS"),
    (5, "two\x0b\x0cwords "),
    (None, "two words"),
    (6, "É"),
    (7, "é"),
    (8, "a repeated row"),
    (8, "a repeated row"),
    (9, LONG_TEXT),
    (10, "changed " + LONG_TEXT),
    (11, random_text(20, seed=2)),
    (12, random_text(23, seed=2)),
    (13, random_text(28, seed=2)),
]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    assert rows(
        group_near_duplicates(
            with_conflicting_columns(table(spark, EDGE_CASE_ROWS)),
            SimilarityConfig(4, 85),
        )
    ) == [
        (None, 1, 4),
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8), (8, 1, 8)],
        *[(9, 99_997, 9), (10, 99_998, 9)],
        *[(11, 17, 11), (12, 20, 11), (13, 25, 13)],
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), SimilarityConfig(4, 85)
    )
    expected = {
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if row[0] not in (None, 5, 10, 12)
    }
    assert rows(deduplicated_df) == sort_rows(expected)
