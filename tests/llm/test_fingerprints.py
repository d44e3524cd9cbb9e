from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_records,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import physical_plan, rows
from tillbook.llm.fingerprints import (
    compare_versions,
    fingerprint_difference,
    paragraph_digests,
)

VERSION_SCHEMA = "old_text string, new_text string"


def make_versions(shared: int, removed: int, added: int) -> tuple[str, str]:
    lines = random_words(
        shared + removed + added, seed=shared + 7 * removed + 31 * added
    )
    return "\n".join(lines[: shared + removed]), "\n".join(lines[removed:])


def test_recovers_exact_added_and_removed_paragraphs(spark):
    sizes = [
        (s, r, a) for s in (0, 3, 40) for r in (0, 1, 6, 20, 70) for a in (1, 2, 11, 30)
    ]
    pairs = [make_versions(*size) for size in [*sizes, (9, 900, 700)]]
    result_df = compare_versions(table(spark, pairs, VERSION_SCHEMA))
    assert "Exchange" not in physical_plan(result_df) and "Python" not in physical_plan(
        result_df
    )
    digests = {
        version: paragraph_digests(col(f"{version}_text")) for version in ("old", "new")
    }
    actual = collect_records(result_df.withColumns(digests))
    for row in actual:
        old, new = set(row["old"]), set(row["new"])
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        old = set(row["old_text"].split())
        new = set(row["new_text"].split())
        assert row["likeness"] == len(old & new) / len(old | new)
    assert {48, 192, 3072} <= {row["cells"] for row in actual}


def test_recovers_small_diff_of_long_text_from_stored_fingerprints(spark):
    pairs_df = table(
        spark, [make_versions(20_000, 2, 3), make_versions(0, 90, 90)], VERSION_SCHEMA
    )
    fingerprints = rows(
        compare_versions(pairs_df), "old_fingerprint", "new_fingerprint"
    )
    stored_df = table(spark, fingerprints, "old string, new string")
    diff = fingerprint_difference(col("old"), col("new")).alias("change")
    sizes_df = stored_df.select(diff).select(
        F.size("change.removed"), F.size("change.added")
    )
    assert rows(sizes_df) == [(None, None), (2, 3)]
    assert all(
        len(fingerprint) < 2000 for row in rows(stored_df) for fingerprint in row
    )


def test_handles_edge_case_rows(spark):
    pairs = [
        (None, ""),
        (" \n\n", None),
        ("a\na\n\nb", " b\r\na"),
        (None, "a"),
        (None, "a"),
    ]
    input_df = with_conflicting_columns(table(spark, pairs, VERSION_SCHEMA)).withColumn(
        "likeness", lit("stale")
    )
    actual = collect_records(compare_versions(input_df))
    assert [row["likeness"] for row in actual] == [1.0, 1.0, 1.0, 0.0, 0.0]
    assert all(
        (r["old_fingerprint"] == r["new_fingerprint"]) == r["likeness"] for r in actual
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
