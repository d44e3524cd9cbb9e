import random
from collections import Counter, defaultdict
from operator import eq

from pyspark.sql.functions import split, xxhash64

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import sort_rows, rows
from tillbook.llm.line_templates import (
    TemplateTree,
    recurring_templates,
    remove_recurring_lines,
)

TREE = TemplateTree(min_documents=3)
AUTHORS = ["ada", "bo", "cy", "di"]


def make_page(number: int) -> str:
    lines = [
        f"Posted by {AUTHORS[number]} in the general forum",
        random_text(12, seed=number),
        "",
        f"Page {number} of {number + 7}",
        f"Posted by {random_text(5, seed=100 + number)}",
        f"{number} {number * 3} {number * 5}",
    ]
    return "\n".join(lines)


def content(number: int) -> str:
    return "\n".join(
        line for i, line in enumerate(make_page(number).split("\n")) if i not in (0, 3)
    )


def test_templates_generalise_names_and_numbers(spark):
    templates_df = recurring_templates(
        table(spark, [(n, make_page(n)) for n in range(4)]), TREE
    )
    assert rows(templates_df) == [
        ("Page <*> of <*>", 4),
        ("Posted by <*> in the general forum", 4),
    ]


def test_keeps_recurring_lines_only_in_first_document(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(n, make_page(n)) for n in range(4)])
    )
    actual = sorted(
        collect_records(remove_recurring_lines(docs_df, TREE)),
        key=lambda r: r["doc_id"],
    )
    assert [row["text"] for row in actual] == [make_page(0), *map(content, range(1, 4))]
    assert [row["lines_removed"] for row in actual] == [0, 2, 2, 2]
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_min_document_frequency_is_two_for_long_lines_and_ten_for_short(spark):
    passage = random_text(150, seed=1)
    sentence = random_text(8, seed=2)
    phrase = random_text(7, seed=3)
    repeated_lines = "\n".join([random_text(60, seed=4)] * 2)
    changed = [(2, f"own words\n{passage}s"), (3, f"{sentence}\nother words")]
    unchanged = [
        (1, f"{passage}\n{sentence}"),
        (4, repeated_lines),
        (4, repeated_lines),
    ]
    unchanged += [*((n, phrase) for n in range(10, 19)), (20, "Menu")]
    menus = [(n, "Menu") for n in range(21, 30)]
    cleaned_df = remove_recurring_lines(table(spark, changed + unchanged + menus))
    expected = [
        (2, "own words"),
        (3, "other words"),
        *unchanged,
        *((n, "") for n, _ in menus),
    ]
    assert rows(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_detects_template_despite_more_frequent_dissimilar_line(spark):
    posts = [
        "Posted by {} in the {} forum".format(*random_words(2, seed=n))
        for n in range(200)
    ]
    docs_df = table(
        spark, enumerate(posts + ["Posted by staff in the main office"] * 2)
    )
    assert rows(recurring_templates(docs_df)) == [
        ("Posted by <*> in the <*> forum", 200)
    ]


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(0)
    posts = [
        "Posted by {} in the {} forum".format(*random_words(2, seed=n))
        for n in range(50)
    ]
    dissimilar = [
        "Posted by {} in the {} {}".format(*random_words(3, seed=n))
        for n in range(50, 70)
    ]
    random_lines = [
        ["Posted by", *rng.choices("abc", k=rng.randint(0, 10))] for _ in range(600)
    ]
    texts = [*posts, *dissimilar, *dissimilar, *map(" ".join, random_lines)]
    docs_df = table(spark, enumerate(texts))
    counts = Counter(texts)
    hashes = dict(docs_df.select("text", xxhash64(split("text", " "))).collect())

    def is_similar(left: list[str], right: list[str]) -> bool:
        return (
            len(left) == len(right)
            and sum(map(eq, left, right)) * 100 >= len(left) * 70
        )

    templates = defaultdict(list)
    for doc_id, text in enumerate(texts):
        matches = [
            candidate
            for candidate in counts
            if is_similar(text.split(), candidate.split())
        ]
        templates[
            max(matches, key=lambda candidate: (counts[candidate], hashes[candidate]))
        ].append(doc_id)
    expected = [
        (doc_id,)
        for seed_line, doc_ids in templates.items()
        if len(doc_ids)
        >= (2 if len(seed_line.split()) >= TREE.long_tokens else TREE.min_documents)
        for doc_id in doc_ids[1:]
    ]
    emptied_df = remove_recurring_lines(docs_df, TREE).filter("lines_removed > 0")
    assert rows(emptied_df, "doc_id") == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    long_line = random_text(30_000, seed=1)
    long_text = "\n".join(random_text(3, seed=n) for n in range(5000))
    documents = [
        (1, None),
        (2, ""),
        (3, "twice here\ntwice here\ntwice here"),
        (4, "a repeated row"),
        (4, "a repeated row"),
        (4, "a repeated row"),
        (None, "Menu"),
        (5, "  Menu\r\nown words"),
        (5, f"{long_line}\nMenu"),
        (6, f"{long_line}\n{long_text}"),
        (7, long_line + "s"),
    ]
    cleaned_df = remove_recurring_lines(table(spark, documents), TREE, keep_first=False)
    assert rows(cleaned_df) == [
        (None, "", 1),
        (1, None, 0),
        (2, "", 0),
        (3, "twice here\ntwice here\ntwice here", 0),
        *[(4, "a repeated row", 0)] * 3,
        (5, "", 2),
        (5, "own words", 1),
        (6, long_text, 1),
        (7, "", 1),
    ]
