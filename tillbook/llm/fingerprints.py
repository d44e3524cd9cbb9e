"""Document fingerprints for detecting changed paragraphs, using only SQL functions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is inserted into one cell in each of three subtables. A cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two versions' tables
cancels their shared digests, regardless of document length. A pure cell (one with a single digest
left) yields that digest, and peeling it from its other cells can make those pure too. If peeling
stalls, decoding is retried with larger tables.

Everything here is a per-row column expression, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.expressions import let
from tillbook.llm.frames import text_or_empty, unpack_row, pack_row

NUM_SUBTABLES = 3
# Each subtable is a square grid, so a digest's cell is addressed by row and then column.
# A fingerprint's 48 cells can recover about 25 differing paragraphs. Each retry doubles the side.
TABLE_SIDE_LENGTHS = [4 << retry for retry in range(10)]
PEELING_PASSES = 24

DIFFERENCE_SCHEMA = (
    "struct<removed:array<bigint>,added:array<bigint>,likeness:double,cells:int>"
)


def compare_versions(
    versions: DataFrame, old_column: str = "old_text", new_column: str = "new_text"
) -> DataFrame:
    """Fingerprint the two texts in each row and recover the paragraphs that differ.

    Adds ``old_fingerprint``, ``new_fingerprint`` and the fields of :func:`sketch_difference`,
    replacing any columns with those names. Null, empty and blank texts have no paragraphs and share
    the same fingerprint. Long texts are not truncated. Rows are processed independently, so
    duplicate rows get identical results and empty input gives empty output.
    """
    old, new = col("old"), col("new")
    sketches = [
        build_sketch(col(old_column)).alias("old"),
        build_sketch(col(new_column)).alias("new"),
    ]
    df = versions.select(pack_row(), *sketches).withColumn(
        "change", sketch_difference(old, new)
    )
    results = {
        "old_fingerprint": old["fingerprint"],
        "new_fingerprint": new["fingerprint"],
    }
    results |= {
        name: col("change")[name] for name in df.schema["change"].dataType.names
    }
    return unpack_row(df, results)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` digests of a text's trimmed, non-blank lines."""
    lines = transform(
        split(text_or_empty(text), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def build_sketch(text: Column) -> Column:
    """Build a struct of a text's bounded-length ``fingerprint`` string and its ``digests``."""

    def to_sketch(digests: Column) -> Column:
        cells = transform(
            _flatten_cells(_build_table(digests, lit(TABLE_SIDE_LENGTHS[0]))),
            _format_cell,
        )
        return struct(
            array_join(cells, ",").alias("fingerprint"), digests.alias("digests")
        )

    return let(paragraph_digests(text), to_sketch)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints like :func:`sketch_difference`. Null if they differ too much."""
    return _decode(_parse_fingerprint(old), _parse_fingerprint(new))


def sketch_difference(old: Column, new: Column) -> Column:
    """Compute the difference between two sketches from :func:`build_sketch`.

    Returns the digests of the ``removed`` and ``added`` paragraphs, ``likeness`` (the Jaccard
    similarity of the paragraph sets, 1 if both are empty) and the number of ``cells`` used. The
    fingerprints are tried first. Larger tables are built from the digests only if decoding fails.
    """

    def try_decode(result: Column, side: Column) -> Column:
        def get_table(sketch: Column) -> Column:
            when_stored = when(
                side == TABLE_SIDE_LENGTHS[0], _parse_fingerprint(sketch["fingerprint"])
            )
            return when_stored.otherwise(_build_table(sketch["digests"], side))

        size_diff = F.abs(size(old["digests"]) - size(new["digests"]))
        should_decode = result.isNull() & (size_diff < side * side * NUM_SUBTABLES)
        return when(should_decode, _decode(get_table(old), get_table(new))).otherwise(
            result
        )

    return aggregate(
        lit(TABLE_SIDE_LENGTHS), lit(None).cast(DIFFERENCE_SCHEMA), try_decode
    )


def _decode(old_table: Column, new_table: Column) -> Column:
    """Subtract two tables and decode by peeling. Return null if non-empty cells remain."""

    def peel(state: Column, _pass: Column) -> Column:
        def split_by_sign(pure_cells: Column) -> Column:
            def get_digests(sign: int) -> Column:
                cells = F.filter(pure_cells, lambda cell: cell["count"] == sign)
                return array_distinct(cells["digest"])

            return array(get_digests(1), get_digests(-1))

        def remove_digests(digests: Column) -> Column:
            remaining = _insert_entries(
                state["table"],
                concat(_to_entries(digests[0], -1), _to_entries(digests[1], 1)),
            )
            recovered = zip_with(state["found"], digests, lambda acc, x: concat(acc, x))
            when_stalled = when(
                size(flatten(digests)) == 0, state.withField("done", lit(True))
            )
            return when_stalled.otherwise(_peeling_state(remaining, recovered))

        pure_digests = let(
            F.filter(_flatten_cells(state["table"]), _is_pure), split_by_sign
        )
        return when(state["done"], state).otherwise(let(pure_digests, remove_digests))

    def decode(tables: Column) -> Column:
        def build_result(state: Column) -> Column:
            removed = state["found"][0]
            added = state["found"][1]
            first_subtable = flatten(tables[0][0])
            old_size = aggregate(
                first_subtable, _long(0), lambda acc, cell: acc + cell["count"]
            )
            jaccard = let(
                old_size, lambda n: try_divide(n - size(removed), n + size(added))
            )
            result = struct(
                sort_array(removed),
                sort_array(added),
                coalesce(jaccard, lit(1.0)),
                size(first_subtable) * NUM_SUBTABLES,
            )
            return when(
                forall(_flatten_cells(state["table"]), _is_empty),
                result.cast(DIFFERENCE_SCHEMA),
            )

        empty_digests = array_repeat(array().cast("array<bigint>"), 2)
        initial = _peeling_state(_subtract(tables[0], tables[1]), empty_digests)
        return aggregate(
            array_repeat(lit(0), PEELING_PASSES), initial, peel, build_result
        )

    return let(array(old_table, new_table), decode)


def _peeling_state(table: Column, recovered: Column) -> Column:
    """Build the peeling state. ``recovered`` holds the removed digests, then the added ones."""
    return struct(
        table.alias("table"), recovered.alias("found"), lit(False).alias("done")
    )


def _build_table(digests: Column, side: Column) -> Column:
    empty = array_repeat(
        array_repeat(array_repeat(_empty_cell(), side), side), NUM_SUBTABLES
    )
    return _insert_entries(empty, _to_entries(digests, 1))


def _to_entries(digests: Column, sign: int) -> Column:
    return transform(
        digests, lambda digest: _cell(_long(sign), digest, _checksum(digest))
    )


def _insert_entries(table: Column, entries: Column) -> Column:
    """Add each entry (a single-digest cell) to the cell it hashes to in every subtable."""

    def add_to_subtable(
        subtable: Column, subtable_index: Column, cells: Column
    ) -> Column:
        def locate(cell: Column) -> Column:
            def hash_to_index(axis: str) -> Column:
                hashed = xxhash64(
                    cell["digest"], subtable_index, size(subtable), lit(axis)
                )
                return pmod(hashed, size(subtable)).cast("int").alias(axis)

            return struct(
                hash_to_index("row"), hash_to_index("column"), cell.alias("cell")
            )

        return let(
            transform(cells, locate),
            lambda located: transform(
                subtable, lambda row, i: _add_to_row(row, i, located)
            ),
        )

    return let(
        entries,
        lambda cells: transform(
            table, lambda subtable, i: add_to_subtable(subtable, i, cells)
        ),
    )


def _add_to_row(row: Column, row_index: Column, entries: Column) -> Column:
    def update_row(row_entries: Column) -> Column:
        def add_to_cell(cell: Column, column_index: Column) -> Column:
            def add_entry(acc: Column, entry: Column) -> Column:
                when_other_column = when(entry["column"] != column_index, acc)
                return when_other_column.otherwise(_add_cells(acc, entry["cell"]))

            return aggregate(row_entries, cell, add_entry)

        return when(size(row_entries) == 0, row).otherwise(transform(row, add_to_cell))

    return let(F.filter(entries, lambda entry: entry["row"] == row_index), update_row)


def _subtract(left: Column, right: Column, depth: int = 3) -> Column:
    if not depth:
        return _add_cells(left, right, sign=-1)
    return zip_with(left, right, lambda x, y: _subtract(x, y, depth - 1))


def _flatten_cells(table: Column) -> Column:
    return flatten(flatten(table))


def _format_cell(cell: Column) -> Column:
    fields = concat_ws(":", cell["count"], cell["digest"], cell["checksum"])
    return when(cell["count"] == 0, "").otherwise(fields)


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(text: Column) -> Column:
        parsed = let(
            split(text, ":").cast("array<bigint>"), lambda v: _cell(v[0], v[1], v[2])
        )
        return when(text == "", _empty_cell()).otherwise(parsed)

    def to_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(TABLE_SIDE_LENGTHS[0]))
        return transform(
            starts, lambda start: F.slice(values, start, TABLE_SIDE_LENGTHS[0])
        )

    return let(
        let(transform(split(fingerprint, ","), parse_cell), to_chunks), to_chunks
    )


def _cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _empty_cell() -> Column:
    return _cell(_long(0), _long(0), _long(0))


def _add_cells(left: Column, right: Column, sign: int = 1) -> Column:
    count = (
        left["count"] + right["count"] if sign > 0 else left["count"] - right["count"]
    )
    return _cell(
        count,
        *(left[field].bitwiseXOR(right[field]) for field in ("digest", "checksum"))
    )


def _is_pure(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (cell["checksum"] == _checksum(cell["digest"]))


def _is_empty(cell: Column) -> Column:
    return (cell["count"] == 0) & (cell["digest"] == 0)


def _checksum(digest: Column) -> Column:
    return F.hash(digest).cast("long")


def _long(value: int) -> Column:
    return lit(value).cast("long")
