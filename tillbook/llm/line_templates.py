"""Remove boilerplate lines by mining recurring line templates.

Lines are parsed as in Drain (He, Zhu, Zheng and Lyu, 2017). Tokens with digits are masked, and a
fixed-depth tree routes each line to a leaf by its token count and leading tokens. Within a leaf,
lines that match in enough positions share a template, whose other positions are variable.

Drain compares each line with every template in its leaf, in arrival order. This implementation
never collects a whole leaf. A line that may differ from another in d positions is split into d + 1
segments, so similar lines must share at least one. Lines that share a segment are tried as
candidate seeds, in descending frequency and in growing batches, until no line can find a more
frequent match. Each line is therefore assigned to the most frequent similar line in its leaf, the
same result as an all-pairs comparison.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.expressions import indexes, let
from tillbook.llm.frames import (
    document_key,
    join_wide_to_narrow,
    materialize,
    unpack_row,
    pack_row,
)
from tillbook.operators.joins import split_join

WILDCARD = "<*>"
# Per-pass growth factor for the number of candidate seeds per segment. Does not affect results.
LEADER_GROWTH = 16


@dataclass(frozen=True)
class TemplateTree:
    """Settings for grouping lines into templates and deciding which templates recur.

    Attributes:
        leading_tokens: Number of tree levels below the token count.
        similar_percent: Minimum percentage of token positions in which two lines must match.
        min_documents: Minimum number of distinct documents for a short-line template to recur.
        long_tokens: Token count at or above which lines are unlikely to match by chance, so two
            documents are enough for their template to recur.
    """

    leading_tokens: int = 2
    similar_percent: int = 70
    min_documents: int = 10
    long_tokens: int = 8

    def __post_init__(self) -> None:
        min_threshold = min(self.min_documents, self.long_tokens)
        if (
            self.leading_tokens < 0
            or min_threshold < 1
            or not 0 < self.similar_percent <= 100
        ):
            raise ValueError(f"settings out of range: {self}")

    def route(self, line: Column) -> Column:
        """Return the line's tree path hash (``leaf``) and minimum document count (``needed``)."""

        def build_route(signature: Column) -> Column:
            leading = transform(signature["leading"], _mask_numeric_token)
            is_long = signature["size"] >= self.long_tokens
            threshold = when(is_long, min(2, self.min_documents)).otherwise(
                self.min_documents
            )
            leaf = xxhash64(signature["size"], leading)
            return struct(leaf.alias("leaf"), threshold.alias("needed"))

        return let(_line_signature(line, self.leading_tokens), build_route)

    def variable_positions(self, tokens: Column) -> Column:
        return floor(F.size(tokens).cast("long") * (100 - self.similar_percent) / 100)

    def segments(self, tokens: Column) -> Column:
        """Hash the segments after the leading tokens. Similar lines share at least one hash."""
        num_segments = self.variable_positions(tokens) + 1
        tail_length = greatest(F.size(tokens) - self.leading_tokens, lit(0))

        def hash_segment(index: Column) -> Column:
            start, end = (
                floor(i * tail_length / num_segments).cast("int")
                for i in (index, index + 1)
            )
            return xxhash64(
                index, F.slice(tokens, start + self.leading_tokens + 1, end - start)
            )

        return transform(indexes(num_segments), hash_segment)


def remove_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    drop_emptied: bool = False,
    count_column: str | None = "lines_removed",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose template recurs across documents.

    Returns all input columns with the text cleaned. Null texts and blank lines are preserved, and a
    text that loses all its lines becomes empty. Long texts and lines are not truncated. Rows with
    the same id and text count as one document and get the same result. Empty input yields empty
    output.

    Args:
        keep_first: Keep each template in the first document that contains it, so one copy of widely
            duplicated text remains. Documents are ordered by id (nulls first), then by text hash.
        drop_emptied: Drop documents that lose all their non-blank lines.
        count_column: Output column for the number of removed lines. Overwritten if it exists.
    """
    lines, templates = _mine_templates(documents, tree, id_column, text_column)
    boilerplate = split_join(lines.drop("tokens"), templates, ["leaf", "seed"])
    if keep_first:
        boilerplate = boilerplate.filter(col("document") != col("first_document"))
    removals = boilerplate.groupBy("document").agg(
        collect_set("line_number").alias("removed")
    )
    rows = documents.select(
        pack_row(), document_key(id_column, text_column).alias("document")
    )
    text = col("row")[text_column]
    removed = col("removed")

    def rebuild_text(all_lines: Column) -> Column:
        retained_indexes = array_except(indexes(F.size(all_lines)), removed)
        return array_join(transform(retained_indexes, lambda i: all_lines[i]), "\n")

    cleaned = when(removed.isNull(), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    output_columns = {text_column: cleaned}
    if count_column:
        output_columns[count_column] = coalesce(array_size(removed), lit(0))
    rows = join_wide_to_narrow(rows, materialize(removals), "document", "left")
    if drop_emptied:
        rows = rows.filter(removed.isNull() | cleaned.rlike(r"\S"))
    return unpack_row(rows, output_columns)


def recurring_templates(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``template`` :func:`remove_recurring_lines` drops and its ``documents`` count."""
    lines, templates = _mine_templates(documents, tree, id_column, text_column)
    keys = ["leaf", "seed", "documents"]
    exploded = split_join(lines, templates, ["leaf", "seed"]).select(
        *keys, posexplode("tokens")
    )
    token = when(F.min("col") == F.max("col"), F.min("col")).otherwise(WILDCARD)
    positions = exploded.groupBy(*keys, "pos").agg(token.alias("token"))
    template = array_join(
        sort_array(collect_list(struct("pos", "token")))["token"], " "
    )
    return (
        positions.groupBy(*keys)
        .agg(template.alias("template"))
        .select("template", "documents")
    )


def _mine_templates(
    documents: DataFrame, tree: TemplateTree, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines with their template keys, and the recurring templates."""
    numbered_lines = posexplode(split(text_column, "\n")).alias("line_number", "line")
    lines = documents.select(
        document_key(id_column, text_column).alias("document"), numbered_lines
    )
    line = col("line")
    lines = lines.filter(line.rlike(r"\S")).select("*", inline(array(tree.route(line))))
    frequent_leaves = (
        lines.groupBy("leaf", "needed").count().filter(col("count") >= col("needed"))
    )
    lines = join_wide_to_narrow(
        lines, materialize(frequent_leaves.select("leaf")), "leaf", "left_semi"
    )
    masked = when(line.rlike("[0-9]"), let(_tokenize(line), _mask_numbers))
    lines = lines.withColumn("tokens", masked.otherwise(_tokenize(line))).drop("line")
    lines = materialize(lines.withColumn("shape", xxhash64("tokens")))

    shapes = materialize(lines.groupBy("leaf", "shape", "tokens").count())
    lines = split_join(lines, _assign_seeds(shapes, tree), ["leaf", "shape"], "left")
    lines = lines.withColumn("seed", coalesce("seed", "shape"))
    template_documents = lines.select("leaf", "needed", "seed", "document").distinct()
    templates = template_documents.groupBy("leaf", "needed", "seed").agg(
        count("*").alias("documents"), F.min("document").alias("first_document")
    )
    return lines, templates.filter(col("documents") >= col("needed")).drop("needed")


def _assign_seeds(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each distinct line that shares a segment to its most frequent similar line (``seed``)."""
    line_keys = ["leaf", "shape"]
    segment_keys = ["leaf", "part"]
    segments = shapes.withColumn("part", explode(tree.segments(col("tokens")))).drop(
        "tokens"
    )
    segments = materialize(segments.withColumn("part", xxhash64(*segment_keys)))
    shared_segments = (
        segments.groupBy("part").count().filter(col("count") > 1).select("part")
    )
    postings = materialize(
        join_wide_to_narrow(segments, materialize(shared_segments), "part", "left_semi")
    )
    shapes = materialize(
        join_wide_to_narrow(
            shapes, postings.select("shape").distinct(), "shape", "left_semi"
        )
    )

    priority = struct("count", "shape")
    rank = col("place")
    frequency_window = Window.partitionBy(*segment_keys).orderBy(
        desc("count"), desc("shape")
    )
    is_better = col("leader") > col("best")
    best_seeds = shapes.select(*line_keys, priority.alias("best"))
    pending = postings.select(*line_keys, "part", priority.alias("best"))
    checked_rank, max_rank = 0, 1
    while True:
        ranked = postings.withColumn("place", row_number().over(frequency_window))
        ranked = ranked.filter(rank <= max_rank + 1)
        ranked = materialize(
            ranked.select(*segment_keys, "place", priority.alias("leader"))
        )
        candidates = split_join(
            pending,
            ranked.filter(rank.between(checked_rank + 1, max_rank)),
            segment_keys,
        )
        matches = _filter_similar_candidates(
            candidates.filter(is_better).select(*line_keys, "leader").distinct(),
            shapes,
            tree,
        )
        best_seeds = materialize(
            best_seeds.unionByName(matches)
            .groupBy(*line_keys)
            .agg(F.max("best").alias("best"))
        )

        # Stop searching a segment for a line once the next candidate cannot improve its seed.
        pending = split_join(
            pending.drop("best"), ranked.filter(rank > max_rank), segment_keys
        )
        pending = materialize(
            split_join(pending, best_seeds, line_keys)
            .filter(is_better)
            .drop("place", "leader")
        )
        if pending.isEmpty():
            return best_seeds.select(*line_keys, col("best.shape").alias("seed"))
        pending_segments = materialize(pending.select(*segment_keys).distinct())
        postings = materialize(
            split_join(postings, pending_segments, segment_keys, "left_semi")
        )
        checked_rank = max_rank
        max_rank = max_rank * LEADER_GROWTH


def _filter_similar_candidates(
    candidates: DataFrame, shapes: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Keep candidates whose ``leader`` matches the line in enough positions, aliased as ``best``."""
    tokens = col("tokens")
    shape_tokens = shapes.select("leaf", "shape", "tokens")
    candidates = split_join(
        candidates.withColumn("seed", col("leader.shape")),
        shape_tokens,
        ["leaf", "shape"],
    )
    candidates = split_join(
        candidates, shape_tokens.toDF("leaf", "seed", "seed_tokens"), ["leaf", "seed"]
    )
    num_mismatches = F.size(
        F.filter(tokens, lambda token, i: token != get("seed_tokens", i))
    )
    matches = candidates.filter(num_mismatches <= tree.variable_positions(tokens))
    return matches.select("leaf", "shape", col("leader").alias("best"))


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(line, lit(r"\S+"), 0)


def _line_signature(line: Column, num_leading: int) -> Column:
    """Return the token count (``size``) and ``leading`` tokens. Single-spaced lines skip the split."""

    def build_signature(size: Column, tokens: Column) -> Column:
        return struct(
            size.alias("size"), F.slice(tokens, 1, num_leading).alias("leading")
        )

    space = lit(" ")
    has_irregular_spacing = concat(space, line, space).contains("  ")
    for char in "\t\n\v\f\r":
        has_irregular_spacing |= line.contains(char)
    num_spaces = octet_length(line) - octet_length(replace(line, space))
    fast_path = build_signature(
        num_spaces + 1, _tokenize(substring_index(line, " ", num_leading))
    )
    fallback = let(
        _tokenize(line), lambda tokens: build_signature(F.size(tokens), tokens)
    )
    return when(has_irregular_spacing, fallback).otherwise(fast_path)


def _mask_numeric_token(token: Column) -> Column:
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _mask_numbers(tokens: Column) -> Column:
    """Mask numeric tokens unless they are most of the line, which indicates data, not a template."""

    def choose_tokens(masked: Column) -> Column:
        num_words = F.size(array_remove(masked, WILDCARD))
        return when(num_words * 2 >= F.size(masked), masked).otherwise(tokens)

    return let(transform(tokens, _mask_numeric_token), choose_tokens)
