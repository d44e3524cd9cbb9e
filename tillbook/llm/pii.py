"""Sanitising personal data, and the words that would give it away, with SQL functions only.

Patterns find the protected entities: e-mail addresses, IP addresses, card numbers and phone
numbers. Masking an entity c is not enough if a nearby term t identifies it. Following Sánchez and
Batet ("C-sanitized", 2016), the share of c's information that t discloses is

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c),

where p is the share of all distinct texts in which something occurs. In the texts that mention c,
a term over the threshold is generalised to its stem, or removed if the stem discloses too much.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    element_at,
    encode,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.expressions import let, prefix_scan
from tillbook.llm.frames import (
    document_key,
    join_wide_to_narrow,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillbook.operators.joins import split_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
STEM_LENGTH = 3
REDACTION_MARKER = "[REDACTED]"
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class EntityKind:
    """A kind of personal data.

    Attributes:
        pattern: A Java regular expression. Its leftmost matches that do not overlap are taken.
        is_valid: A test of a match. One that fails is dropped, and no part of it is tried again.
        identity: What different spellings of the same entity have in common.
        needs: Text that every match contains, so that texts without it need no search.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    identity: Callable[[Column], Column] = lower
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        from_right = split(reverse(digits), "").cast("array<int>")
        weighted = transform(from_right, lambda digit, at: digit * (at % 2 + 1))
        cross_sums = transform(weighted, lambda n: when(n > 9, n - 9).otherwise(n))
        total = aggregate(cross_sums, lit(0), lambda left, right: left + right)
        return when(length(digits).between(16, 19), total % 10 == 0)

    return let(_extract_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# The look-behinds and possessive repeats change no match. They keep a long run of letters or digits
# from taking quadratic time or overflowing the stack.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    EntityKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, needs="+"
    ),
)


def sanitise(
    documents: DataFrame,
    max_disclosure: float = 0.9,
    min_texts: int = 2,
    kinds: Sequence[EntityKind] = ENTITY_KINDS,
    spans_column: str | None = "pii_spans",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Mask the entities in every text, and generalise or remove the terms that disclose them.

    Every row comes back with all its columns and the sanitised text. Texts without entities are
    unchanged, null and empty ones included. Long texts are searched whole. Equal texts count once
    and get equal results, whatever their ids. Entities of different kinds may overlap; all are
    listed and masked. An empty table stays empty.

    Args:
        max_disclosure: The share of an entity's information that a term may give away. A term
            exactly at the threshold stays.
        min_texts: In how many distinct texts a term must stand with an entity to count as evidence.
            One text is none: every word found only there would seem to disclose its entities.
        spans_column: Where to list what was replaced, in place of any column of that name. A span
            has ``start`` and ``end`` in the original's code points, ``kind`` and ``replacement``.
    """
    rows = documents.select(
        pack_row(), document_key(id_column, text_column).alias("document")
    )
    text = col("row")[text_column]
    texts = rows.select("document", text_or_empty(text).alias("text"))
    found = texts.withColumn("entities", entity_spans(col("text"), kinds))
    blanked = _replace_spans(
        col("text"), col("entities"), lambda _, n: repeat(lit(" "), n)
    )
    holders = materialize(
        found.filter(size("entities") > 0).select(
            "document",
            unhex(md5("text")).alias("digest"),
            "entities",
            blanked.alias("context"),
        )
    )
    terms = _term_spans(holders, texts.select("text"), max_disclosure, min_texts)

    entities = transform("entities", lambda span: span.dropFields("entity"))
    spans = sort_array(concat(entities, coalesce("terms", array())))
    marked = holders.select("document", "digest", "entities").dropDuplicates(
        ["document"]
    )
    marked = split_join(marked, terms, ["digest"], "left").select(
        "document", spans.alias("spans")
    )
    masked = _replace_spans(text, col("spans"), lambda span, _: span["replacement"])
    results = {text_column: when(col("spans").isNull(), text).otherwise(masked)}
    if spans_column:
        results[spans_column] = coalesce("spans", array())
    return unpack_row(
        join_wide_to_narrow(rows, materialize(marked), "document", "left"), results
    )


def entity_spans(text: Column, kinds: Sequence[EntityKind] = ENTITY_KINDS) -> Column:
    """The valid matches in a text, by start. Beside a span's fields each names its ``entity``."""

    def of_kind(kind: EntityKind) -> Column:
        def span(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(kind.name).alias("kind"),
                lit(f"[{kind.name.upper()}]").alias("replacement"),
                xxhash64(lit(kind.name), kind.identity(match["value"])).alias("entity"),
            )

        valid = F.filter(
            _find_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return when(text.contains(kind.needs), transform(valid, span)).otherwise(
            array()
        )

    return sort_array(concat(*map(of_kind, kinds)))


def _term_spans(
    holders: DataFrame, corpus: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """For each text ``digest`` that has any, the spans of its disclosing ``terms``."""
    subjects = materialize(_group_entity_mentions(holders, min_texts))
    contexts = holders.select("digest", "context").dropDuplicates(["digest"])
    contexts = materialize(
        split_join(contexts, subjects.select("digest"), ["digest"], "left_semi")
    )
    risky = materialize(
        _find_disclosing_terms(contexts, subjects, corpus, max_disclosure, min_texts)
    )

    is_stem = col("term").endswith("*")
    stems = risky.filter(is_stem).toDF("subject", "stem").withColumn("hide", lit(True))
    words = risky.filter(~is_stem).withColumn("stem", _stem(col("term")))
    verdicts = split_join(words, stems, ["subject", "stem"], "left")
    replacement = (
        when(bool_or("hide"), REDACTION_MARKER)
        .otherwise(col("stem"))
        .alias("replacement")
    )
    per_text = split_join(subjects, verdicts, ["subject"]).groupBy(
        "digest", "term", "stem"
    )

    located = contexts.select(
        "digest", inline(_find_matches(col("context"), TERM_PATTERN))
    )
    located = located.withColumn("term", lower("value")).drop("value")
    hits = split_join(located, per_text.agg(replacement), ["digest", "term"])
    span = struct("start", "end", lit(TERM_KIND).alias("kind"), "replacement")
    return hits.groupBy("digest").agg(collect_list(span).alias("terms"))


def _group_entity_mentions(holders: DataFrame, min_texts: int) -> DataFrame:
    """Which texts mention which ``subject``, and how many ``mentions`` that has in all.

    Entities that occur in exactly the same texts have the same statistics and make one subject.
    A copied directory thus pairs its words with one subject, not with each of its entries.
    """
    mentions = holders.select(
        "digest", explode("entities.entity").alias("entity")
    ).distinct()
    entities = mentions.groupBy("entity").agg(
        count("*").alias("mentions"), bit_xor(xxhash64("digest")).alias("subject")
    )
    known = entities.filter(col("mentions") >= min_texts)
    return split_join(mentions, known, ["entity"]).drop("entity").distinct()


def _find_disclosing_terms(
    contexts: DataFrame,
    subjects: DataFrame,
    corpus: DataFrame,
    threshold: float,
    min_texts: int,
) -> DataFrame:
    """Each ``subject`` with every ``term``, word or stem, that discloses too much of it."""
    beside = split_join(contexts, subjects, ["digest"])
    beside = beside.select(
        "subject", "mentions", explode(_extract_terms(col("context"))).alias("term")
    )
    joint = beside.groupBy("subject", "mentions", "term").agg(
        count("*").alias("together")
    )
    joint = materialize(joint.filter(col("together") >= min_texts))

    # Every text holds the empty term, so its count is the size of the corpus.
    terms = array_append(_extract_terms(col("text")), "")
    held = corpus.distinct().select(explode(terms).alias("term"))
    counts = materialize(held.groupBy("term").count().filter(col("count") >= min_texts))
    (total,) = counts.select(F.max("count")).first()

    information = log(lit(total) / col("mentions"))
    mutual = log(col("together") / greatest("count", "together")) + information
    pairs = split_join(joint, counts, ["term"], "left")
    return pairs.filter(mutual > threshold * information).select("subject", "term")


def _extract_terms(text: Column) -> Column:
    """The distinct words of a text in lower case, and their stems."""
    words = array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))
    return let(
        words, lambda found: concat(found, array_distinct(transform(found, _stem)))
    )


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit("*"))


def _find_matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of each match, from the lengths of matches and gaps."""

    def located(values: Column) -> Column:
        def stride(gap: Column, value: Column) -> Column:
            return length(gap) + length(text_or_empty(value))

        def spans(ends: Column) -> Column:
            def span(value: Column, at: Column) -> Column:
                start = ends[at + 1] - length(value)
                end = ends[at + 1]
                return struct(
                    start.alias("start"), end.alias("end"), value.alias("value")
                )

            return transform(values, span)

        ends = prefix_scan(zip_with(split(text, pattern), values, stride), add)
        return when(size(values) > 0, let(ends, spans)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _replace_spans(
    text: Column, spans: Column, fill: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans, sorted by start, by ``fill(span, how much of it no earlier span covers)``."""

    def assemble(parts: Column) -> Column:
        # UTF-32 finds a code point by its position at once; UTF-8 would count from the start.
        def between(start: Column, end: Column) -> Column:
            points = substring(parts["points"], start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(BYTE_ORDER_MARK), points), "UTF-32")

        def piece(span: Column, at: Column) -> Column:
            covered = parts["covered"][at]
            start = greatest(span["start"], covered)
            filled = concat(between(covered, start), fill(span, span["end"] - start))
            return when(span["end"] > covered, filled)

        tail = substr(text, element_at(parts["covered"], -1) + 1)
        return concat(array_join(transform(spans, piece), ""), tail)

    covered = prefix_scan(spans["end"], greatest)
    encoded = encode(text, "UTF-32")
    return let(struct(encoded.alias("points"), covered.alias("covered")), assemble)
