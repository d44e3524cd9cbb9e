"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove boilerplate lines, drop near-duplicates, mask PII, and
finally tokenize and pack the text. Each stage's output is materialized as Parquet and read back by
the next stage to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.frames import read_table, materialize
from tillbook.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tillbook.llm.line_templates import remove_recurring_lines
from tillbook.llm.packing import tokenize_and_split, pack_sequences
from tillbook.llm.pii import sanitise
from tillbook.llm.queries import WORD_VOCABULARY
from tillbook.llm.toxicity import drop_toxic
from tillbook.llm.vocabularies import vocabulary_file


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null text is scored as empty and duplicates score the same. The threshold is inclusive.
    """
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents left empty as a result.

    Each line is kept in the document with the lowest id. Null and empty texts are preserved, and
    duplicate rows count once.
    """
    return _with_char_count(
        remove_recurring_lines(docs, drop_emptied=True, count_column=None)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on five-word shingles.

    Keeps one row per group, the first by id with nulls last. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it.

    No rows are dropped. Null and empty texts are unchanged, and identical texts get the same masks.
    """
    return _with_char_count(sanitise(docs, spans_column=None))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into chunks and pack those into 2048-token sequences.

    Null or empty text yields one chunk with only the EOS token. Duplicate rows are each packed.
    """
    return pack_sequences(
        tokenize_and_split(docs, vocabulary_file(WORD_VOCABULARY), by_word=True)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage handles long texts without truncation, accepts nulls in any column and returns no
    rows for empty input. All but the last return exactly their input columns, regardless of name.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
