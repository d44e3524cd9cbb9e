"""Queries that run each operator on a full corpus table and return easily audited results.

``source`` is a directory with the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
The SQL constants are DuckDB reference implementations of some queries and are not meant to scale.
"""

import base64

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from tillbook.llm import byte_bpe, packing, pii, warc
from tillbook.llm.embedding_dedup import near_duplicate_vectors
from tillbook.llm.expressions import large_literal
from tillbook.llm.frames import read_table, text_or_empty
from tillbook.llm.jaccard import SimilarityConfig, group_near_duplicates
from tillbook.llm.line_templates import remove_recurring_lines
from tillbook.llm.sharding import assign_shards
from tillbook.llm.toxicity import TrainingConfig, score_toxicity
from tillbook.llm.vocabularies import vocabulary_file
from tillbook.session import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 16


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines with a recurring template, except from the first document that contains it.

    Lines of eight or more words count as recurring at two documents, and shorter lines at ten.
    """
    cleaned = remove_recurring_lines(read_table(spark, source, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and hash the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(vocabulary_file(BYTE_VOCABULARY, tokenizers))
    ids = col("token_ids")
    return byte_bpe.encode(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(_little_endian(ids, max(vocabulary.ranks.values())), 256).alias(
            "ids_sha256"
        ),
        sha2(byte_bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of same-label embeddings at cosine similarity >= 0.98."""
    return near_duplicate_vectors(
        read_table(spark, source, "embeddings"), 0.98, "label"
    )


SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def shingle_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 85% on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(4, 85)
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with large duplicates as revisits, then read and index them."""
    records = warc.build_page_records(read_table(spark, source, "pages"))
    parts = warc.write_archives(
        records, target or scratch_folder(spark, "archives"), in_order=True
    )
    return warc.build_page_index(warc.read_archives(parts))


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's checksum and position."""
    documents = read_table(spark, source, "documents")
    tokenizer_path = vocabulary_file(WORD_VOCABULARY, tokenizers)
    chunks = packing.tokenize_and_split(documents, tokenizer_path, by_word=True)
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sanitised text with the spans of its PII and disclosing terms."""
    kinds = [kind.name for kind in pii.ENTITY_KINDS]

    def filter_spans(kind: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"] == kind)

    def format_spans(*kind_names: str) -> Column:
        spans = concat(*map(filter_spans, kind_names))
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return pii.sanitise(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(*kinds), 256).alias("base_sha256"),
        format_spans(*kinds, pii.TERM_KIND).alias("spans"),
        "text",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every text for toxicity, holding out the labels of a quarter of the ids."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, source, "labels").filter(~held_out)
    config = TrainingConfig(default_threshold=TOXICITY_THRESHOLD)
    return score_toxicity(
        read_table(spark, source, "documents"), labels, config
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "rejected",
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign all documents to 16 shards of similar byte size, co-locating duplicate texts."""
    text = text_or_empty("text")
    doc_sizes = read_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("group"),
    )
    sharded = assign_shards(
        doc_sizes, NUM_SHARDS, key_column="group", size_column="size"
    )
    return sharded.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def _little_endian(ids: Column, max_id: int) -> Column:
    """Serialise an array of ids as little-endian unsigned 32-bit integers."""
    encoded_ids = [
        base64.b64encode(n.to_bytes(4, "little")).decode() for n in range(max_id + 1)
    ]
    lookup = large_literal(encoded_ids, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token: lookup[token]), "").cast("binary")
