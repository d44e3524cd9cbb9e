"""Exact Jaccard similarity join on word shingles, using bitmap signatures and size-banded tiles.

Each shingle set is hashed into a bitmap with XOR. The Hamming distance between two bitmaps is at
most the size of the sets' symmetric difference, so a popcount gives an upper bound on the overlap
(Sandes, Teodoro and Melo, "Bitmap filter", 2020). The bound is applied within tiles of bounded
size, and the remaining candidate pairs are verified by intersecting their sorted arrays.

Blocking on size bands alone would be quadratic in the corpus size. Three steps keep the work near
linear without introducing false negatives:

1. Identical sets are deduplicated.
2. A set is pruned if too many of its smallest hashes occur in no other set's smallest hashes.
3. Sets are compared in a tile only if they share one of their rarest shingles (the prefix filter).

Within a cluster of near-duplicates, every pair would be a candidate. The first pass therefore emits
only a spanning forest per tile, and a second pass emits every candidate pair that the verified
edges have not already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.expressions import indexes
from tillbook.llm.frames import (
    document_key,
    join_wide_to_narrow,
    map_texts,
    materialize,
    unpack_row,
    pack_row,
)
from tillbook.llm.groups import find_components, with_component
from tillbook.operators.joins import split_join

WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CELL_KEYS = ["posting", "band"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts match as near-duplicates.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle set holds the
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Shingles
    are compared by their 64-bit hashes.

    Attributes:
        percent: Minimum Jaccard similarity (intersection over union), as a percentage.
        block_sets: About half the number of sets per tile. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.block_sets < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"settings out of range: {self}")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes as a sorted array."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = hashes
        for shift in range(1, min(self.shingle_words, len(words))):
            shingles = shingles[:-1] * WORD_MULTIPLIER + hashes[shift:]
        shingles = np.sort(shingles.view(np.int64))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-size * self.percent // 100)


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Null, empty and blank
    texts have no shingles and never match. Long texts are not truncated, and the similarity
    threshold is inclusive. Duplicate rows each produce an output row. A row with a null id matches
    like any other, but is ignored when choosing ``component_id``. Other columns are ignored.
    """
    members = _assign_components(documents, similarity, id_column, text_column)
    component_ids = members.groupBy("component").agg(
        F.min("document.id").alias("component_id")
    )
    return split_join(members, component_ids, ["component"]).select(
        col("document.id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`group_near_duplicates`.

    The row with the smallest id is kept, with null ids ordered last. Exact duplicate rows are
    reduced to one. Rows without words never match, so all of them are kept.
    """
    members = _assign_components(documents, similarity, id_column, text_column)
    document = col("document")
    first = F.min(struct(document["id"].isNull(), document))["document"]
    groups = members.groupBy("component").agg(
        first.alias("first"), count("*").alias("rows")
    )
    clustered = split_join(members, groups.filter(col("rows") > 1), ["component"])
    row_counts = clustered.groupBy(
        document, (document == col("first")).alias("stays")
    ).count()
    duplicates = materialize(row_counts.filter(~col("stays") | (col("count") > 1)))

    rows = documents.select(
        pack_row(), document_key(id_column, text_column).alias("document")
    )
    deduplicated = join_wide_to_narrow(
        rows, duplicates.select(document), "document", "left_anti"
    )
    repeated_keys = duplicates.filter("stays").select(document)
    if not repeated_keys.isEmpty():
        repeated_rows = split_join(rows, repeated_keys, ["document"], "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["document"])
        )
    return unpack_row(deduplicated, {})


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature with two to four bits per shingle and a power-of-two width."""
    num_bits = max(64, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def overlap_bounds(bitmaps: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Return a matrix of upper bounds on the intersection size of each pair of sets."""
    num_words = min(map(len, bitmaps)) // 8
    chunked = (
        np.frombuffer(signature, np.uint64).reshape(-1, num_words)
        for signature in bitmaps
    )
    folded = np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked])
    distances = np.array(
        [np.bitwise_count(folded ^ row).sum(1, np.int64) for row in folded]
    )
    return np.minimum(
        (np.add.outer(sizes, sizes) - distances) // 2, np.minimum.outer(sizes, sizes)
    )


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``document``, ``size`` and ``component`` for every input row."""
    texts = documents.select(
        document_key(id_column, text_column).alias("document"),
        col(text_column).alias("text"),
    )
    summaries = _summarize_sets(texts, similarity)
    summaries = materialize(summaries.withColumn("row", monotonically_increasing_id()))
    has_words = col("size") > 0
    nodes = materialize(
        summaries.filter(has_words).groupBy("digest").agg(F.min("row").alias("node"))
    )
    node_summaries = summaries.withColumnRenamed("row", "node")
    candidates = materialize(
        _filter_candidate_sets(
            join_wide_to_narrow(node_summaries, nodes.select("node"), "node")
        )
    )
    candidates = join_wide_to_narrow(texts, candidates, "document").dropDuplicates(
        ["document"]
    )
    sets = materialize(
        _build_shingle_sets(candidates.select("node", "text"), similarity)
    )
    components = _cluster_similar_sets(sets, similarity)

    rows = summaries.select("document", "size", "digest", "row")
    nonempty_rows = split_join(rows.filter(has_words), nodes, ["digest"])
    rows = nonempty_rows.unionByName(
        rows.filter(~has_words).withColumn("node", col("row"))
    )
    return materialize(
        with_component(rows, components).select("document", "size", "component")
    )


def _summarize_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's digest, size, hash prefix and maximum number of unshared prefix hashes.

    If at most m of a set's shingles are missing from a matching set, their k smallest common hashes
    are among its m + k smallest. This holds for both sets, so their prefixes share k hashes.
    """

    def min_shared_hashes(size: int) -> int:
        return min(size, 4 + size // 16)

    def summarize(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        size = len(shingles)
        min_overlap = similarity.least_overlap(len(shingles))
        prefix = shingles[: size - min_overlap + min_shared_hashes(size)].copy()
        return (
            xxhash.xxh3_128_digest(shingles),
            size,
            prefix,
            len(prefix) - min_shared_hashes(min_overlap),
        )

    return map_texts(
        texts, summarize, "digest binary, size long, smallest array<long>, spare long"
    )


def _filter_candidate_sets(summaries: DataFrame) -> DataFrame:
    """Keep the sets that share enough prefix hashes to possibly match another set."""
    prefix_hashes = summaries.select("node", explode("smallest").alias("hash"))
    hash_counts = prefix_hashes.groupBy("hash").agg(
        F.min("node").alias("node"), count("*").alias("sets")
    )
    unshared_counts = hash_counts.filter(col("sets") == 1).groupBy("node").count()
    with_counts = split_join(
        summaries.select("document", "node", "spare"), unshared_counts, ["node"], "left"
    )
    return with_counts.filter(coalesce("count", lit(0)) <= col("spare")).select(
        "document", "node"
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_set(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return len(shingles), shingles, bitmap(shingles)

    return map_texts(texts, build_set, "size long, shingles array<long>, bitmap binary")


def _cluster_similar_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node`` and ``component`` for each set that matches at least one other set."""
    entries = materialize(_cell_entries(sets, similarity))
    singletons = entries.withColumn("component", col("node"))
    edges = _verify_pairs(
        _candidate_pairs(singletons, sets, similarity, spanning=True), sets, similarity
    )
    components = find_components(edges)
    remaining_pairs = _candidate_pairs(
        with_component(entries, components), sets, similarity, spanning=False
    )
    if remaining_pairs.isEmpty():
        return components
    return find_components(
        edges.union(_verify_pairs(remaining_pairs, sets, similarity))
    )


def _cell_entries(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set to cells keyed by its rarest shingles and the size bands of possible matches.

    Shingles that occur in exactly the same sets share one ``posting``, so those sets are compared
    once rather than once per shingle. A band covers all sizes with the same bit length.
    """
    set_hashes = sets.select("node", "size", explode("shingles").alias("hash"))
    postings = set_hashes.groupBy("hash").agg(
        count("*").alias("sets"), bit_xor(xxhash64("node")).alias("posting")
    )
    shared_hashes = split_join(set_hashes, postings.filter(col("sets") > 1), ["hash"])
    weights = shared_hashes.groupBy("node", "size", "sets", "posting").count()
    frequency_window = Window.partitionBy("node").orderBy(desc("sets"), "posting")
    min_overlap = ceil(col("size") * similarity.percent / 100)
    prefixes = weights.withColumn(
        "rare", F.sum("count").over(frequency_window) >= min_overlap
    ).filter("rare")
    bands = sequence(length(F.bin(min_overlap)), length(F.bin("size")))
    return prefixes.select("node", "posting", explode(bands).alias("band"))


def _candidate_pairs(
    entries: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return cross-component pairs that pass the bitmap filter, or only a spanning forest of them.

    Each cell is split into blocks, and a tile is a pair of blocks. The cell's largest component
    gets dedicated blocks, which do not need to be compared with each other.
    """
    component_sizes = entries.groupBy(*CELL_KEYS, "component").count()
    largest = F.max(struct("count", "component"))
    cells = component_sizes.groupBy(*CELL_KEYS).agg(
        largest["component"].alias("largest"),
        ceil(largest["count"] / similarity.block_sets).alias("own_blocks"),
        ceil((F.sum("count") - largest["count"]) / similarity.block_sets).alias(
            "mixed_blocks"
        ),
    )
    cell_members = split_join(entries, cells.filter(col("mixed_blocks") > 0), CELL_KEYS)
    cell_members = split_join(
        cell_members, sets.select("node", "size", "bitmap"), ["node"]
    )
    tile = explode(_entry_tile_ids(spanning)).alias("tile")
    tiles = cell_members.select(
        *CELL_KEYS, tile, "node", "component", "size", "bitmap"
    ).groupBy(*CELL_KEYS, "tile")

    def generate_pairs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes, components, sizes = (
            rows[c].to_numpy() for c in ("node", "component", "size")
        )
        overlaps = overlap_bounds(rows["bitmap"].to_pylist(), sizes)
        unions = np.add.outer(sizes, sizes) - overlaps
        is_candidate = 100 * overlaps >= similarity.percent * unions
        scores = (
            overlaps
            / unions
            * (is_candidate & np.not_equal.outer(components, components))
        )
        a, b = (
            _maximum_spanning_forest(scores)
            if spanning
            else np.nonzero(np.triu(scores))
        )
        return pa.table({"a": nodes[np.minimum(a, b)], "b": nodes[np.maximum(a, b)]})

    return materialize(tiles.applyInArrow(generate_pairs, "a long, b long").distinct())


def _entry_tile_ids(spanning: bool) -> Column:
    """Return an entry's tile ids. A spanning forest only needs tiles of adjacent blocks."""
    mixed_blocks = col("mixed_blocks")
    own_blocks = col("own_blocks")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    num_blocks = mixed_blocks + own_blocks
    block = when(in_largest, mixed_blocks + pmod(node_hash, own_blocks)).otherwise(
        pmod(node_hash, mixed_blocks)
    )
    if spanning:
        other_blocks = F.filter(
            array(block - 1, block + 1), lambda other: other.between(0, num_blocks - 1)
        )
    else:
        other_blocks = array_remove(
            indexes(when(in_largest, mixed_blocks).otherwise(num_blocks)), block
        )
    return transform(
        other_blocks,
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )


def _maximum_spanning_forest(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the maximum spanning forest of a symmetric matrix (0 = no edge) with Prim's algorithm."""
    best_weights = np.zeros(len(weights))
    parents = np.full(len(weights), -1)
    for _ in range(len(weights) - 1):
        node = best_weights.argmax()
        best_weights[node] = -1
        improved = (best_weights >= 0) & (weights[node] > best_weights)
        best_weights[improved], parents[improved] = weights[node, improved], node
    return np.flatnonzero(parents >= 0), parents[parents >= 0]


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    arrays = sets.select("node", "shingles").hint("merge")
    pairs = pairs.join(arrays.toDF("b", "right"), "b").join(
        arrays.toDF("a", "left"), "a"
    )

    def is_match(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        a = left.values.to_numpy()
        b = right.values.to_numpy()
        overlap = np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
        return 100 * int(overlap) >= similarity.percent * (
            len(a) + len(b) - int(overlap)
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(
                list(map(is_match, batch["left"], batch["right"]))
            )

    return materialize(pairs.mapInArrow(verify_batches, "a long, b long"))
