"""Near-duplicate embedding detection with a product-quantised inverted index (IVF-PQ).

Each distinct vector is stored in one inverted list as the PQ codes of its residual, and queries the
nearby lists. Links are symmetric, so a vector only probes lists numbered higher than its own. A
tile pairs a block of a list's queries with a block of its members. Within a tile, lookup tables
give approximate distances, and the resulting candidates are reranked by exact cosine similarity.

Each member stores its quantisation error, so by the triangle inequality the approximation drops no
links. Links are only missed if the probe radius is too small. Tiles return link counts and star
graphs instead of all pairs, so a dense cluster spreads over many tasks and its output stays linear.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.llm.expressions import indexes
from tillbook.llm.frames import broadcast_model, slice_batches, materialize
from tillbook.llm.groups import find_components, label_components, with_component
from tillbook.llm.quantiser import ProductQuantiser, unit_vectors
from tillbook.operators.joins import split_join

CELL_KEYS = ["group", "width", "list"]
# Floating-point tolerance for comparing an approximate distance with its bound.
ROUNDING_TOLERANCE = 1e-6

Model = Callable[[], ProductQuantiser]


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    group_column: str | None = None,
    probe_deviations: float = 4.0,
    sample_vectors: int = 16_384,
    block_vectors: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link and group vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns each row's id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the
    row's own id).

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links, and
    vectors of different dimensions never link. Duplicate rows link to each other and get the same
    result. Rows with null ids can link but are never kept. Empty input gives empty output, and
    other columns are ignored.

    Args:
        group_column: If set, only rows with the same non-null value in this column are compared.
        probe_deviations: Probe radius, in multiples of r / sqrt(d), the typical per-axis offset of
            a neighbour at the threshold distance r in d dimensions. The search is exact for values
            of sqrt(d) or more.
        sample_vectors: Maximum number of vectors used to fit the index. All rows are indexed, and
            the number of lists scales with the corpus, not the sample.
        block_vectors: Approximate number of vectors per list and per side of a tile.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    df = embeddings.select(
        col(id_column).alias("id"),
        (col(group_column) if group_column else lit(0)).alias("group"),
        col(vector_column).alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = col("group").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    digest = struct(*(xxhash64(lit(seed), "group", "vector") for seed in (0, 1)))
    key_columns = {
        "digest": when(is_valid, digest),
        "row": monotonically_increasing_id(),
    }
    df = materialize(df.withColumns(key_columns))
    valid_df = df.filter(col("digest").isNotNull())
    by_vector = valid_df.groupBy(
        "digest", "group", "vector", size("vector").alias("width")
    )
    points = materialize(
        by_vector.agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )

    quantiser = _fit_quantiser(points, sample_vectors, block_vectors)
    get_model = broadcast_model(df.sparkSession, quantiser)
    radius = math.sqrt(2 - 2 * min_cosine)
    probe_radius = radius * min(1, probe_deviations / math.sqrt(quantiser.width))
    index = materialize(
        _build_index(
            points.drop("digest"), get_model, probe_radius + ROUNDING_TOLERANCE
        )
    )
    matches = materialize(_search_index(index, get_model, min_cosine, block_vectors))
    components = find_components(
        matches.select(col("node").alias("a"), col("anchor").alias("b"))
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = split_join(
        points.select("digest", "node", "copies"), degrees, ["node"], "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = with_component(nodes, components).select(
        "digest", n_links.alias("n_links"), "component"
    )
    labelled_df = split_join(valid_df.select("id", "digest"), nodes, ["digest"]).drop(
        "digest"
    )
    invalid_df = df.filter(col("digest").isNull()).select("id", lit(0), "row")
    members = materialize(labelled_df.union(invalid_df))
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    is_kept = coalesce(col("id") == col("component_id"), lit(False))
    return split_join(members, component_ids, ["component"]).select(
        col("id").alias(id_column), "n_links", "component_id", is_kept.alias("kept")
    )


def _fit_quantiser(
    points: DataFrame, sample_vectors: int, list_size: int
) -> ProductQuantiser:
    """Fit the quantiser on a hash-based sample of the vectors with the most common dimension."""
    top_width = points.groupBy("width").count().orderBy(desc("count"), "width").first()
    if top_width is None:
        return ProductQuantiser.fit(np.ones((1, 1)), lists=1)
    width, count = top_width
    bucket = pmod(xxhash64("digest"), lit(count))
    in_sample = (col("width") == width) & (bucket < sample_vectors)
    sample = (
        points.filter(in_sample)
        .orderBy("digest")
        .limit(sample_vectors)
        .select("vector")
        .toArrow()
    )
    return ProductQuantiser.fit(_to_unit_matrix(sample), math.ceil(count / list_size))


def _build_index(points: DataFrame, get_model: Model, probe_radius: float) -> DataFrame:
    """Add each vector's list, PQ codes, quantisation error and higher-numbered lists to probe."""
    index_fields = StructType.fromDDL(
        "list long, codes binary, error double, probes array<long>"
    )
    schema = StructType([*points.schema, *index_fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = get_model()
        for batch in slice_batches(batches):
            vectors = (
                unit_vectors(vector.values.to_numpy()) for vector in batch["vector"]
            )
            projected = np.array(list(map(quantiser.project, vectors)))
            list_ids, codes, errors = quantiser.encode(projected)
            nearby_lists = quantiser.probes(projected, probe_radius)
            probes = [
                nearby[nearby > list_id]
                for list_id, nearby in zip(list_ids, nearby_lists)
            ]
            columns = map(
                pa.array, (list_ids, [row.tobytes() for row in codes], errors, probes)
            )
            yield pa.record_batch([*batch.columns, *columns], names=schema.names)

    return points.mapInArrow(encode, schema)


def _search_index(
    index: DataFrame, get_model: Model, min_cosine: float, block_size: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and component ``anchor``."""
    entries = index.withColumn("visit", explode(array_append("probes", lit(None))))
    list_columns = {"at_home": col("visit").isNull(), "list": coalesce("visit", "list")}
    tiles = _replicate_to_tiles(
        entries.withColumns(list_columns).drop("probes", "visit"), block_size
    )
    return tiles.groupBy(*CELL_KEYS, "tile").applyInArrow(
        lambda entries: _search_tile(entries, get_model(), min_cosine),
        "node long, links long, anchor long",
    )


def _replicate_to_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each entry to its tiles, with ``is_query`` and ``is_member`` flags on each copy.

    A list's tiles form a grid. All entries are hash-partitioned across its rows as queries, and the
    list's own members also across its columns. Where an entry's row and column intersect, a single
    copy has both roles.
    """
    in_own_list = col("at_home")
    node_hash = xxhash64("node")
    num_rows = col("rows")
    num_columns = col("columns")
    tile = col("tile")
    grids = entries.groupBy(*CELL_KEYS).agg(
        ceil(F.count("*") / block_size).alias("rows"),
        ceil(count_if(in_own_list) / block_size).alias("columns"),
    )
    query_row = pmod(node_hash, num_rows)
    member_column = pmod(node_hash, num_columns)
    query_tiles = transform(
        indexes(num_columns), lambda column: query_row * num_columns + column
    )
    member_tiles = transform(
        indexes(num_rows), lambda row: row * num_columns + member_column
    )
    tile_ids = when(in_own_list, array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    roles = {
        "is_query": floor(tile / num_columns) == query_row,
        "is_member": in_own_list & (tile % num_columns == member_column),
    }
    joined = split_join(entries, materialize(grids.filter(num_columns > 0)), CELL_KEYS)
    return (
        joined.withColumn("tile", explode(tile_ids))
        .withColumns(roles)
        .drop("rows", "columns")
    )


def _search_tile(
    entries: pa.Table, quantiser: ProductQuantiser, min_cosine: float
) -> pa.Table:
    nodes, copies, errors = (
        entries[name].to_numpy() for name in ("node", "copies", "error")
    )
    is_probe = ~entries["at_home"].to_numpy()
    vectors = _to_unit_matrix(entries)
    queries, members = (
        np.flatnonzero(entries[role]) for role in ("is_query", "is_member")
    )
    codes = np.frombuffer(b"".join(entries["codes"].to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )

    projected = quantiser.project(vectors[queries])
    pq_distances = quantiser.distances(
        projected, entries["list"][0].as_py(), codes[members]
    )
    is_candidate = (
        pq_distances
        <= math.sqrt(2 - 2 * min_cosine) + errors[members] + ROUNDING_TOLERANCE
    )
    # Pairs within a list appear twice, so keep only the one where the smaller node is the query.
    is_candidate &= is_probe[queries, None] | np.less.outer(
        nodes[queries], nodes[members]
    )
    row_mask = is_candidate.any(1)
    column_mask = is_candidate.any(0)
    queries = queries[row_mask]
    members = members[column_mask]
    cosines = vectors[queries] @ vectors[members].T
    row, column = np.nonzero(
        is_candidate[np.ix_(row_mask, column_mask)] & (cosines >= min_cosine)
    )

    src, dst = queries[row], members[column]
    degrees = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]], len(nodes)).astype(
        np.int64
    )
    anchors = nodes[label_components(len(nodes), src, dst)]
    return pa.table({"node": nodes, "links": degrees, "anchor": anchors}).filter(
        degrees > 0
    )


def _to_unit_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a matrix of unit vectors. All dimensions must match."""
    return unit_vectors(
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
