"""Cutting records into shards of nearly equal size by sampled splitters, with SQL functions only.

Keys are sampled in proportion to the size of their records, and the sample's quantiles split the
key space into many more ranges than there are shards. The ranges are then measured exactly, and
overfull ones are sampled and split again. A shard is a run of consecutive ranges. Only splitters
and range totals are collected, and no task numbers more than one range's records at a time.
"""

import json
from collections.abc import Iterator
from itertools import accumulate, count, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillbook.llm.expressions import large_literal, partition_point
from tillbook.llm.frames import materialize, unpack_row, pack_row

SAMPLES_PER_RANGE = 8
HASH_RANGE = 1 << 53


def assign_shards(
    records: DataFrame,
    shards: int,
    key_column: str,
    size_column: str,
    id_column: str = "doc_id",
    ranges_per_shard: int = 128,
    overfull_share: float = 0.05,
) -> DataFrame:
    """Add to every record its ``shard``, from 0, and its ``slot`` there, gapless from 0.

    Shards and slots follow the order of key and then id, nulls first. Records with equal keys stay
    in one shard unless their range is overfull; then it is subdivided by id. Rows equal in key and
    id get consecutive slots in one shard. Sizes that are null or below 1 count as 1. A record is
    never cut, so a huge one can leave shards empty, as can a small or empty table. Columns named
    like the results are replaced.

    Args:
        ranges_per_shard: More ranges give more even shards. About eight keys are sampled for each.
        overfull_share: The share of a shard that a range may hold beside its largest record.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be at least 1")
    position = struct(col(key_column).alias("key"), col(id_column).alias("id"))
    size = greatest(col(size_column).cast("long"), lit(1))
    rows = records.select(pack_row(), position.alias("position"), size.alias("size"))
    keys = materialize(rows.drop("row"))
    total = keys.select(F.sum("size")).first()[0] or 1
    range_size = total / shards / ranges_per_shard
    limit = max(2 * range_size, overfull_share * total / shards)

    splitters: set[str] = set()
    overfull = [0]
    for attempt in count():
        crowded = _with_range(keys, splitters).filter(col("range").isin(overfull))
        sample = _weighted_sample(crowded, range_size / SAMPLES_PER_RANGE, seed=attempt)
        new = (
            set(_compute_splitters(sample, range_size, within_keys=attempt > 0))
            - splitters
        )
        splitters |= new
        ranges = _collect_range_stats(_with_range(keys, splitters))
        overfull = [each.range for each in ranges if each.size - each.largest > limit]
        if not overfull or (attempt and not new):
            break

    places = _assign_ranges_to_shards(ranges, len(splitters) + 1, shards)
    place = large_literal(places, "array<array<long>>")[col("range")]
    number = row_number().over(Window.partitionBy("range").orderBy("position"))
    results = {"shard": place[0].cast("int"), "slot": place[1] + number - 1}
    return unpack_row(_with_range(rows, splitters), results)


def _with_range(rows: DataFrame, splitters: set[str]) -> DataFrame:
    """Add ``range``: how many splitters, which are positions as JSON, do not exceed the row's."""
    positions = ArrayType(rows.schema["position"].dataType)
    bounds = sort_array(
        large_literal(list(map(json.loads, sorted(splitters))), positions)
    )
    return rows.withColumn(
        "range", partition_point(bounds, lambda bound: bound <= col("position"))
    )


def _weighted_sample(keys: DataFrame, spacing: float, seed: int) -> list[Row]:
    """About one position for every ``spacing`` of size, in order, with the size it stands for."""
    chance = pmod(xxhash64("position", lit(seed)), lit(HASH_RANGE)) / HASH_RANGE
    drawn = keys.filter(chance * spacing < col("size")).groupBy("range", "position")
    weighted = drawn.agg(F.sum(greatest("size", lit(spacing))).alias("weight"))
    # A position without an id comes before all others of its key.
    before_key = to_json(struct("position.key")).alias("before_key")
    before_row = to_json("position").alias("before_row")
    return (
        weighted.orderBy("position")
        .select("range", "weight", before_key, before_row)
        .collect()
    )


def _compute_splitters(
    sample: list[Row], range_size: float, within_keys: bool
) -> Iterator[str]:
    """A splitter wherever the sample of a range has gathered another ``range_size``."""
    for _, rows in groupby(sample, attrgetter("range")):
        gathered, previous_key = 0.0, None
        for row in rows:
            if gathered and gathered + row.weight > range_size:
                inside_key = within_keys and row.before_key == previous_key
                yield row.before_row if inside_key else row.before_key
                gathered = 0.0
            gathered = gathered + row.weight
            previous_key = row.before_key


def _collect_range_stats(keys: DataFrame) -> list[Row]:
    totals = (
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
    )
    return sorted(keys.groupBy("range").agg(*totals).collect())


def _assign_ranges_to_shards(
    ranges: list[Row], range_count: int, shards: int
) -> list[tuple[int, int] | None]:
    """For each range, the shard in which its middle falls and its first slot there."""
    places: list[tuple[int, int] | None] = [None] * range_count
    filled = [0] * shards
    ends = list(accumulate(each.size for each in ranges))
    for each, end in zip(ranges, ends):
        shard = (2 * end - each.size) * shards // (2 * ends[-1])
        places[each.range] = shard, filled[shard]
        filled[shard] += each.rows
    return places
