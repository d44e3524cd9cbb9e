"""Helpers for operators built on Spark higher-order functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    element_at,
    flatten,
    from_json,
    lit,
    log2,
    sequence,
    size,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas. Aggregating an empty array passes
    the initial value straight to the finish function, without allocating.
    """
    return aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a large literal, sent to the JVM as one JSON string and then constant-folded."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def indexes(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count - 1``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def partition_point(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the length of the array prefix that satisfies ``predicate``, using binary search."""

    def search(array: Column) -> Column:
        def advance(length: Column, bit: Column) -> Column:
            probe = length + call_function("shiftleft", lit(1), bit)
            when_out_of_bounds = when(probe > size(array), length)
            return when_out_of_bounds.when(
                predicate(array[probe - 1]), probe
            ).otherwise(length)

        top_bit = log2(size(array) + 1).cast("int")
        return aggregate(sequence(top_bit, lit(0)), lit(0), advance)

    return let(values, search)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running aggregates of an array of n integers, starting from 0.

    ``combine`` must be associative. Appending to an array copies it, so the values are scanned in
    about sqrt(n) chunks to avoid quadratic time on long arrays.
    """

    def scan(chunk: Column) -> Column:
        def append_total(totals: Column, value: Column) -> Column:
            return concat(totals, F.array(combine(element_at(totals, -1), value)))

        return aggregate(chunk, F.array(lit(0)), append_total)

    def scan_chunks(array: Column) -> Column:
        chunk_size = sqrt(size(array)).cast("int") + 1
        starts = sequence(lit(1), size(array) + 1, chunk_size)
        return transform(starts, lambda start: scan(F.slice(array, start, chunk_size)))

    def merge_chunks(chunks: Column) -> Column:
        def apply_offset(chunk: Column, offset: Column) -> Column:
            return transform(
                F.slice(chunk, 2, size(chunk)), lambda x: combine(offset, x)
            )

        return let(
            scan(transform(chunks, lambda chunk: element_at(chunk, -1))),
            lambda offsets: flatten(
                transform(chunks, lambda chunk, i: apply_offset(chunk, offsets[i]))
            ),
        )

    return concat(F.array(lit(0)), let(let(values, scan_chunks), merge_chunks))
