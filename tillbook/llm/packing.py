"""Pack documents into training sequences and check the packing against a lower bound.

Pieces are hash-partitioned into partitions of bounded size, each packed with best-fit decreasing.
The dual feasible functions of Fekete and Schepers ("New classes of fast lower bounds for bin
packing problems", 2001) give a lower bound on the number of sequences a partition needs. A
partition that meets its bound is optimal. In the others, underfilled sequences are reshuffled
across partitions and their pieces are repacked.
"""

import logging
import math
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillbook.llm.frames import (
    slice_batches,
    join_wide_to_narrow,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillbook.operators.joins import union_all

logger = logging.getLogger(__name__)

TOKEN_DTYPE = np.dtype("<u4")
BLOCK_BYTES = 40 << 20
WORDS_PER_CALL = 256
PIECES_PER_BATCH = 1024
# A Latin letter followed by ASCII punctuation that cannot be part of a contraction or special token.
LETTER_PUNCTUATION_PATTERN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:;?@])"
ROUNDING_ORDERS = range(1, 21)
PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, partition long,"
    " sequences long, lower_bound long, offered boolean"
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: Path | str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces every ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start``, ``length`` and ``tokens`` (token ids
    as little-endian 32-bit integers). A null or empty text yields one piece containing only
    ``end_id``. Duplicate rows and null ids are processed normally. Other columns are ignored.

    Args:
        by_word: Tokenize each distinct word once, which is several times faster. Requires a BPE
            tokenizer that has an end-of-word suffix, ignores case and whitespace, and splits
            punctuation from letters. Other tokenizers are rejected.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _supports_word_encoding(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(f"{tokenizer_file} cannot be applied word by word")
    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = (
        StructType().add(id_column, texts.schema["id"].dataType).add("piece", "integer")
    )
    schema = schema.add("start", "long").add("length", "long").add("tokens", "binary")
    arrow_schema = to_arrow_schema(schema)
    tokenize = _encode_by_word if by_word else _encode_by_text

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Each task has one core, so the tokenizer's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        for block in _rebatch_by_size(batches):
            tokenizer = tokenizer or _without_length_limits(
                Tokenizer.from_str(tokenizer_json)
            )
            for doc_id, tokens in zip(
                block["id"].to_pylist(), tokenize(tokenizer, block["text"])
            ):
                ids = np.append(tokens, end_id).astype(TOKEN_DTYPE)
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    yield doc_id, piece_index, start, len(piece), piece.tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_pieces(batches), PIECES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    return texts.mapInArrow(tokenize_batches, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 50_000,
    exchanges: int = 3,
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Also adds ``certified``, which is true if the piece's partition is provably optimally packed.
    Existing columns with these three names are overwritten. Duplicate rows are placed separately,
    pieces of equal length are packed in input order, and empty input yields empty output. A null
    length is treated as 0.

    Args:
        partition_pieces: Approximate number of pieces packed per task.
        exchanges: Maximum number of reshuffle rounds for partitions above their lower bound. Stops
            early when a round saves no sequences. A round never increases the sequence count.

    Raises:
        ValueError: A length is negative or exceeds ``capacity``.
    """
    length = coalesce(length_column, lit(0)).cast("long").alias("length")
    item = monotonically_increasing_id().alias("item")
    items = materialize(pieces.select(pack_row(), length, item))
    is_invalid = ~col("length").between(0, capacity)
    num_pending, num_invalid = items.select(count("*"), count_if(is_invalid)).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} piece(s) do not have a length from 0 to {capacity}"
        )

    # Each piece starts in its own sequence. A sequence's id is the id of its first item.
    pending = items.select("item", "length", col("item").alias("sequence_id"))
    sequences_before = num_pending
    finished = []
    is_sequence_start = col("item") == col("sequence_id")
    for iteration in range(exchanges + 1):
        num_partitions = max(1, math.ceil(num_pending / partition_pieces))
        partition_id = pmod(
            xxhash64("sequence_id", lit(iteration)), lit(num_partitions)
        )
        grouped = pending.withColumn("partition", partition_id).groupBy("partition")
        packed = materialize(
            grouped.applyInArrow(
                lambda rows: _repack_partition(rows, capacity), PLACEMENT_SCHEMA
            )
        )
        sequences_after, sequences_to_repack, num_pending = packed.select(
            count_if(is_sequence_start),
            count_if(is_sequence_start & col("offered")),
            count_if("offered"),
        ).first()
        logger.info(
            "%d sequences became %d in %d parts",
            sequences_before,
            sequences_after,
            num_partitions,
        )
        stalled = iteration > 0 and sequences_after == sequences_before
        if num_partitions == 1 or not num_pending or stalled or iteration == exchanges:
            break
        # Sequences that are not reshuffled are full or part of an optimal packing, hence optimal.
        finished.append(
            packed.where(~col("offered")).withColumn("certified", lit(True))
        )
        pending = packed.where("offered").select(*pending.columns)
        sequences_before = sequences_to_repack
    finished.append(
        packed.withColumn("certified", col("sequences") == col("lower_bound"))
    )

    output_columns = ["sequence_id", "offset", "certified"]
    placements = union_all(finished).select("item", *output_columns)
    return unpack_row(
        join_wide_to_narrow(items, placements, "item"),
        {name: col(name) for name in output_columns},
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms lengths so that items that fit in a bin still fit. The
    transformed total divided by the capacity is therefore a lower bound. Two families are composed
    here: one ignores items below a cutoff and counts items that leave less free space than the
    cutoff as a full bin, and the other rounds lengths to multiples of 1/k of the capacity.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.arange(capacity // 2 + 1)
    medium_start = np.searchsorted(sizes, cutoffs)
    large_start = np.searchsorted(sizes, capacity - cutoffs, side="right")
    num_large = (
        len(lengths) - np.cumulative_sum(counts, include_initial=True)[large_start]
    )

    def compute_bound(transformed_sizes: np.ndarray, bin_capacity: int) -> int:
        totals = np.cumulative_sum(transformed_sizes * counts, include_initial=True)
        medium_total = totals[large_start] - totals[medium_start]
        return int(
            (num_large + (medium_total + bin_capacity - 1) // bin_capacity).max()
        )

    bounds = [min(len(lengths), 1), compute_bound(sizes, capacity)]
    for k in ROUNDING_ORDERS:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        bounds.append(
            compute_bound(
                np.where(remainder == 0, sizes * k, quotient * capacity), k * capacity
            )
        )
    return max(bounds)


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing packing if it uses fewer sequences."""
    partition = partition.sort_by("item")
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    existing_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    first_indexes = np.flatnonzero(np.diff(bins, prepend=-1))
    starts = np.cumsum(lengths) - lengths
    loads = np.add.reduceat(lengths, first_indexes)
    bound = lower_bound(lengths, capacity)
    needs_repack = loads < capacity
    if len(loads) == bound:
        # Even optimal partitions can have an underfilled bin, and those bins may fit together.
        needs_repack &= np.arange(len(loads)) == loads.argmin()
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[first_indexes][bins],
            "offset": starts - starts[first_indexes][bins],
            "partition": partition["partition"],
            "sequences": np.full(len(items), len(loads)),
            "lower_bound": np.full(len(items), bound),
            "offered": needs_repack[bins],
        }
    )


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``BLOCK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _without_length_limits(tokenizer: Tokenizer) -> Tokenizer:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> Iterator[list[int]]:
    return (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    sample = pa.chunked_array([[" Two  words,\nthen more... It's 42! "]])
    if not getattr(_without_length_limits(tokenizer).model, "end_of_word_suffix", None):
        return False
    return next(_encode_by_word(tokenizer, sample)).tolist() == next(
        _encode_by_text(tokenizer, sample)
    )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """Yield each text's token ids, encoding each distinct word in the batch only once."""
    chunks, text_offsets = _split_and_dictionary_encode(texts.combine_chunks())
    spaced = pc.replace_substring_regex(
        chunks.dictionary, LETTER_PUNCTUATION_PATTERN, r"\1 \2"
    )
    chunk_words = pc.ascii_split_whitespace(spaced)
    words = chunk_words.values
    words = pc.if_else(
        pc.utf8_is_alpha(words), pc.ascii_lower(words), words
    ).dictionary_encode()
    word_tokens = _encode_words(tokenizer, words.dictionary).take(words.indices)
    chunk_tokens = pa.LargeListArray.from_arrays(
        word_tokens.offsets.take(chunk_words.offsets), word_tokens.values
    )
    for start, end in pairwise(text_offsets):
        yield chunk_tokens.take(chunks.indices[start:end]).values.to_numpy()


def _split_and_dictionary_encode(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the dictionary-encoded chunks and per-text offsets."""
    split = pc.ascii_split_whitespace(texts)
    return split.values.dictionary_encode(), split.offsets.to_numpy()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Return the token ids of each word.

    Alphabetic words take a fast path: they are joined, encoded as one text, and split again at
    end-of-word tokens. For other words, the tokenizer has to track which word each id came from.
    """
    vocabulary = tokenizer.get_vocab()
    suffix = tokenizer.model.end_of_word_suffix
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True

    def encode(batch: list[str]) -> pa.LargeListArray:
        if all(map(str.isalpha, batch)):
            (joined,) = tokenizer.encode_batch_fast(
                [" ".join(batch)], add_special_tokens=False
            )
            ids = np.array(joined.ids, TOKEN_DTYPE)
            if len(word_ends := np.flatnonzero(is_word_end[ids])) == len(batch):
                return pa.LargeListArray.from_arrays(np.append(0, word_ends + 1), ids)
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, np.array(encoding.ids, TOKEN_DTYPE)
        )

    order = np.argsort(pc.utf8_is_alpha(words), kind="stable")
    index_batches = np.array_split(order, math.ceil(len(order) / WORDS_PER_CALL))
    encoded = [
        encode(words.take(indexes).to_numpy(False).tolist())
        for indexes in index_batches
    ]
    return pa.concat_arrays(encoded).take(np.argsort(order, kind="stable"))
