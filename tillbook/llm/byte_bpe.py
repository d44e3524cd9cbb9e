"""Byte-level BPE encoding and decoding with Spark higher-order functions.

Each task splits a block of texts into words and dictionary-encodes them. ``aggregate`` applies the
ranked merges to the bytes of each distinct word, looking pairs up in a literal rank map, and each
text gathers its token ids by word index. No text is shuffled, so frequent words cause no skew.

Blocks tend to share most of their words, so a bounded number of common words is encoded once up
front and broadcast to all tasks. This cache saves time and does not affect the result.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    raise_error,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from tillbook.llm.expressions import large_literal, let
from tillbook.llm.frames import text_or_empty
from tillbook.operators.sizes import planned_bytes

# The pre-tokenization pattern used to train the public byte-level vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The SQL merge loop takes quadratic time, so longer words are split at token boundaries first.
MAX_SHORT_WORD_LENGTH = 254
# Each part of a word is packed into one integer: its merge rank with the next part, then its start.
START_BITS = 8
NO_MERGE = (1 << 23) - 1
# The seed used by Spark's xxhash64.
HASH_SEED = 42
# The stored size of the sample used to find common words, and the maximum length of such a word.
COMMON_SAMPLE_BYTES = 32 << 20
MAX_COMMON_WORD_LENGTH = 32
# Per-row overhead counted towards the block size, even for an empty text.
ROW_CHARACTERS = 64
EMPTY_WORD_TABLE = pa.schema(
    {"word": pa.binary(), "ids": pa.list_(pa.int32())}
).empty_table()

RankLookup = Callable[[Column], Column]


class Vocabulary:
    """A mapping from byte strings to ranks. A rank is both the merge order and the token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        if (
            max(ranks.values()) >= NO_MERGE
            or max(map(len, ranks)) > MAX_SHORT_WORD_LENGTH
        ):
            raise ValueError("the vocabulary has too high a rank or too long a token")
        self.ranks = dict(ranks)

    @classmethod
    def load(cls, path: Path | str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a Base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def with_rank_map(self, body: Callable[[RankLookup], Column]) -> Column:
        """Return ``body(get_rank)``, where ``get_rank`` maps bytes to a rank, or null if unknown.

        Spark map lookups are linear scans, so the rank map is keyed by each token's 64-bit hash and
        bucketed by the low bits into an array of small maps.
        """
        mask = (1 << (len(self.ranks).bit_length() - 2)) - 1
        buckets: list[dict[int, int]] = [{} for _ in range(mask + 1)]
        for token, rank in self.ranks.items():
            key = int.from_bytes(xxhash.xxh64_digest(token, HASH_SEED), signed=True)
            buckets[key & mask][key] = rank

        def make_lookup(table: Column) -> RankLookup:
            def get_rank_by_hash(key: Column) -> Column:
                return table[key.bitwiseAND(mask).cast("int")][key]

            return lambda token: let(xxhash64(token), get_rank_by_hash)

        literal = large_literal(buckets, "array<map<string,int>>").cast(
            "array<map<long,int>>"
        )
        return let(literal, lambda table: body(make_lookup(table)))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = WORD_PATTERN,
    block_characters: int = 4 << 20,
    common_words: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, encoding each match of ``pattern`` separately, without special tokens.

    Returns the id column and ``token_ids`` for every row, including duplicate rows and null ids.
    Null and empty texts produce no tokens, and long texts are not truncated. On equal ranks, the
    leftmost pair merges first. Empty input gives empty output, and other columns are ignored.

    Args:
        block_characters: Target size of a block, whose texts share one word dictionary. A block
            needs about 20 bytes of heap per character.
        common_words: Maximum number of words to pre-encode and broadcast.
    """
    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    fraction = min(1.0, COMMON_SAMPLE_BYTES / max(planned_bytes(documents), 1))
    sample = _build_blocks(
        texts.sample(fraction, seed=0),
        vocabulary,
        pattern,
        block_characters,
        EMPTY_WORD_TABLE,
    )
    word_cache = _most_common_words(sample, vocabulary, common_words)
    blocks = _build_blocks(texts, vocabulary, pattern, block_characters, word_cache)

    def encode_words(get_rank: RankLookup) -> Column:
        return zip_with(
            "known",
            "words",
            lambda ids, word: coalesce(ids, _encode_short_word(word, get_rank)),
        )

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(doc_id: Column, word_indices: Column) -> Column:
            token_ids = flatten(
                transform(word_indices, lambda index: encoded_words[index])
            )
            return struct(doc_id.alias(id_column), token_ids.alias("token_ids"))

        return zip_with("ids", "texts", assemble_document)

    return blocks.select(
        inline(let(vocabulary.with_rank_map(encode_words), assemble_documents))
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; an unknown id raises."""
    tokens: list[str | None] = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # These casts leave the bytes unchanged. Strings, unlike binaries, can be joined in one pass.
    table = large_literal(tokens, "array<binary>").cast("array<string>")

    def lookup_token(token_id: Column) -> Column:
        unknown_id_error = raise_error(
            concat_ws(" ", lit("unknown token id"), token_id)
        )
        return coalesce(get(table, token_id), unknown_id_error)

    return array_join(transform(token_ids, lookup_token), "").cast("binary")


def _encode_short_word(word: Column, get_rank: RankLookup) -> Column:
    """Encode a short word by merging the leftmost lowest-ranked pair until no pair is a token."""
    length = F.length(word)
    unmergeable = NO_MERGE << START_BITS

    def get_start(part: Column) -> Column:
        return part.bitwiseAND((1 << START_BITS) - 1)

    def pack_part(start: Column, pair_length: Column | int) -> Column:
        rank = coalesce(get_rank(substring(word, start, pair_length)), lit(NO_MERGE))
        return shiftleft(rank, START_BITS).bitwiseOR(start)

    def merge_at(parts: Column, right_index: Column) -> Column:
        """Merge the part at ``right_index`` into the previous part and rank the two new pairs."""

        def rerank(part: Column, index: Column) -> Column:
            pair_end = get_start(get(parts, index + 3))
            return let(
                get_start(part), lambda start: pack_part(start, pair_end - start)
            )

        def update_parts(first_changed: Column) -> Column:
            def update_part(part: Column, index: Column) -> Column:
                is_unchanged = (index >= right_index) | (index < first_changed)
                return when(is_unchanged, part).otherwise(rerank(part, index))

            return transform(array_remove(parts, parts[right_index]), update_part)

        return let(right_index - 2, update_parts)

    def merge_once(parts: Column, _step: Column) -> Column:
        def merge_best(best: Column) -> Column:
            right_index = array_position(parts, best).cast("int")
            when_done = when(best >= unmergeable, parts)
            return when_done.otherwise(
                let(right_index, lambda index: merge_at(parts, index))
            )

        return let(array_min(parts), merge_best)

    def to_token_ids(parts: Column) -> Column:
        def get_token_id(next_part: Column, index: Column) -> Column:
            start = get_start(parts[index])
            return get_rank(substring(word, start, get_start(next_part) - start))

        return transform(array_remove(parts, parts[0]), get_token_id)

    def init_part(start: Column) -> Column:
        return when(start < length, pack_part(start, 2)).otherwise(start + unmergeable)

    # Start with one part per byte, plus a sentinel that marks the end of the word.
    byte_parts = transform(sequence(lit(1), length + 1), init_part)
    ids = aggregate(
        array_repeat(lit(0), length - 2), byte_parts, merge_once, to_token_ids
    )
    return let(
        get_rank(word), lambda rank: when(rank.isNull(), ids).otherwise(array(rank))
    )


def _most_common_words(
    blocks: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Return ``word`` and ``ids`` for the distinct words that occur in the most blocks."""
    words = blocks.select(explode("words").alias("word"))
    counts = (
        words.filter(F.length("word") <= MAX_COMMON_WORD_LENGTH).groupBy("word").count()
    )
    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    top_words = counts.orderBy(desc("count")).limit(limit).repartition(num_partitions)
    ids = vocabulary.with_rank_map(
        lambda get_rank: _encode_short_word(col("word"), get_rank)
    )
    return top_words.select("word", ids.alias("ids")).toArrow().combine_chunks()


def _build_blocks(
    texts: DataFrame,
    vocabulary: Vocabulary,
    pattern: str,
    block_size: int,
    word_cache: pa.Table,
) -> DataFrame:
    """Build one row per block: distinct words, any cached token ids, and texts as word indices."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, word_cache)
    )

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words, (ranks, cache) = regex.compile(pattern).findall, broadcast.value
        doc_ids, words, size = [], [], 0
        for batch in batches:
            for doc_id, raw_text in zip(batch["id"], batch["text"]):
                text = raw_text.as_buffer().to_pybytes().decode(errors="replace")
                doc_ids.append(doc_id)
                words.append(pa.array(find_words(text, concurrent=False), pa.binary()))
                if (size := size + len(text) + ROW_CHARACTERS) >= block_size:
                    yield _build_block(doc_ids, words, ranks, cache)
                    doc_ids, words, size = [], [], 0
        if doc_ids:
            yield _build_block(doc_ids, words, ranks, cache)

    ddl = "texts array<array<int>>, words array<binary>, known array<array<int>>"
    schema = StructType.fromDDL(ddl).add("ids", ArrayType(texts.schema["id"].dataType))
    return texts.mapInArrow(pretokenize, schema)


def _build_block(
    doc_ids: list[pa.Scalar],
    texts: list[pa.Array],
    ranks: Mapping[bytes, int],
    cache: pa.Table,
) -> pa.RecordBatch:
    dict_encoded = pa.concat_arrays(texts).dictionary_encode()
    words = dict_encoded.dictionary
    word_indices = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, texts)]), dict_encoded.indices
    )
    if pc.binary_length(words).to_numpy().max(initial=0) > MAX_SHORT_WORD_LENGTH:
        words, word_indices = _split_long_words(words, word_indices, ranks)
    # The block has fewer words than the cache, so build the hash table on the block's words.
    block_indices = pc.index_in(cache["word"], words).fill_null(len(words)).to_numpy()
    cache_indices = np.full(len(words) + 1, -1)
    cache_indices[block_indices] = np.arange(len(block_indices))
    cached_ids = (
        cache["ids"].take(np.ma.masked_less(cache_indices[:-1], 0)).combine_chunks()
    )
    columns = {
        "texts": word_indices,
        "words": words,
        "known": cached_ids,
        "ids": pa.array(doc_ids),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _split_long_words(
    words: pa.Array, texts: pa.ListArray, ranks: Mapping[bytes, int]
) -> tuple[pa.Array, pa.ListArray]:
    """Replace each word over ``MAX_SHORT_WORD_LENGTH`` with its tokens and reindex the block."""
    indices: dict[bytes, int] = defaultdict(count().__next__)
    splits = (
        _tokenize_long_word(w, ranks) if len(w) > MAX_SHORT_WORD_LENGTH else [w]
        for w in words.to_pylist()
    )
    index_map = pa.array(
        [[indices[piece] for piece in pieces] for pieces in splits], texts.type
    )
    reindexed = [index_map.take(text.values).flatten().to_numpy() for text in texts]
    return pa.array(list(indices), pa.binary()), pa.array(reindexed, texts.type)


def _tokenize_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply the same merges as :func:`_encode_short_word` in O(n log n) time using a heap."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, boundary, end))

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in end_by_start.items()]
