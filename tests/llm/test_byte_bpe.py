import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import sort_rows, rows
from tillbook.llm.byte_bpe import WORD_PATTERN, Vocabulary, decode, encode
from tillbook.llm.queries import BYTE_VOCABULARY
from tillbook.llm.vocabularies import vocabulary_file

RNG = random.Random(0)
TEXTS = [
    None,
    "",
    "x",
    "It's what they'll say, isn't it?  Two spaces,\n\n lines\t and 12345 digits. ",
    "Größe, naïveté, 你好世界, 🙂🙂, <|endoftext|>",
    "\x00\x1c\x1f \x85\xa0 　x﻿",
    "a" * 255 + " " + "=" * 254 + " " + "b" * 255,
    "a" * 254 + " " + "=" * 253,
    "ab" * 20_000,
    " " * 3000 + "".join(RNG.choices("etaoinshr", k=5000)),
    random_text(20_000, seed=1),
    *("".join(RNG.choices("aeilnrst  '\n.é0中", k=200)) for _ in range(40)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(vocabulary_file(BYTE_VOCABULARY))


@pytest.mark.parametrize(
    "settings", [{}, {"common_words": 20, "block_characters": 500}]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, settings):
    documents = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    encoded_df = encode(
        with_conflicting_columns(table(spark, documents)), vocabulary, **settings
    )
    actual = rows(
        encoded_df.withColumn("decoded", decode(col("token_ids"), vocabulary))
    )
    reference = tiktoken.Encoding(
        "test",
        pat_str=WORD_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert actual == sort_rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in documents
    )


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    byte_vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    decoded = decode(col("ids"), byte_vocabulary).alias("bytes")
    ids_df = table(spark, [(None,), ([],), ([0xE4, 0xB8],)], "ids array<int>")
    assert rows(ids_df.select(decoded)) == [(None,), (b"",), (b"\xe4\xb8",)]
    with pytest.raises(Exception, match="unknown token id 300"):
        table(spark, [([300],)], "ids array<int>").select(decoded).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="each single byte"):
        Vocabulary({b"a": 0})
