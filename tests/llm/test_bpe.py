import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)
from tripmill.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def expected_ids(texts, vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, rank_file):
    vocabulary = bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], rank_file)
    )
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  they'll\n\n  I'M 12345 <|endoftext|>  ",
        "aaaaaaa !!!!!!! \x1c\x1f",
        generate_text(rng, 300),
    ]
    texts += ["a" * size for size in (255, 256, 257, 5001)] + [
        "".join(rng.choices("etaoinshr", k=3000))
    ]
    texts += [
        "".join(chr(rng.choice([32, 10, rng.randrange(0x3000)])) for _ in range(200))
        for _ in range(20)
    ]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    )
    assert [row.ids for row in rows] == expected_ids(texts, vocabulary)
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]


def test_word_cache_eviction_between_blocks_preserves_token_ids(spark, vocabulary):
    texts = [generate_text(random.Random(seed), 400) * 100 for seed in range(5)]
    encoded_df = bpe.encode(
        documents(spark, texts).coalesce(1), vocabulary, max_remembered_bytes=3_000
    )
    assert [row.ids for row in collect_sorted_by_id(encoded_df)] == expected_ids(
        texts, vocabulary
    )


def test_encode_preserves_duplicate_rows_and_null_ids_without_shuffle(
    spark, vocabulary
):
    encoded_df = bpe.encode(
        table(spark, [(None, "Hello"), (1, " world"), (1, " world")]), vocabulary
    )
    assert [tuple(row) for row in collect_sorted_by_id(encoded_df)] == [
        (None, [15496], b"\x88<\0\0"),
        *[(1, [995], b"\xe3\3\0\0")] * 2,
    ]
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()


def test_decode_skips_unknown_ids(spark, vocabulary):
    decoded = bpe.decode(F.lit([15496, -1, None, 99_999, 995]), vocabulary)
    assert spark.range(1).select(decoded.alias("text")).first().text == b"Hello world"


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
