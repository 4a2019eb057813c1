"""Byte-level BPE against the public library and by exact round trips."""

import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from paystar.llm import bpe
from paystar.llm.common import BATCH_BYTES, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n  a", "it's we'll 12½ x²", "日本語 текст \x1c\x1f\x85\xa0 é é", "🙂🙂 a", "a" * 3000,
             "<|endoftext|>", "tab\t\tend  ", "'re'r 'll", "a​b", " 　 x", "ªº×÷ ÿ"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count, seed=5):
    """Invented strings that mix scripts, white space and contractions."""
    draw = random.Random(seed)
    parts = ["the", " ", "  ", "\n", "'s", "'re", "été", "12", "7", "...", "!", "straße", "ж", "語", "x" * 30, "\t", "'"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(count)]


def test_codec_equals_library(ranks, library):
    codec = bpe.BytePairCodec(ranks, remembered=50)
    for text in [*ODD_TEXTS, *random_texts(400)]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text or ""), repr(text)
        assert codec.decode(ids) == (text or "").encode()


@pytest.mark.parametrize("chunk_chars,overlap", [(7, 6), (20, 12), (65_536, 1_024)])
def test_chunked_encoding_equals_library(spark, ranks, library, chunk_chars, overlap):
    texts = [*ODD_TEXTS, *random_texts(80), "same", "same"]
    rows = [(i // 2, text, "other") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = bpe.encode_texts(frame, ranks, chunk_chars=chunk_chars, overlap=overlap)
    found = sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in bpe.decode_ids(coded, ranks).collect())
    assert found == sorted((i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows)


def test_empty_table(spark, ranks):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def test_long_texts_are_encoded_in_small_batches(spark, ranks):
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.unset(BATCH_BYTES)
    texts = spark.range(3_000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2_000).alias("text"))
    rows_at_once = F.arrow_udf(lambda column: pa.array([len(column)] * len(column)), "long")
    try:
        bpe.encode_texts(texts, ranks)
        assert max(r.rows for r in texts.select(rows_at_once("text").alias("rows")).collect()) < 500  # 10 KB each
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)
