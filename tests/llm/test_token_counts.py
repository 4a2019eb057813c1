"""Token counts against the public library."""

import random

import pytest
from tokenizers import Tokenizer

from paystar.llm.common import tokenizer_file
from paystar.llm.token_counts import TokenCounter, count_tokens

ODD_TEXTS = [None, "", " ", "It's WE'LL 1234 x²½", "ΑΣ Σ İstanbul ﬁ é ̈́", "日本語 текст\x1c\x1f\x85\xa0", "🙂🙂!!", "a" * 3000, "'s'S --'re",
             "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "Straße ÀÉ ÿ µ ª", "zqzqzqzq" * 40, "supercalifragilistic electroencephalography"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def random_texts(count):
    """Invented words of frequent syllables and random letters."""
    draw = random.Random(8)
    parts = ["th", "er", "tion", "ing", "a", "e", "s", "qu", "x", "ll", "sch", "é", "ß", "ж", "'s", " ", " ", "7", "-", "\n"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 80))) for _ in range(count)]


def test_counts_equal_library(library, definition):
    counter = TokenCounter(definition, remembered=300)
    for text in [*ODD_TEXTS, *random_texts(2_000)]:
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)


@pytest.mark.parametrize("chunk_chars", [9, 65_536])
def test_chunks_compose(spark, library, definition, chunk_chars):
    texts = [*ODD_TEXTS, *random_texts(60), "same text here", "same text here"]
    frame = spark.createDataFrame([(i // 2, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, n_bytes string")
    found = sorted(tuple(r) for r in count_tokens(frame, definition, chunk_chars=chunk_chars).collect())
    assert found == sorted((i // 2, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert count_tokens(frame.limit(0), definition).collect() == []
