"""Quality rules against a plain count, and their verdicts on labelled and odd texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paystar.llm.common import read_table
from paystar.llm.fertility import COUNTS, TextMeasures, judge_texts, public_model, run_document_quality
from tests.conftest import data_dir

ODD_TEXTS = [None, "", " \n\t", "word", "a b c", "a b c a b c", "x\x1cy\x85z \xa0 é", "|#* <>\n|#* <>\n \n", "日本語 текст 🙂🙂", "a" * 5_000,
             "line one\nline one \nline one\r\nline one", "one two three four one two three"]


def plain(text):
    """The counts and measures, word by word."""
    model = plain.model = getattr(plain, "model", None) or SentencePieceProcessor(model_proto=public_model())
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)
    tokens = Counter(token for word in words for token in model.encode(word))
    total = tokens.total()
    if not total:
        return *counts, None, None, None
    return (*counts, counts[1] / total, sum(n for token, n in tokens.items() if model.is_byte(token)) / total,
            -sum(n / total * math.log2(n / total) for n in tokens.values()))


@pytest.mark.parametrize("remembered", [10, 100_000])
def test_measures_equal_plain_counts(remembered):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["".join(draw.choices(["ab", "ab ", "c", " ", "\n", "é|", "🙂 "], k=draw.randrange(300))) for _ in range(200)]
    measures = TextMeasures(public_model(), remembered)
    for text, found in zip(texts, [*measures.measure(texts[:90]), *measures.measure(texts[90:])], strict=True):
        assert found == pytest.approx(plain(text)), text


def test_verdicts_agree_with_labels(spark):
    found = run_document_quality(spark, data_dir("sf0.1"))
    judged = found.where("not base_failed").join(read_table(spark, data_dir("sf0.1"), "labels"), "doc_id")
    shares = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    kept = {r.quality: r.share for r in shares.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_odd_rows(spark):
    rows = [(i // 2, text, None if i % 3 else "xx", 7) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    found = judge_texts(frame, public_model())
    got = sorted(tuple(r[name] for name in ["id", *COUNTS]) for r in found.collect())
    assert got == sorted((key, *plain(text)[:5]) for key, text, *_ in rows)
    assert found.where("not base_failed or kept").count() == 0
    assert judge_texts(frame.limit(0), public_model()).collect() == []
