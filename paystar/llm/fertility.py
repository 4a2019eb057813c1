"""Quality rules on how a public tokeniser takes a text.

A tokeniser cuts ordinary prose of a language into pieces of much the same
length and variety.  Symbol salad, menus and garbled text stand out: their
pieces are shorter, fall back to single bytes, or repeat.  The usual range of
each measure is learned for every language and text size from all texts, and a
text outside one of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paystar.llm.common import read_table, saved, tokenizer_file
from paystar.operators.joins import broadcast_checked

SYMBOLS = "#*$%&|<>"
# Characters that separate words; bytes.split() splits at these.
SPACES = " \t\n\v\f\r"
# Characters of texts whose words are looked up together.
GROUP_CHARS = 1_000_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# The measures with the least distance from a group's median that counts as unusual.
MEASURES = {"chars_per_token": 0.05, "byte_share": 0.05, "entropy": 0.05}


class TextMeasures:
    """Counts and token measures of texts.  Words are tokenised once and remembered, up to a number of tokens."""

    def __init__(self, model: bytes, remembered: int = 2_000_000):
        self.model, self.remembered = SentencePieceProcessor(model_proto=model), remembered
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.tokens, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: set[bytes]) -> None:
        """Tokenises the words that are new."""
        new = [*(words - self.index.keys())]
        if self.index and len(self.tokens) + sum(map(len, new)) > self.remembered:
            self._forget()
            new = [*words]
        found = self.model.encode([word.decode() for word in new], num_threads=1)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(found), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])

    @staticmethod
    def repeated(words: np.ndarray) -> int:
        """How many of the numbered words lie in a window of three that occurs again."""
        if len(words) < 3:
            return 0
        several = int(words.max()) + 1
        _, pairs = np.unique(words[:-1] * several + words[1:], return_inverse=True)
        _, windows, times = np.unique(pairs[:-1] * several + words[2:], return_inverse=True, return_counts=True)
        again = times[windows] > 1
        hit = np.zeros(len(words), bool)
        for i in range(3):
            hit[i:len(again) + i] |= again
        return int(hit.sum())

    def token_measures(self, words: np.ndarray, chars: int) -> tuple[float, float, float] | tuple[None, None, None]:
        """Characters per token, share of tokens that are single bytes, and entropy of the tokens in bits."""
        own, times = np.unique(words, return_counts=True)
        lengths = self.ends[own + 1] - self.ends[own]
        places = np.arange(lengths.sum()) + np.repeat(self.ends[own] - np.cumsum(lengths) + lengths, lengths)
        counts = np.bincount(self.tokens[places], np.repeat(times, lengths), len(self.is_byte))
        total = counts.sum()
        if not total:
            return None, None, None
        seen = counts[counts > 0]
        return chars / total, counts[self.is_byte].sum() / total, float(np.log2(total) - (seen * np.log2(seen)).sum() / total)

    def measure(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """For each text the values of ``COUNTS``, then those of ``MEASURES``."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._measure_group(group)
                group, size = [], 0
        yield from self._measure_group(group)

    def _measure_group(self, texts: list[str]) -> Iterator[tuple]:
        split = [text.encode().split() for text in texts]
        self._learn(set().union(*split))
        for text, words in zip(texts, split):
            numbers = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            chars = len(text) - sum(map(text.count, SPACES))
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            counts = len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), self.repeated(numbers)
            yield *counts, *self.token_measures(numbers, chars)


def measures_column(spark: SparkSession, model: bytes, text: Column | str) -> Column:
    """struct of ``COUNTS`` and ``MEASURES``; the measures are null for a text without words."""
    shared = spark.sparkContext.broadcast(model)
    fields = pa.struct([*((name, pa.int64()) for name in COUNTS), *((name, pa.float64()) for name in MEASURES)])
    known = []

    @F.arrow_udf(", ".join(f"{f.name}: {'bigint' if f.type == pa.int64() else 'double'}" for f in fields).join(["struct<", ">"]))
    def measured(texts: pa.Array) -> pa.Array:
        if not known:
            known.append(TextMeasures(shared.value))
        columns = zip(*known[0].measure(text.as_py() for text in texts)) if len(texts) else [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(column, field.type) for column, field in zip(columns, fields)], fields=[*fields])

    return measured(text)


def usual_ranges(measured: DataFrame, width: float = 3.0, least_texts: int = 20) -> DataFrame:
    """The usual range of each measure per language and size: (language, size, <measure>_range).

    It reaches ``width`` times as far to both sides of the median as the upper
    tenth begins.  The lower side isn't asked: that is where the faulty texts
    gather.  Fewer than ``least_texts`` texts show no usual range.
    """
    quantiles = {name: F.percentile_approx(name, [0.5, 0.9], 1_000) for name in MEASURES}
    found = measured.groupBy("language", "size").agg(F.count("*").alias("texts"), *(q.alias(name) for name, q in quantiles.items()))

    def around(name: str, least: float) -> Column:
        middle = F.col(name)[0]
        reach = F.greatest((F.col(name)[1] - middle) * width, F.lit(least))
        return F.struct((middle - reach).alias("low"), (middle + reach).alias("high")).alias(f"{name}_range")

    return found.where(F.col("texts") >= least_texts).select("language", "size", *(around(*m) for m in MEASURES.items()))


def judge_texts(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
                lang_column: str = "lang", least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Counts, token measures and verdict of every text.

    Columns: id, those of ``COUNTS`` and ``MEASURES``, base_failed, unusual
    (names of the measures out of range) and kept.  A text fails the base rules
    if it has fewer than ``least_words`` words or more than a share of
    ``most_repeated`` of them in repeated windows of three; such texts don't
    count for the usual ranges.

    Texts are compared with those of the same language and of about the same
    length, since short texts vary more and can't have a high entropy.  A
    missing language is a group of its own.  A null text is empty and fails the
    base rules.  Repeated rows are judged alike, each for itself.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("language"),
                             measures_column(documents.sparkSession, model, F.col(text_column)).alias("found"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = saved(texts.select("id", "language", "found.*").withColumn("base_failed", failed)
                     .withColumn("size", F.floor(F.log2(F.greatest("n_words", F.lit(1))))))
    # One row per language and size: few enough to send them to the texts.
    ranges = broadcast_checked(usual_ranges(measured.where("not base_failed")))
    unusual = F.array_compact(F.array(*(F.when(~F.col(name).between(F.col(f"{name}_range.low"), F.col(f"{name}_range.high")), name) for name in MEASURES)))
    return (measured.join(ranges, ["language", "size"], "left")
            .select("id", *COUNTS, *MEASURES, "base_failed", unusual.alias("unusual"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0)))


def public_model() -> bytes:
    """The public vocabulary with byte fallback."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def run_document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Judges every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, then the token measures and the names of the unusual ones.
    """
    found = judge_texts(read_table(spark, location, "documents"), public_model())
    return found.select(F.col("id").alias("doc_id"), *COUNTS, "base_failed", "kept", *MEASURES, "unusual")
