"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words.  The piece probabilities
are learned by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.bpe import read_ranks
from paystar.llm.common import read_table, saved, small_batches, tokenizer_file

# Runs of letters; a longer run counts as several words, so that no probability underflows.
WORDS = re.compile(r"[^\W\d_]{1,24}")
LEAST = 1e-10
UNDETERMINED = "und"
# Characters of texts whose words are held at once, and words that are scored at once.
GROUP_CHARS, WORDS_AT_ONCE = 1_000_000, 5_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text; none if it is null or has no letter."""
    return WORDS.findall(text.lower()) if text and any(map(str.isalpha, text)) else []


def vocabulary_pieces(tokens: Iterable[bytes]) -> list[str]:
    """Letter pieces of a byte-level vocabulary; a leading space marks the beginning of a word."""
    texts = (token.decode("utf-8", "ignore") for token in tokens)
    return sorted({text for text in texts if re.fullmatch(r" ?[^\W\d_]{1,24}", text) and text == text.lower()})


class PieceModel:
    """Piece probabilities by language, and a memory of word scores."""

    def __init__(self, pieces: list[str], languages: list[str], remembered: int = 400_000):
        self.languages, self.remembered = languages, remembered
        self.longest = max(map(len, pieces), default=1)
        keys = [[*self._keys(np.array([*map(ord, piece)], np.int64), len(piece))][-1][0] for piece in pieces]
        self.index = pd.Index(np.array(keys, np.int64))
        # The last row is for a letter outside the vocabulary.
        self.chances = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
        self.words: dict[str, int] = {}
        self.scores = np.empty((0, len(languages)))

    @staticmethod
    def _keys(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """64-bit keys of the runs of one code point, then of two, and so on up to ``longest``."""
        keys = np.zeros(len(codes) - longest + 1, np.int64)
        for i in range(longest):
            keys = keys * 6364136223846793005 + codes[i:len(keys) + i] + 1442695040888963407
            yield keys

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Depth of each place between letters, the places where words end, and the piece that begins at each place, by length."""
        codes = np.frombuffer(("\n".join(f" {word}" for word in words) + "\n" * self.longest).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(word) + 2 for word in words]) - 1
        begins = np.concatenate([[0], ends[:-1] + 1])
        depth = np.zeros(ends[-1] + 1, np.int64)
        depth[:] = np.arange(len(depth)) - np.repeat(begins, ends - begins + 1)
        pieces = {}
        for length, keys in enumerate(self._keys(codes, self.longest), 1):
            found = self.index.get_indexer(keys)
            if length == 1:
                found = np.where((found < 0) & (codes[:len(depth)] != 10), len(self.chances) - 1, found)
            pieces[length] = found.astype(np.int32)
        return depth, ends, pieces

    def _forward(self, depth: np.ndarray, pieces: dict[int, np.ndarray]) -> np.ndarray:
        """Probability of all segmentations from a word's beginning up to each place."""
        total = np.zeros((len(depth), len(self.languages)))
        total[depth == 0] = 1
        by_depth = np.argsort(depth, kind="stable")
        borders = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
        for at in range(1, depth.max() + 1):
            places = by_depth[borders[at]:borders[at + 1]]
            for length in range(1, min(at, self.longest) + 1):
                piece = pieces[length][places - length]
                to = places[piece >= 0]
                total[to] += total[to - length] * self.chances[piece[piece >= 0]]
        return total

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        if not words:
            return np.empty((0, len(self.languages)))
        depth, ends, pieces = self._lattice(words)
        return np.log(self._forward(depth, pieces)[ends])

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language over all segmentations; ``counts`` has a row per word, a column per language."""
        depth, ends, pieces = self._lattice(words)
        forward = self._forward(depth, pieces)
        backward = np.zeros_like(forward)
        backward[ends] = counts / forward[ends]
        expected = np.zeros_like(self.chances)
        for at_depth in range(depth.max(), -1, -1):
            places = np.flatnonzero(depth == at_depth)
            for length in range(1, self.longest + 1):
                piece = pieces[length][places]
                at = places[(piece >= 0) & (places + length < len(depth))]
                piece = pieces[length][at]
                share = self.chances[piece] * backward[at + length]
                backward[at] += share
                for k in range(len(self.languages)):
                    expected[:, k] += np.bincount(piece, forward[at, k] * share[:, k], len(expected))
        return expected

    def learn(self, expected: np.ndarray) -> None:
        """Takes the expected counts of pieces for their probabilities."""
        self.chances = np.maximum((expected + 0.01) / (expected + 0.01).sum(0), LEAST)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Most probable language of each text and its posterior probability."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._predict_group(group)
                group, size = [], 0
        yield from self._predict_group(group)

    def _predict_group(self, texts: list[str | None]) -> list[tuple[str, float]]:
        words = [words_of(text) for text in texts]
        new = set().union(*words) - self.words.keys()
        if len(self.words) + len(new) > self.remembered:
            self.words, self.scores, new = {}, self.scores[:0], set().union(*words)
        added = sorted(new)
        self.words.update(zip(added, range(len(self.words), len(self.words) + len(added))))
        self.scores = np.concatenate([self.scores, *(self.word_scores(added[i:i + WORDS_AT_ONCE]) for i in range(0, len(added), WORDS_AT_ONCE))])
        found = []
        for own in words:
            if not own or not self.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.words.__getitem__, own), np.int64, len(own))].sum(0)
            chances = np.exp(total - total.max())
            best = int(chances.argmax())
            found.append((self.languages[best], float(chances[best] / chances.sum())))
        return found


def train(labelled: DataFrame, pieces: list[str], id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          texts_per_language: int = 1_000, words_per_language: int = 50_000, rounds: int = 6) -> PieceModel:
    """Learns from about ``texts_per_language`` texts of each language, chosen by a hash of their id.

    Of their words, the ``words_per_language`` most frequent of each language
    are used.  Tasks count the expected pieces of each round of expectation
    maximisation, so the words never meet in one process.  Rows without a language or text teach nothing; without any
    labelled row the model knows no language.
    """
    spark = labelled.sparkSession
    rows = small_batches(labelled).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("lang is not null")
    totals = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not totals:
        return PieceModel(pieces, [])
    share = F.create_map(*(F.lit(x) for lang, count in totals.items() for x in (lang, texts_per_language / count)))

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(text) for text in texts.to_pylist()], pa.list_(pa.string()))

    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word"), "word"))
    counted = (sample.select("lang", F.explode(split("text")).alias("word")).groupBy("lang", "word").count()
               .withColumn("rank", rank).where(F.col("rank") <= words_per_language))
    by_word = counted.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("counts"))
    words = saved(by_word.repartition(spark.sparkContext.defaultParallelism))
    model = PieceModel(pieces, sorted(row.lang for row in words.select(F.explode(F.map_keys("counts")).alias("lang")).distinct().collect()))
    if not model.languages:
        return model
    words = words.select("word", F.array(*(F.coalesce(F.col("counts")[lang], F.lit(0)).cast("double") for lang in model.languages)).alias("counts"))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        found = words.mapInArrow(_expected(shared), "piece int, language int, expected double")
        sums = found.groupBy("piece", "language").agg(F.sum("expected").alias("expected")).toPandas()
        expected = np.zeros_like(model.chances)
        expected[sums["piece"], sums["language"]] = sums["expected"]
        model.learn(expected)
        shared.unpersist()
    return model


def _expected(shared: Broadcast[PieceModel]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected counts of pieces in a task's words: (piece, language, expected)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(shared.value.chances)
        for batch in batches:
            if batch.num_rows:
                total += shared.value.expected_pieces(batch["word"].to_pylist(), np.array(batch["counts"].to_pylist()))
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(language, pa.int32()), pa.array(total[piece, language])],
                                         ["piece", "language", "expected"])

    return count


def language_column(spark: SparkSession, model: PieceModel, text: Column | str) -> Column:
    """struct(lang_pred, score): ``und`` with score 0 where a text is null or has no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [*shared.value.predict(text.as_py() for text in texts)]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    return predicted(text)


def public_pieces() -> list[str]:
    """The letter pieces of the public multilingual vocabulary."""
    return vocabulary_pieces(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def run_document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicts each document's language from its text alone.

    Columns: doc_id, held_out, lang_pred, score.  Held-out documents teach the
    model nothing, so comparing their predictions with ``lang`` measures it.
    """
    documents = read_table(spark, location, "documents")
    model = train(documents.where(~is_held_out()), public_pieces())
    return (documents.select("doc_id", is_held_out().alias("held_out"), language_column(spark, model, "text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
