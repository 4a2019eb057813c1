"""Finds benchmark passages in documents by a prefix-filtered join.

An item is cut into windows of consecutive words; a window occurs in a document
if all its words stand there in order.  Words are ordered by how often the
documents hold them.  Since every word of a window must be present, its rarest
word is the whole prefix that a document has to share: only there is the window
placed, if the document is long enough around it, and compared word by word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import read_table, saved, sha256, small_batches

# Digits, lower-case letters and everything beyond ASCII, as UTF-8 bytes.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; null has none."""
    return WORDS.findall(text.encode().lower()) if text else []


class WindowIndex:
    """Windows of benchmark items, found by their rarest word."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - size + 1) if words else 0):
                self.windows[tuple(words[i:i + size])].update([] if item is None else [item])
        self.vocabulary = {word for window in self.windows for word in window}
        self.by_word: dict[bytes, list[tuple[int, list[bytes], set[str]]]] = {}

    def order_by_rarity(self, counts: dict[bytes, int]) -> None:
        index = defaultdict(list)
        for window, items in self.windows.items():
            at = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i]))
            index[window[at]].append((at, list(window), items))
        self.by_word = dict(index)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Places (begin, end) of the windows that occur among ``words``, and their items."""
        places, items, index = [], set(), self.by_word
        if not index.keys().isdisjoint(words):
            for i, word in enumerate(words):
                for at, window, owners in index.get(word, ()):
                    begin, end = i - at, i - at + len(window)
                    if begin >= 0 and end <= len(words) and words[begin:end] == window:
                        places.append((begin, end))
                        items |= owners
        return places, items


def _blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of bounded size; at least one block, which may be empty."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        if size >= most_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def _word_counts(texts: DataFrame, index: Broadcast) -> dict[bytes, int]:
    """How often the documents hold each word of the index's windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, vocabulary = Counter(), index.value.vocabulary
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(filter(vocabulary.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(counted["word"].to_pylist(), counted["n"].to_pylist()))


PASSAGES = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()),
                      "places": pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))})


def _joined(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places without overlaps."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(places):
        if joined and begin <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((begin, end))
    return joined


def _marked(index: Broadcast) -> Callable[..., Column]:
    """A function of texts, and of what earlier blocks found in them, that adds what ``index`` finds."""

    @F.arrow_udf("struct<n_words:long,n_hit:long,items:array<string>,places:array<struct<begin:int,end:int>>>")
    def marked(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
            words = words_of(text)
            places, items = index.value.hits(words)
            if before:
                places += [(place["begin"], place["end"]) for place in before["places"]]
                items = items.union(before["items"])
            places = _joined(places)
            rows.append({"n_words": len(words), "n_hit": sum(end - begin for begin, end in places), "items": sorted(items),
                         "places": [{"begin": begin, "end": end} for begin, end in places]})
        return pa.array(rows, PASSAGES)

    return marked


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", to: str = "passages",
                            window: int = 13, block_chars: int = 16_000_000) -> DataFrame:
    """Adds ``to``: struct(n_words, n_hit, items, places) for each document.

    ``n_hit`` counts the words inside any occurrence of a window of ``window``
    consecutive item words; an item with fewer words is one window.  ``items``
    lists the items with such windows, sorted, and ``places`` the word ranges
    hit.  A null or empty text has no words, and an item without words has no
    window.  ``benchmark`` has the columns item_id and text.  It is taken in
    blocks of about ``block_chars`` characters, each compared with all
    documents, so its index stays small in every task whatever its size.
    """
    sc = documents.sparkSession.sparkContext
    rows = small_batches(documents)
    for number, block in enumerate(_blocks(benchmark.select(F.col("item_id").cast("string"), "text"), block_chars)):
        index = WindowIndex(block, window)
        index.order_by_rarity(_word_counts(documents.select(text_column), sc.broadcast(index)) if index.windows else {})
        index.vocabulary, index.windows = set(), {}
        shared = sc.broadcast(index)

        # One index at a time in the tasks' memory.
        rows = saved(rows) if number else rows
        rows = rows.withColumn(to, _marked(shared)(text_column, to if number else F.lit(None).cast("int")))
    return rows


def is_contaminated(passages: str = "passages") -> Column:
    """At least one word in twenty of the document lies in a benchmark passage."""
    return (F.col(f"{passages}.n_hit") > 0) & (20 * F.col(f"{passages}.n_hit") >= F.col(f"{passages}.n_words"))


def run_benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats benchmark items.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted and joined by commas), contaminated.
    """
    found = find_benchmark_passages(read_table(spark, location, "documents").select("doc_id", "text"), read_table(spark, location, "benchmark"))
    return found.select("doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
                        sha256(F.array_join("passages.items", ",")).alias("items_sha256"), is_contaminated().alias("contaminated"))
