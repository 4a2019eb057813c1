"""Removes long byte strings that an earlier document already holds.

Every window of ``length`` bytes is named by the smallest hash among the
20-byte strings in it, its anchor.  Equal windows have equal anchors, and one
anchor stands for a run of windows.  Where a whole run occurs in an earlier
document, one comparison settles it.  At the borders of repeated passages, where
an anchor occurs with different surroundings, longer anchors name shorter runs,
and only where those differ as well are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import read_table, saved, sha256, struct_lists

#: Bytes of an anchor in the first comparison and in that of what it leaves open.
ANCHORS = (20, 36)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
RUNS = "array<struct<anchor:long,run:long,place:long>>"
SPANS = "array<struct<begin:int,end:int>>"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of joined strings from the hashes of their parts."""
    found = left * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    found += right
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    return found


@cache
def _letters(seed: int) -> np.ndarray:
    """A random number for every byte."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)


def window_hashes(text: bytes, lengths: list[int], seed: int = 1) -> list[np.ndarray]:
    """For each of ``lengths``, a 64-bit hash of every string of so many bytes in the text.

    The hash is a polynomial in FACTOR with a random number for each byte: the
    difference of two running sums, brought to the same power.
    """
    powers = np.full(len(text), FACTOR).cumprod()
    sums = np.concatenate([[np.uint64(0)], (_letters(seed)[np.frombuffer(text, np.uint8)] * powers).cumsum()])
    back = np.full(len(text), INVERSE).cumprod()
    return [(sums[length:] - sums[:-length]) * back[:len(text) - length + 1] if len(text) >= length else back[:0] for length in lengths]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:])


def anchored_runs(text: bytes, length: int, anchor: int = ANCHORS[0]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: hash of the anchor, hash of the run, first and last window."""
    windows, grams = window_hashes(text, [length, anchor])
    if not len(windows):
        return windows, windows, np.empty(0, np.int32), np.empty(0, np.int32)
    least = _sliding(grams, length - anchor + 1, np.minimum)
    changes = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # In periodic text a run can be long; in parts of up to ``length`` windows, the first and the last show all bytes.
    pieces = (np.diff(changes, append=len(least)) - 1) // length + 1
    first = np.repeat(changes, pieces) + length * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    return least[first], _mixed(windows[first], windows[last]) + (last - first).astype(np.uint64), first.astype(np.int32), last.astype(np.int32)


def _place(first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """First and last window of runs of up to ``length`` windows in one number, which takes less room in a shuffle than two."""
    return first.astype(np.int64) * length + (last - first)


def _open_windows(texts: pa.Array, judged: pa.Array, length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Each text with a flag for every window, whether it is in a run that is not repeated as a whole, and first and last of the repeated runs."""
    fields = judged.flatten()
    firsts, lasts = fields.field("first").to_numpy(), fields.field("last").to_numpy()
    is_open = ~fields.field("repeated").to_numpy(zero_copy_only=False).astype(bool)
    ends = np.cumsum([0, *(count or 0 for count in judged.value_lengths().to_pylist())])
    for text, a, b in zip(texts, ends, ends[1:]):
        own, settled = np.flatnonzero(is_open[a:b]) + a, np.flatnonzero(~is_open[a:b]) + a
        # A text without runs need not be looked at.
        data = text.as_py().encode() if b > a else b""
        borders = np.zeros(max(len(data) - length + 1, 0) + 1, np.int32)
        np.add.at(borders, firsts[own], 1)
        np.add.at(borders, lasts[own] + 1, -1)
        yield data, np.cumsum(borders[:-1]) > 0, firsts[settled], lasts[settled]


def _per_text(runs: DataFrame, name: str) -> DataFrame:
    """One row (id, mark, ``name``) with the list of a text's runs (first, last, repeated)."""
    return runs.groupBy("id", "mark").agg(F.collect_list(F.struct("first", "last", "repeated")).alias(name))


def _judged(runs: DataFrame, length: int) -> DataFrame:
    """Runs that an earlier document has as a whole (``repeated``), and those that it may have in part.

    The first document with a run stands for it among the anchor's other runs.
    """
    by_anchor, by_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    return (runs.repartition("anchor")
            .withColumn("repeated", F.min("id").over(by_run) < F.col("id"))
            .withColumn("varied", F.min("run").over(by_anchor) != F.max("run").over(by_anchor))
            .where("varied or repeated")
            .select("id", "mark", F.expr(f"int(place div {length})").alias("first"), F.expr(f"int(place div {length} + place % {length})").alias("last"), "repeated"))


def with_repeats(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` with two lists of runs of windows, whole and rest.

    Those marked ``repeated`` also stand in a document with a smaller id;
    together they are all such windows.  ``rows`` has the columns id, mark and
    text; id and mark together name a text.  The last steps join the unfiltered
    rows on them, so that they share one shuffle of the texts.
    """

    @F.arrow_udf(RUNS)
    def runs(texts: pa.Array) -> pa.Array:
        found = [anchored_runs((text or "").encode(), length) for text in texts.to_pylist()]
        return struct_lists([(anchor.view(np.int64), run.view(np.int64), _place(*ends, length)) for anchor, run, *ends in found], ["anchor", "run", "place"])

    @F.arrow_udf(RUNS)
    def shorter_runs(texts: pa.Array, judged: pa.Array) -> pa.Array:
        found = []
        for data, is_open, *_ in _open_windows(texts, judged, length):
            anchor, run, first, last = anchored_runs(data, length, ANCHORS[1])
            kept = np.logical_or.reduceat(is_open, first) if len(first) else np.empty(0, bool)
            found.append((anchor[kept].view(np.int64), run[kept].view(np.int64), _place(first[kept], last[kept], length)))
        return struct_lists(found, ["anchor", "run", "place"])

    # Runs that are settled go along with their number of windows; a window to compare has the number 0.
    @F.arrow_udf("array<struct<low:long,high:long,first:int,settled:int>>")
    def single(texts: pa.Array, judged: pa.Array) -> pa.Array:
        found = []
        for data, is_open, first, last in _open_windows(texts, judged, length):
            places = np.concatenate([np.flatnonzero(is_open), first]).astype(np.int32)
            low, high = (window_hashes(data, [length], seed)[0][places] for seed in (1, 2))
            settled = np.concatenate([np.zeros(len(places) - len(first), np.int32), last - first + 1]).astype(np.int32)
            found.append((low.view(np.int64), high.view(np.int64), places, settled))
        return struct_lists(found, ["low", "high", "first", "settled"])

    whole = saved(_per_text(_judged(rows.where(F.octet_length("text") >= length).select("id", "mark", F.inline(runs("text"))), length), "whole"))
    compared = rows.join(whole, ["id", "mark"], "left")
    # Kept as well, so that the shorter runs' shuffle files are gone before the single windows need theirs.
    parts = saved(_per_text(_judged(compared.select("id", "mark", F.inline(shorter_runs("text", "whole"))), length), "parts"))
    windows = rows.join(parts, ["id", "mark"], "left").select("id", "mark", F.inline(single("text", "parts")))
    repeated = (F.col("settled") > 0) | (F.min("id").over(Window.partitionBy("low", "high")) < F.col("id"))
    windows = (windows.withColumn("repeated", repeated).where("repeated")
               .withColumn("last", F.col("first") + F.greatest(F.col("settled") - 1, F.lit(0))))
    return compared.join(_per_text(windows, "rest"), ["id", "mark"], "left")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """One row (``id_column``, n_bytes, spans, kept) for each row of ``documents``.

    Each byte of the UTF-8 text goes that lies in a string of ``length`` (50 or
    more) bytes which also stands in a document with a smaller id; texts are
    compared as they came in, not as they are left.  ``spans`` are the removed
    runs and ``kept`` the bytes that remain.  A null or empty text has none.
    Rows with equal ids don't count as earlier than one another.
    """
    if length < 50:
        raise ValueError("length must be at least 50")

    @F.arrow_udf(f"struct<spans:{SPANS},kept:binary>")
    def cut(texts: pa.Array, *judged: pa.Array) -> pa.Array:
        rows = []
        for text, *own in zip(texts.to_pylist(), *(runs.to_pylist() for runs in judged)):
            text, runs = (text or "").encode(), []
            for begin, end in sorted((one["first"], one["last"] + length) for part in own for one in part or [] if one["repeated"]):
                if runs and begin <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"begin": begin, "end": end})
            borders = [0, *(place for run in runs for place in (run["begin"], run["end"])), len(text)]
            rows.append({"spans": runs, "kept": b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))})
        return pa.array(rows, pa.struct({"spans": pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()})), "kept": pa.binary()}))

    rows = documents.select(F.col(id_column).alias("id"), F.hash(text_column).alias("mark"), F.col(text_column).alias("text"))
    return (with_repeats(rows, length)
            .select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut("text", "whole", "rest").alias("cut"))
            .select(F.col("id").alias(id_column), "n_bytes", "cut.spans", "cut.kept"))


def run_repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier ones.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    found = remove_repeats(read_table(spark, location, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), sha256(F.col("kept")).alias("kept_sha256"))
