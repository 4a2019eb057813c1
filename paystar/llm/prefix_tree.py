"""The tree of beginnings that conversations share, with the text that storing each beginning once would save.

Conversations are dealt out by ranges of their turns, so those that begin alike
lie side by side.  A task sorts its conversations as rows of a padded matrix of
turn ids.  Where a row first differs from the row before it, new nodes of the
tree begin; every number of a node is a sum over its rows.  Only nodes on the
border of two ranges are in more than one task, and their sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.common import saved
from paystar.operators.joins import broadcast_checked

# Columns of the padded matrix that are compared at a time.
BLOCK = 32
NODES = {"depth": "bigint", "conv_id": "bigint", "parent_conv_id": "bigint", "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint",
         "saved_tokens": "bigint", "ends": "array<bigint>", "border": "binary", "parent_border": "binary"}


def in_order(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ragged rows by their ids, then by ``last``, and how many leading ids each shares with the row before it."""
    order, shared = np.lexsort([last, lengths > 0]), np.zeros(len(lengths), np.int64)
    group = np.zeros(len(lengths), np.int64)
    for base in range(0, lengths.max(initial=0), BLOCK):
        # Places of the rows that go on; those that ended lie before the longer ones they agree with.
        live = np.flatnonzero(lengths[order] > base)
        rows = order[live]
        columns = base + np.arange(BLOCK)
        inside = columns < lengths[rows, None]
        matrix = np.where(inside, ids[np.minimum(begins[rows, None] + columns, len(ids) - 1)], np.iinfo(np.int64).min)
        by = np.lexsort([last[rows], lengths[rows] > base + BLOCK, *matrix.T[::-1], group[live]])
        matrix, inside, order[live] = matrix[by], inside[by], rows[by]
        same_group = group[live][1:] == group[live][:-1]
        differs = np.logical_or.accumulate((matrix[1:] != matrix[:-1]) | ~inside[1:] | ~inside[:-1], axis=1)
        shared[live[1:][same_group]] = base + (~differs[same_group]).sum(1)
        group[live] = np.cumsum(np.concatenate([[0], differs[:, -1] | ~same_group]))
    return order, shared


def nodes(conv_ids: np.ndarray, ids: np.ndarray, words: np.ndarray, lengths: np.ndarray, shared_before: int, shared_after: int) -> Iterator[dict]:
    """The tree's nodes in one range of conversations, depth by depth, as columns of ``NODES``.

    ``ids`` has two numbers and ``words`` one for every turn.  The range's
    first and last row share so many turns with their neighbours in other
    ranges, -1 if there is none.
    """
    ends = np.cumsum(lengths)
    order, shared = in_order(ids, 2 * (ends - lengths), 2 * lengths, conv_ids)
    shared //= 2
    shared[0] = shared_before
    conv_ids, lengths, ends = conv_ids[order], lengths[order], ends[order]
    leaf = np.append(shared[1:], shared_after) < lengths
    so_far = np.concatenate([[0], np.cumsum(words)])
    # Nodes that hold the first or last row may go on in the next range.  They are known by their turns.
    borders = [(0, shared_before), (len(order) - 1, shared_after)]
    digests = [hashlib.md5() for _ in borders]
    parents, parent_of = None, None
    for depth in range(lengths.max() + 1):
        rows = np.flatnonzero(lengths >= depth)
        new = shared[rows] < depth
        new[0] = True
        begins = np.flatnonzero(new)
        first = rows[begins]
        total = lambda values: np.add.reduceat(values.astype(np.int64), begins)
        # A row saves the words that it shares with the row before it, here those from this depth on.
        above, turns = max(depth - 1, 0), ends[rows] - lengths[rows]
        repeated = so_far[turns + np.maximum(shared[rows], above)] - so_far[turns + above]
        stopped = np.flatnonzero(lengths[rows] == depth)
        found = {"depth": np.full(len(begins), depth), "conv_id": np.minimum.reduceat(conv_ids[rows], begins), "n_convs": total(np.ones(len(rows))),
                 "n_children": total((shared[rows] <= depth) & (lengths[rows] > depth)), "n_leaves": total(leaf[rows]),
                 "saved_tokens": total(repeated)}
        border = np.full(len(begins), None, object)
        for (row, neighbour), digest in zip(borders, digests):
            if lengths[row] >= depth:
                if depth:
                    at = 2 * (ends[row] - lengths[row] + depth - 1)
                    digest.update(ids[at:at + 2].tobytes())
                if neighbour >= depth:
                    border[np.searchsorted(first, row, "right") - 1] = digest.digest()
        of = None if parents is None else np.searchsorted(parent_of, first, "right") - 1
        found["parent_conv_id"] = np.full(len(begins), None, object) if of is None else parents["conv_id"][of]
        found["parent_border"] = np.full(len(begins), None, object) if of is None else parents["border"][of]
        offsets = np.searchsorted(np.searchsorted(begins, stopped, "right") - 1, np.arange(len(begins) + 1))
        found |= {"border": border, "ends": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(conv_ids[rows[stopped]]))}
        parents, parent_of = found, first
        yield found


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the tree: one for each distinct sequence of first turns, from the root without any.

    ``turns`` has conv_id (a whole number), turn, role and text; turns are taken
    in order, missing numbers first, and those with the same number in an order
    that depends on their content alone.  A null role or text counts as empty.
    ``conversations`` adds the ids of conversations that have
    no turn.  Without any conversation there is no node.

    Columns: conv_id (the smallest of the conversations that begin so), depth
    (number of turns), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children from here on), saved_tokens (words that
    needn't be stored again from here on) and ends (conversations that end
    here, ascending).

    Turns are compared by 128 bits of hashes.  A task holds the turn ids, not
    the texts, of its conversations.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ["role", "text"])
    known = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                     F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    found = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), known.alias("turn")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        found = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().join(found, "conv_id", "left")
    rows = found.select("conv_id", F.coalesce(F.flatten(F.transform("turns", lambda t: F.array(t.a, t.b))), F.array().cast("array<bigint>")).alias("ids"),
                        F.coalesce("turns.words", F.array().cast("array<bigint>")).alias("words"))
    ranges = saved(rows.repartitionByRange("ids", "conv_id").withColumn("range", F.spark_partition_id()))
    neighbours = _shared_with_neighbours(ranges)

    def tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is not None:
            ids, words = (table[name].combine_chunks() for name in ["ids", "words"])
            before, after = neighbours[table["range"][0].as_py()]
            for found in nodes(table["conv_id"].to_numpy(), ids.flatten().to_numpy(), words.flatten().to_numpy(),
                               words.value_lengths().to_numpy().astype(np.int64), before, after):
                types = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
                yield pa.RecordBatch.from_arrays([pa.array(found[name], types[kind]) if name != "ends" else found[name] for name, kind in NODES.items()],
                                                 [*NODES])

    parts = saved(ranges.mapInArrow(tree, ", ".join(f"{name} {kind}" for name, kind in NODES.items())))
    sums = [F.sum(c).alias(c) for c in ["n_convs", "n_children", "n_leaves", "saved_tokens"]]
    shared = parts.where("border is not null").groupBy("depth", "border").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums,
        F.array_sort(F.flatten(F.collect_list("ends"))).alias("ends"), F.first("parent_border").alias("parent_border"))
    # At most two nodes of each depth for each range.
    shared = broadcast_checked(shared)
    every = parts.where("border is null").unionByName(shared)
    above = shared.select((F.col("depth") + 1).alias("depth"), F.col("border").alias("parent_border"), F.col("conv_id").alias("above"))
    return every.join(above, ["depth", "parent_border"], "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")


def _shared_with_neighbours(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """By range, how many turns its first and last row share with the row before and after it; -1 if there is none."""
    by_range = Window.orderBy("range")
    ends = ranges.groupBy("range").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    # One row for each range from here on.
    before = ends.select("range", "first", F.lag("last").over(by_range).alias("last"))
    same = F.zip_with("first", "last", lambda a, b: F.coalesce(a == b, F.lit(False)))
    until = F.array_position(same, False)
    shared = F.when(F.col("last").isNull(), -1).otherwise(F.floor(F.when(until > 0, until - 1).otherwise(F.size(same)) / 2))
    found = before.select("range", shared.cast("int").alias("before")).withColumn("after", F.lead("before", 1, -1).over(by_range))
    return {r.range: (r.before, r.after) for r in found.collect()}
