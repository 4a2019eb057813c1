"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in most of their eight bytes.  An
inverted index lists them under groups of byte positions and values, such that
two close ones meet in at least one list.  Of the pairs that meet, those with
the guaranteed number of equal bytes are compared bit by bit.  In a very long
list, such as that of a page copied with small changes, pairs would grow with
the square of its length: there, fingerprints meet at values near to both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paystar.llm.common import read_table, saved, small_batches
from paystar.llm.components import connected_components


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles with A-Z in lower case; 0 for no words.

    A bit is 1 if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(one, 42) for one in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        block = hashes[i:i + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(one, shingle) for one in texts.to_pylist()], np.uint64).view(np.int64))

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _list_masks(max_bits: int) -> list[int]:
    """Byte positions of the index's lists: with the bytes in max_bits + 2 groups, two groups are always equal."""
    groups = np.array_split(np.arange(8), max_bits + 2)
    return [_signed(sum(255 << 8 * int(at) for group in pair for at in group)) for pair in combinations(groups, 2)]


def close_pairs(values: DataFrame, max_bits: int = 2, longest_list: int = 16) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``max_bits`` (0 to 3) different bits.

    ``values`` has distinct fingerprints in its column ``fingerprint``.  Every
    link joins two such fingerprints.  From lists of up to ``longest_list``
    come all pairs.  In longer lists, members meet at every value within half
    of ``max_bits`` from them and link to the smallest there, which connects
    the same fingerprints with far fewer links.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    if max_bits == 0:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = F.array(*(F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))
                      for i, mask in enumerate(_list_masks(max_bits))))
    entries = values.select("fingerprint", F.explode(masks).alias("key")).select("fingerprint", "key.list", "key.bytes")
    sizes = saved(entries.groupBy("list", "bytes").agg(F.count("*").alias("size")).where("size > 1"))
    entries = entries.join(sizes, ["list", "bytes"])

    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))
    members = (entries.where(F.col("size") <= longest_list).groupBy("list", "bytes")
               .agg(F.array_sort(F.collect_list("fingerprint")).alias("members")))
    pairs = (members.select(F.posexplode("members").alias("at", "a"), "members")
             .select("a", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("b")))
    pairs = pairs.where(equal_bytes >= 8 - max_bits).where(F.bit_count(differing) <= max_bits)

    crowded = entries.where(F.col("size") > longest_list).select("fingerprint").distinct()
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = F.array(*(F.lit(_signed(sum(1 << bit for bit in bits))).cast("long")
                      for n in range(far + 1) for bits in combinations(range(64), n)))
    meetings = (crowded.select("fingerprint", F.explode(flips).alias("flip"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at"), F.bit_count("flip").alias("n")))
    # Two values within near bits of a place, or one within near and one within far bits, are close enough.
    centres = meetings.where(F.col("n") <= near).groupBy("at").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n_near"))
    stars = meetings.join(centres.where("n_near > 1") if near == far else centres, "at").select(F.col("fingerprint").alias("a"), "b").where("a != b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (``id_column``, fingerprint, component_id) for each row of ``documents``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest id that a document reaches
    over such links, itself included.  Null, empty and blank texts share the
    fingerprint 0.  Equal fingerprints are one node of the graph, so exact
    copies cost one row each.
    """
    marked = saved(small_batches(documents).select(F.col(id_column).alias("id"), fingerprint_column(text_column, shingle).alias("fingerprint")))
    values = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    reached = connected_components(close_pairs(values, max_bits)).withColumnRenamed("node", "fingerprint")
    named = values.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def run_simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (16 hexadecimal digits), component_id."""
    found = near_duplicates(read_table(spark, location, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
