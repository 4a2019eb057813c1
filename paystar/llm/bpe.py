"""Byte-level BPE encoding and decoding of texts of any length.

A text longer than one chunk is cut into overlapping chunks that separate
tasks pre-tokenise.  The split pattern looks only forwards, so two readings of
a text that begin a piece at the same place agree from there on: neighbouring
chunks are stitched at the first piece start that both find in their overlap.
The pieces between two such places are then encoded by merging byte pairs in
the order of their ranks.  Decoding concatenates the tokens' raw bytes.
"""

from __future__ import annotations

import base64
import heapq
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import read_table, saved, sha256, small_batches, tokenizer_file

# The published split pattern of the vocabulary.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same pattern for texts of ASCII and Latin-1 letters only; the standard library reads these several times faster.
LATIN_TEXT = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
LATIN_SPLIT = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[!-/:-@\[-`{-~]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

NO_RANK = 1 << 60
LONG_PIECE = 100


def split_pieces(text: str) -> list[str]:
    """The pieces of a text; token merges never cross their borders."""
    return (LATIN_SPLIT if LATIN_TEXT.fullmatch(text) else SPLIT).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes with one rank table; remembers the ids of up to ``remembered`` short pieces."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 400_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.remembered = remembered
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null has none."""
        known, packed = self.pieces, []
        for piece in split_pieces(text or ""):
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.merge(piece.encode()), np.int32).tobytes()
                if len(piece) <= LONG_PIECE:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[piece] = ids
            packed.append(ids)
        return np.frombuffer(b"".join(packed), np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text, read one by one: beside the column and its ids, only one text is in memory."""
        packed, ends = bytearray(), [0]
        for text in texts:
            packed += self.encode(text.as_py()).tobytes()
            ends.append(len(packed) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(packed)]))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < NO_RANK:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
        return [ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges from a heap, for pieces such as a whole page without a space."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))  # of the token that begins here; 0 where none begins
        before = list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            for left, right in ((before[i], stop), (i, end[stop] if stop < size else 0)):
                if left >= 0 and right and (rank := ranks.get(piece[left:right])) is not None:
                    heapq.heappush(heap, (rank, left, right))
        return [ranks[piece[i:end[i]]] for i in range(size) if end[i]]


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                 chunk_chars: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """One row (``id_column``, ``ids``) for each row of ``documents``: the token ids of its whole text.

    A null or empty text has no ids.  Repeated rows and repeated ids stay
    separate rows; other columns are ignored.  Texts of up to ``chunk_chars``
    code points are encoded where they are read; longer ones are spread over
    tasks in chunks that overlap by ``overlap``.  Where two chunks share no
    piece start, as inside a very long word, the rest of that text is encoded
    as one segment.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(ranks))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return codec.value.encode_all(texts)

    rows = small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long).select("id", encoded("text").alias("ids"))
    segments = _segments(rows.where(is_long), chunk_chars, overlap).select("row", "id", "segment", encoded("text").alias("ids"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("segment", "ids"))), lambda part: part.ids)
    whole = segments.groupBy("row").agg(F.first("id").alias("id"), F.flatten(in_order).alias("ids"))
    return short.unionByName(whole.select("id", "ids")).withColumnRenamed("id", id_column)


def _segments(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Cuts each text where a piece begins: rows (row, id, segment, text), ``row`` numbering the texts."""

    @F.arrow_udf("array<string>")
    def cut(column: pa.Array) -> pa.Array:
        return pa.array([[text[i:i + chunk_chars + overlap] for i in range(0, len(text), chunk_chars)]
                         for text in column.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def piece_starts(column: pa.Array) -> pa.Array:
        found = []
        for text in column.to_pylist():
            # The last two pieces can differ in the uncut text.
            starts = np.cumsum([0, *map(len, split_pieces(text))])[:-3]
            found.append({"head": starts[starts < overlap].tolist(),
                          "tail": (starts[starts >= chunk_chars] - chunk_chars).tolist()})
        return pa.array(found, pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}))

    # The row numbers depend on how the rows are read, so they are fixed before several steps use them.
    chunks = saved(texts.select(F.monotonically_increasing_id().alias("row"), "id", cut("text").alias("chunks"))
                   .select("row", "id", F.posexplode("chunks").alias("chunk", "text")))
    order = Window.partitionBy("row").orderBy("chunk")
    cuts = (chunks.repartition("row", "chunk").select("row", "chunk", piece_starts("text").alias("starts"))
            .withColumn("shared", F.array_min(F.array_intersect("starts.head", F.lag("starts.tail").over(order))))
            # After a border without a shared start, a chunk's own reading is no longer known to be right.
            .withColumn("lost", F.max((F.col("chunk") > 0) & F.col("shared").isNull()).over(order))
            .withColumn("begin", F.when(F.col("chunk") == 0, 0).when(~F.col("lost"), F.col("shared")))
            .withColumn("end", chunk_chars + F.coalesce(F.lead("begin").over(order), F.lit(0)))
            .withColumn("segment", F.max(F.when(F.col("begin").isNotNull(), F.col("chunk"))).over(order))
            .select("row", "chunk", "segment", F.coalesce("begin", F.lit(0)).alias("begin"), "end"))
    part = F.col("text").substr(F.col("begin") + 1, F.col("end") - F.col("begin"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("chunk", part.alias("part")))), lambda piece: piece.part)
    return (chunks.join(cuts, ["row", "chunk"]).groupBy("row", "segment")
            .agg(F.first("id").alias("id"), F.array_join(parts, "").alias("text")))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds the binary column ``to``: the bytes that the ids stand for.  Null decodes to no bytes."""
    codec = encoded.sparkSession.sparkContext.broadcast(BytePairCodec(ranks))

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        column = column.fill_null([]) if column.null_count else column
        ids, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())
        return pa.array([codec.value.decode(part) for part in np.split(ids, ends)[:len(column)]], pa.binary())

    return encoded.withColumn(to, decoded(ids_column))


def run_token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns the digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded bytes).
    """
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = decode_ids(encode_texts(read_table(spark, location, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        sha256(F.array_join("ids", ",")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))
