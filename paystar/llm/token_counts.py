"""Token counts without tokenising: a transducer that emits how many tokens a word has.

BPE encodes a prefix of a word's tokens as it encodes the word.  So the last
token of each prefix, and how many came before it, follow from the places where
a longer token could still have begun.  These make up the state of a
deterministic transducer; each transition carries the number of tokens that it
settles.  States are compiled when a text first reaches them.

White space returns the transducer to its start.  A chunk of a long text
therefore maps every state in which it may be entered to one end state and one
count, apart from the word that it begins with.  Such maps compose in any
grouping, so the chunks of a text are read in parallel and then joined.
"""

from __future__ import annotations

import json
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.bpe import LATIN_TEXT
from paystar.llm.common import read_table, tokenizer_file

# The vocabulary's published split into words, after lower-casing.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The same for texts of ASCII and Latin-1 letters only.
LATIN_SPLIT = re.compile(r"[a-zà-öø-ÿß]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[!-/:-@\[-`{-~]+")
BREAK = regex.compile(r"\p{White_Space}")
END = "</w>"
NO_RANK = 1 << 60


def _byte_characters() -> dict[str, str]:
    """The printable characters by which byte-level vocabularies write bytes: themselves, or the next ones from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(byte if byte in plain else next(others)): chr(byte) for byte in range(256)}


class TokenCounter:
    """Counts the tokens of a byte-level BPE with word ends, given as the text of its ``tokenizer.json``.

    Inside, a byte is a character below 256, and below 512 if it ends a word.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        tokenizer, written = json.loads(definition), _byte_characters()

        def symbols(token: str) -> str:
            body = "".join(map(written.__getitem__, token.removesuffix(END)))
            return body[:-1] + chr(ord(body[-1]) + 256) if token.endswith(END) else body

        merges = [tuple(map(symbols, pair)) for pair in tokenizer["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = {*map(chr, range(512)), *("".join(pair) for pair in merges)}
        self.beginnings = {token[:i] for token in self.tokens for i in range(len(token))}
        self.special = re.compile("|".join(re.escape(token["content"]) for token in tokenizer["added_tokens"]) or "(?!)")
        self.remembered = remembered
        self._clear()

    def _clear(self) -> None:
        # A state has, for each place where a token may have begun: what follows it, the token before it, the tokens up to it.
        start = (("", None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether BPE leaves these two tokens side by side."""
        known = self.follows.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                ranks = [self.ranks.get(pair, NO_RANK) for pair in zip(parts, parts[1:])]
                if (lowest := min(ranks)) == NO_RANK:
                    break
                i = ranks.index(lowest)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self.follows[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition (next state, tokens settled); a word's last symbol leads to the start and settles all."""
        places = self.states[state]
        token, count = next((after + symbol, count + 1) for after, before, count in places
                            if after + symbol in self.tokens and (before is None or self._may_follow(before, after + symbol)))
        if symbol >= "Ā":
            move = 0, count
        else:
            places = [(after + symbol, before, n) for after, before, n in places if after + symbol in self.beginnings] + [("", token, count)]
            settled = places[0][2]
            reached = tuple((after, before, n - settled) for after, before, n in places)
            number = self.numbers.setdefault(reached, len(self.states))
            if number == len(self.states):
                self.states.append(reached)
                self.moves.append({})
            move = number, settled
        self.moves[state][symbol] = move
        return move

    def count_word(self, word: str) -> int:
        symbols = word.encode().decode("latin-1")
        state = total = 0
        for symbol in [*symbols[:-1], chr(ord(symbols[-1]) + 256)]:
            state, settled = self.moves[state].get(symbol) or self._compile(state, symbol)
            total += settled
        return total

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; null has none."""
        if not text:
            return 0
        if "<" in text and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.count, self.special.split(text)))
        if LATIN_TEXT.fullmatch(text):
            words = LATIN_SPLIT.findall(text.lower())
        else:  # the final form of sigma is no matter of single letters
            words = SPLIT.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        known, total = self.words, 0
        if len(known) > self.remembered:
            self._clear()
            known = self.words
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) < 100:
                    known[word] = n
            total += n
        return total

    def chunk_map(self, chunk: str) -> dict:
        """What a chunk does to the state before it: the word that it continues, the tokens after that, the word left open."""
        first = BREAK.search(chunk)
        if not first:
            return {"head": chunk, "n": None, "tail": None}
        last = next(i for i in range(len(chunk) - 1, -1, -1) if BREAK.match(chunk[i]))
        return {"head": chunk[:first.start()], "n": self.count(chunk[first.start():last]), "tail": chunk[last + 1:]}

    def compose(self, maps: list[dict]) -> dict:
        """One map for neighbouring chunks, joined in pairs."""
        while len(maps) > 1:
            maps = [self._join(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0]

    def _join(self, left: dict, right: dict) -> dict:
        if left["n"] is None:
            return right | {"head": left["head"] + right["head"]}
        if right["n"] is None:
            return left | {"tail": left["tail"] + right["head"]}
        return {"head": left["head"], "n": left["n"] + self.count(left["tail"] + right["head"]) + right["n"], "tail": right["tail"]}


def count_tokens(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
                 chunk_chars: int = 65_536) -> DataFrame:
    """One row (``id_column``, n_bytes, n_tokens) for each row of ``documents``.

    A null or empty text has no bytes and no tokens; repeated rows stay.  Texts
    longer than ``chunk_chars`` code points are read in chunks by several tasks.
    """
    counter = documents.sparkSession.sparkContext.broadcast(TokenCounter(definition))
    map_type = "struct<head:string,n:long,tail:string>"
    map_arrow = pa.struct({"head": pa.string(), "n": pa.int64(), "tail": pa.string()})

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter.value.count, texts.to_pylist()), pa.int64())

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[text[i:i + chunk_chars] for i in range(0, len(text), chunk_chars)] for text in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf(map_type)
    def mapped(chunks: pa.Array) -> pa.Array:
        return pa.array(map(counter.value.chunk_map, chunks.to_pylist()), map_arrow)

    @F.arrow_udf("long")
    def joined(maps: pa.Array) -> pa.Array:
        whole = map(counter.value.compose, maps.to_pylist())
        return pa.array([(one["n"] or 0) + counter.value.count(one["head"]) + counter.value.count(one["tail"]) for one in whole], pa.int64())

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long).select("id", "n_bytes", counted("text").alias("n_tokens"))
    chunks = (rows.where(is_long).select(F.monotonically_increasing_id().alias("row"), "id", "n_bytes", cut("text").alias("chunks"))
              .select("row", "id", "n_bytes", F.posexplode("chunks").alias("chunk", "text")).repartition("row", "chunk"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "map"))), lambda one: one.map)
    long = (chunks.select("row", "id", "n_bytes", "chunk", mapped("text").alias("map"))
            .groupBy("row", "id", "n_bytes").agg(in_order.alias("maps")).select("id", "n_bytes", joined("maps").alias("n_tokens")))
    return short.unionByName(long).withColumnRenamed("id", id_column)


def run_document_token_counts(spark: SparkSession, location: str, limit: int = 2_048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        counts = count_tokens(read_table(spark, location, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
