"""Cleans a corpus for language-model training and turns it into token ids.

Each stage reads what the stage before it kept: documents in an identified
language, one of each group of near copies, without benchmark passages, with
secrets blacked out, and finally as token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import bpe, decontamination, langid, secrets, simhash
from paystar.llm.common import read_table, saved, tokenizer_file
from paystar.session import scratch_path


def identified_language(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Keeps documents whose text has letters and one language that is likelier than all others together."""
    model = langid.train(documents, langid.public_pieces())
    found = documents.select("*", langid.language_column(spark, model, "text").alias("_language"))
    return found.where((F.col("_language.lang_pred") != langid.UNDETERMINED) & (F.col("_language.score") > 0.5)).select(documents.columns)


def one_of_near_copies(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked: that with the smallest id.

    Ids may be missing or repeated.  A missing id counts as the largest, and of
    rows with the same id one is kept.
    """
    numbered = saved(documents.withColumn("_row", F.monotonically_increasing_id()))
    ordered = numbered.withColumn("_order", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    groups = simhash.near_duplicates(ordered, "_order", shingle=3, max_bits=2)
    kept = groups.where("_order._row = component_id._row").select("_order._row")
    return numbered.join(kept, "_row", "left_semi").select(documents.columns)


def without_benchmarks(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Drops documents of which one word in twenty or more repeats benchmark items."""
    found = decontamination.find_benchmark_passages(documents, read_table(spark, location, "benchmark"), to="_passages")
    return found.where(~decontamination.is_contaminated("_passages")).select(documents.columns)


def without_secrets(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Blacks out secrets; the documents stay."""
    # The whole row takes the place of the id, so that missing and repeated ids do no harm.
    found = secrets.find_secrets(documents.select(F.struct("*").alias("_row"), "text"), "_row")
    cleaned = found.select("_row.*", F.concat("known", "learned").alias("_spans")).withColumn("text", secrets.redact("text", "_spans"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def token_ids(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_texts(documents, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identified_language),
    ("near-duplicate removal", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret removal", without_secrets),
    ("tokenisation", token_ids),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to ``<location>/documents.parquet``, each to what the one before it wrote."""
    documents = read_table(spark, location, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, location).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
