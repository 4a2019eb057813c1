"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``<location>/<name>.parquet``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def saved(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and kept in the shared checkpoint folder.

    Later steps read the files instead of computing the rows again, also after
    the loss of an executor.  Spark removes them with the last reference to the
    frame where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    # Once the rows are kept, their shuffle files only take up disk.  A frame holds to the setting under which it is made.
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows = frame.select("*")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return rows.checkpoint()


def small_batches(texts: DataFrame, size: int = 4 << 20) -> DataFrame:
    """Lets Python functions of the session get little more than ``size`` bytes of rows at once, and returns ``texts``.

    By number of rows alone, a batch of texts and what is made of it can take
    hundreds of MB, in Spark and again in each Python worker.  A session that
    has a limit keeps it.  The new one stays, since Spark reads it when it runs
    the result.
    """
    conf = texts.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, str(size))
    return texts


def sha256(column: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string's UTF-8 bytes or of a binary value."""
    return F.sha2(column.cast("binary"), 256)


def struct_lists(rows: list[Sequence[np.ndarray]], names: list[str]) -> pa.Array:
    """A list of structs for each row, from the row's columns."""
    fields = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows)], names)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(row[0]) for row in rows)]), pa.int32()), fields)
