"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that every paystar job expects: adaptive execution (runtime
# re-planning, skew splitting, partition coalescing) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Rows take many times their size in a Parquet file once they are sorted or grouped.
SHUFFLE_PARTITIONS_PER_SPLIT = 8
SHUFFLE_PARTITION_BYTES = 16 << 20
TABLE_BYTES_PER_PARTITION = 8 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
LARGEST_SPLIT = "spark.sql.files.maxPartitionBytes"


def _pieces(table: DataFrame, size: int) -> int:
    """In how many splits of at most ``size`` bytes Spark would read the files of ``table``."""
    conf = table.sparkSession.conf
    before = conf.get(LARGEST_SPLIT)
    conf.set(LARGEST_SPLIT, str(size))
    try:
        return table.select("*").rdd.getNumPartitions()  # a frame of its own: the table keeps its usual splits
    finally:
        conf.set(LARGEST_SPLIT, before)


def fit_shuffles(table: DataFrame, partition_bytes: int = TABLE_BYTES_PER_PARTITION) -> DataFrame:
    """Lets shuffles of the session have as many partitions as the scanned ``table`` needs, and returns the table.

    With a fixed number, each task would have to hold more rows the larger the
    table is.  The number is only ever raised, to one for every
    ``partition_bytes`` of the table's files.  Where adaptive execution merges
    the partitions that turn out small, up to ``SHUFFLE_PARTITION_BYTES`` each,
    it starts from more.
    """
    conf = table.sparkSession.conf
    wanted, fixed = _pieces(table, partition_bytes), "spark.sql.shuffle.partitions"
    # Without merging, Spark takes no notice of the initial number.
    if "false" in (conf.get("spark.sql.adaptive.enabled"), conf.get("spark.sql.adaptive.coalescePartitions.enabled")):
        if wanted > int(conf.get(fixed)):
            conf.set(fixed, str(wanted))
        return table
    wanted = max(wanted, SHUFFLE_PARTITIONS_PER_SPLIT * table.rdd.getNumPartitions())
    if wanted > int(conf.get(INITIAL_PARTITIONS, None) or conf.get(fixed)):
        conf.set(INITIAL_PARTITIONS, str(wanted))
    conf.set(PARTITION_SIZE, str(SHUFFLE_PARTITION_BYTES))
    return table


def build_session(app_name: str = "paystar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; the shuffle
    partition count should then be sized so that one partition holds roughly
    128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state.

    The cluster names it in ``spark.checkpoint.dir``.  Only when the setting is
    absent and the session runs in local mode (tests, a laptop) does the
    library choose a fresh folder of its own and record it in the session, so
    every later job of the session shares it.  A cluster session without the
    setting is refused: a folder on one machine would not survive the loss of
    that machine, and executors elsewhere could not read it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for cluster runs")
    folder = tempfile.mkdtemp(prefix="paystar-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)
