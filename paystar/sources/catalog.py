"""Stored tables: Parquet folders that Spark's catalog points to.

A write never touches existing files.  Its rows go to a new folder, and once
all of them are there the catalog is switched to it: the whole table in one
statement, or partition by partition.  Readers see the rows from before or
after the switch, a job that stops part-way changes nothing, and it can simply
run again.  Folders that no table points to any more are left to the
operator's retention job, since queries may still be reading them.

The tables last as long as the catalog: use a metastore where they have to
outlive the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paystar.session import scratch_path

# Ids in one partition of a table that is merged by id range: a few files of a usual size.
RANGE_WIDTH = 10_000_000


def new_database(spark: SparkSession) -> str:
    """Creates a database of its own below the shared scratch folder and returns its name."""
    name = f"paystar_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, name)}'")
    return name


def _new_folder(spark: SparkSession, table: str) -> str:
    database, name = table.split(".")
    return f"{spark.catalog.getDatabase(database).locationUri}/{name}/{uuid.uuid4().hex}"


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replaces the rows, and if need be the columns, of ``table`` (``database.name``) by those of ``df`` and returns it."""
    spark = df.sparkSession
    folder = _new_folder(spark, table)
    df.write.partitionBy(*partition_by).parquet(folder)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM parquet.`{folder}`")
    return spark.table(table)


def _partition(row: Row) -> str:
    """SQL naming one partition, whose columns hold whole numbers or NULL."""
    return "PARTITION (" + ", ".join(f"`{c}` = {'null' if v is None else v}" for c, v in row.asDict().items()) + ")"


def _folder_name(row: Row) -> str:
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in row.asDict().items())


def _partitions(written: DataFrame, partition_by: Sequence[str]) -> list[Row]:
    """The partitions that a table's files are in, by the names of their folders: no row is read."""
    folders = {tuple(path.split("/")[-1 - len(partition_by):-1]) for path in written.inputFiles()}
    value = lambda name: None if name.endswith("=__HIVE_DEFAULT_PARTITION__") else int(name.split("=")[1])
    return [Row(*partition_by)(*map(value, folder)) for folder in folders]


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str], within: Sequence[Row] = ()) -> list[Row]:
    """Replaces the partitions of ``table`` that ``df`` has rows of, and returns them.

    Partitions listed in ``within`` but absent from ``df`` leave the table; all
    others keep their files.  The partition columns hold whole numbers or NULL.
    The table is created if it doesn't exist.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, table)
    df.write.partitionBy(*partition_by).parquet(folder)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        keys = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{folder}'")
    written = _partitions(spark.read.schema(df.schema).parquet(folder), partition_by)
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = [r for r in written if _folder_name(r) not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{_partition(r)} LOCATION '{folder}/{_folder_name(r)}'" for r in added))
    for row in written:
        if row not in added:
            spark.sql(f"ALTER TABLE {table} {_partition(row)} SET LOCATION '{folder}/{_folder_name(row)}'")
    for row in set(within) - set(written):
        if _folder_name(row) in known:
            spark.sql(f"ALTER TABLE {table} DROP {_partition(row)}")
    return written


def merge_by_range(records: DataFrame, table: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                   range_width: int = RANGE_WIDTH, ranges: Sequence[Row] | None = None) -> DataFrame:
    """Merges ``records`` into ``table``, which is partitioned by ranges of the whole-number column ``key``.

    ``merge`` gets the stored rows of the ranges that the records fall in (None
    at first) and the records, and returns these ranges' new rows.  Other ranges
    are neither read nor written; only the list of ranges reaches the driver.
    A caller that has the list already can give it as ``ranges``, rows with the
    column ``id_range``.  Returns the new rows as stored, with that column.

    If ``merge`` gives the same rows when it gets records again, so does a
    rerun after a stop.  Every call for a table needs the same ``range_width``.
    """
    spark = records.sparkSession
    id_range = F.coalesce(F.floor(F.col(key) / range_width), F.lit(-1)).cast("bigint").alias("id_range")
    exists = spark.catalog.tableExists(table)
    if ranges is None:
        ranges = records.select(id_range).distinct().collect() if exists else []
    touched = lambda rows: F.col("id_range").isin([r.id_range for r in rows])
    stored = spark.table(table).where(touched(ranges)).drop("id_range") if exists else None
    written = replace_partitions(merge(stored, records).select("*", id_range), table, ["id_range"], within=ranges)
    return spark.table(table).where(touched(written))
