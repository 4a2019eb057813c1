"""Data checks.  Each returns the violations, so an empty result is a pass.

NULL handling follows the usual warehouse test conventions: a NULL value is
never a duplicate, never outside an accepted list and never an orphan; only
the not-null check reports it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.joins import orphan_key_sets, orphan_keys, restrict_to


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact comparison), with
    the number of rows holding it."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_relationship(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row."""
    return restrict_to(child, orphan_keys(child, parent, key, parent_key), key)


def with_orphan_keys(df: DataFrame, parents: dict[str, tuple[DataFrame, str]], to: str = "orphan_keys") -> DataFrame:
    """Adds the list of foreign keys (key -> (parent, parent key)) whose non-NULL value has no parent row.

    Orphan values are found among each key's distinct values, so a hot key
    costs one row.  All keys are then tested in a single pass over the rows.
    """
    found = df
    for key, values in orphan_key_sets(df, parents).items():
        found = found.join(values.withColumn(f"_orphan_{key}", F.lit(True)), key, "left")
    return found.select(*df.columns, F.array_compact(F.array(*[F.when(F.col(f"_orphan_{key}"), key) for key in parents])).alias(to))


def orphan_references(df: DataFrame, id_column: str, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(id, key_column, key_value) for every non-NULL reference without a parent."""
    flagged = with_orphan_keys(df.select(id_column, *parents), parents).where(F.size("orphan_keys") > 0)
    value = F.coalesce(*[F.when(F.col("key_column") == key, F.col(key).cast("bigint")) for key in parents])
    return flagged.withColumn("key_column", F.explode("orphan_keys")).select(id_column, "key_column", value.alias("key_value"))
