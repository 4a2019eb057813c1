"""Joining the fact to its dimensions.

Size policy: no dimension carries an unconditional broadcast hint.  The
planner compares each side's estimated size with
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution checks it
again with the measured size of the finished stage; a side within the limit is
broadcast (the calendar, the scheme rate card), anything larger falls back to
a shuffled sort-merge join, and adaptive skew handling splits the partition of
a hot key.

Sets derived from the fact itself (orphan key values) have no size the
planner can estimate before they exist, so it would shuffle the whole fact to
meet them.  ``broadcast_checked`` saves such a set with ``checkpoint()``,
counts it, and marks it for broadcast only within a row limit; beyond the
limit the planner's shuffled join stays.  Where a query only needs totals, the fact is first
aggregated by the dimension key, so the join sees one row per key rather than
one per transaction, and a merchant holding a large share of the rows is
collapsed by the map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.session import checkpoint_root

# Largest set marked for broadcast after counting: half a million keys are a
# few tens of megabytes in every executor.
BROADCAST_ROW_LIMIT = 500_000


def attach(left: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
           how: str = "left", spread_by: str | None = None) -> DataFrame:
    """Add ``columns`` of ``dim`` to ``left`` through ``key``.

    ``how="left"`` keeps rows whose key is NULL or unmatched (the attributes are
    then NULL); ``how="inner"`` drops them.  ``dim`` must hold one row per key.

    Rows with a NULL key would all meet in one task of a shuffled join.  Where
    many have to stay, ``spread_by`` names a column by which to deal them out.
    """
    dim = dim.select(key, *columns)
    if spread_by is None:
        return left.join(dim, on=key, how=how)
    dealt = left.withColumn("_deal", F.when(F.col(key).isNull(), F.hash(spread_by)).otherwise(0))
    return dealt.join(dim.withColumn("_deal", F.lit(0)), on=[key, "_deal"], how=how).drop("_deal")


def saved_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` saved with ``checkpoint()`` in the shared checkpoint folder, and its row count."""
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint()
    return saved, saved.count()


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` saved and marked for broadcast when it holds at most ``max_rows``
    rows; a larger set is returned saved but unmarked."""
    saved, rows = saved_with_size(df)
    return F.broadcast(saved) if rows <= max_rows else saved


def orphan_key_sets(child: DataFrame, parents: dict[str, tuple[DataFrame, str]],
                    max_rows: int = BROADCAST_ROW_LIMIT) -> dict[str, DataFrame]:
    """Per foreign key of ``child`` (key -> (parent, parent key)): its distinct
    non-NULL bigint values without a parent row, as a one-column DataFrame
    named like the key.

    All sets are computed in one job, saved and counted together; each set
    within ``max_rows`` is marked for broadcast, so the child meets it inside
    its own scan tasks and is never shuffled by a hot key.
    """
    tagged = reduce(DataFrame.unionByName, [
        orphan_keys(child, parent, key, parent_key).select(F.lit(key).alias("key_column"),
                                                           F.col(key).cast("bigint").alias("key_value"))
        for key, (parent, parent_key) in parents.items()])
    saved, _ = saved_with_size(tagged)
    sizes = {r.key_column: r["count"] for r in saved.groupBy("key_column").count().collect()}
    sets = {}
    for key in parents:
        values = saved.where(F.col("key_column") == key).select(F.col("key_value").alias(key))
        sets[key] = F.broadcast(values) if sizes.get(key, 0) <= max_rows else values
    return sets


def restrict_to(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep the rows of ``df`` whose key occurs in ``keys`` (a semi-join)."""
    return df.join(keys, on=on, how="left_semi")


def matched(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` finds a row of ``dim``."""
    return restrict_to(df, dim.select(key), key)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str,
                parent_key: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``child.key`` with no row in ``parent``.

    The child's keys are deduplicated first, so a hot key costs one row.
    """
    parent_keys = parent.select(F.col(parent_key or key).alias(key))
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.join(parent_keys, on=key, how="left_anti")


def distinct_rows(dim: DataFrame) -> DataFrame:
    """One row per distinct row; used where a dimension is exported with copies."""
    return dim.distinct()
