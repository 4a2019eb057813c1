"""Dense surrogate keys without a global window.

A window ordered over the whole table would pull every row into one task.
Instead the distinct keys are cut into ranges at approximate quantiles, each
range is numbered locally, and the ranges' sizes give each range its offset.
Only one row per range ever meets in one place.  The numbering is exact
whatever the cut points: they only decide how the work is split.

Numeric keys get their cut points from ``percentile_approx``; other orderable
keys (strings, dates) are range-partitioned by Spark's sampling range
partitioner, and the partition each key lands in is its range.  That
assignment is saved with ``checkpoint()`` so a retried task cannot move a key
to another range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paystar.session import checkpoint_root


def dense_keys(df: DataFrame, column: str, new_column: str = "new_key", ranges: int | None = None) -> DataFrame:
    """One row per distinct non-NULL ``column`` value with ``new_column`` =
    1 + the number of distinct smaller values."""
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(column).where(F.col(column).isNotNull()).distinct()
    numeric = isinstance(keys.schema[column].dataType, NumericType)
    if ranges > 1 and numeric:
        cuts = keys.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)], 10000)).scalar()
        # Range number = how many cut points lie below the key: the position
        # of (key - 0.5) among the sorted cut points, found without a lambda
        # because the cut points come from a subquery.
        probe = F.col(column).cast("double") - F.lit(0.5)
        merged = F.sort_array(F.concat(cuts.cast("array<double>"), F.array(probe)))
        keys = keys.withColumn("_range", (F.array_position(merged, probe) - 1).cast("int"))
    elif ranges > 1:
        checkpoint_root(spark)
        keys = (keys.repartitionByRange(ranges, column)
                .withColumn("_range", F.spark_partition_id()).checkpoint())
    else:
        keys = keys.withColumn("_range", F.lit(0))
    sizes = keys.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(column))
    # One offset row per range: the broadcast side is bounded by ``ranges``.
    return (keys.join(F.broadcast(offsets), "_range")
            .select(column, (F.col("_offset") + local).cast("bigint").alias(new_column)))
