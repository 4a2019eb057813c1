"""The current view of the transaction fact.

The processor re-sends records: exact copies, and corrections with a later
``loaded_at``.  The current fact keeps, per ``transaction_id``, the record with
the latest ``loaded_at``; records tied there are copies of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_transactions(raw_fact: DataFrame, key: str = "transaction_id",
                         version: str = "loaded_at", within: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the values of the record with the greatest ``version``.

    Written as one hash aggregation with ``max_by`` per column instead of a
    window: every buffer is fixed-width, so Spark keeps it in a
    ``HashAggregate`` with a map-side partial step and no sort, and Catalyst
    drops the ``max_by`` of any column a query does not read, so the scan only
    reads the columns used downstream.  The shuffle is keyed by transaction id,
    which is spread evenly even when one merchant holds a large share of rows.

    ``within`` names columns that are a function of the key (a key range, for
    example).  They join the grouping, so an input already hash-partitioned by
    them is aggregated without a second exchange.
    """
    values = [c for c in raw_fact.columns if c not in (key, version, *within)]
    latest = [F.max_by(c, version).alias(c) for c in values]
    ordered = [key, *values, version, *within]
    return raw_fact.groupBy(*within, key).agg(*latest, F.max(version).alias(version)).select(*ordered)
