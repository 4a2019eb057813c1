"""The stored transaction history, past states and snapshot comparison."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.operators.current import current_transactions
from paystar.plans import history
from paystar.schemas import FACT_COLUMNS, FACT_TRANSACTIONS
from paystar.sources.catalog import new_database
from paystar.sources.tables import read_raw_table
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, rows_of_spark


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_history_matches_sql(spark, size):
    location = data_dir(size)
    assert_matches_sql(history.run_transaction_history(spark, location), location, history.TRANSACTION_HISTORY_SQL)


def record(transaction, loss, hour):
    """An invented record; only the loss and the load time vary."""
    one = Decimal("1.00")
    loaded = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return (transaction, 1, 1, None, 1, 1, 1, one, one, one, one, loss if loss is None else Decimal(loss), False, loaded)


def test_any_batches_in_any_order_give_the_same_history(spark):
    # Transaction 1 returns to an earlier value, and hour 4 falls between two equal records.
    changes = [(1, "0.00", 0), (1, "0.00", 2), (1, None, 4), (1, "0.00", 6), (1, "0.00", 8), (1, "7.00", 9), (25, None, 3), (25, None, 5), (26, "1.00", 1)]
    rows = [record(*c) for c in changes]
    expected = [(1, 1, 0, 4), (1, 2, 4, 6), (1, 3, 6, 9), (1, 4, 9, None), (25, 1, 3, None), (26, 1, 1, None)]
    draw = random.Random(3)
    for split in range(4):
        draw.shuffle(rows)
        table = f"{new_database(spark)}.history"
        cut = draw.randrange(1, len(rows))
        # The second half comes twice, and the last batch repeats everything.
        for batch in [rows[:cut], rows[cut:], rows[cut:] * 2, rows[:split]]:
            found = history.extend_history(spark.createDataFrame(batch, FACT_TRANSACTIONS), table, range_width=10)
        hour = lambda c: ((F.unix_timestamp(c) - F.unix_timestamp(F.lit("2024-01-01").cast("timestamp"))) / 3600).cast("int")
        got = found.select("transaction_id", "version", hour("valid_from"), hour("valid_to")).orderBy("transaction_id", "version")
        assert [tuple(r) for r in got.collect()] == expected
        assert found.where("is_current").count() == 3


def test_batches_touch_only_their_ranges_and_past_states_are_kept(spark):
    records = read_raw_table(spark, data_dir("sf0.001"), "fact_transactions")
    table = f"{new_database(spark)}.history"
    width = 1_000
    whole = history.extend_history(records.where("loaded_at < '2024-07-01'"), table, width)
    before = {f for f in whole.inputFiles() if "id_range=0/" in f}
    whole = history.extend_history(records.where(f"loaded_at >= '2024-07-01' and transaction_id >= {width}"), table, width)
    assert before and before == {f for f in whole.inputFiles() if "id_range=0/" in f}
    whole = history.extend_history(records, table, width)
    for moment in ["2023-03-01", "2024-07-01", "2030-01-01"]:
        known = current_transactions(records.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp")))
        assert_rows_match(rows_of_spark(history.as_known_at(whole, moment).select(*FACT_COLUMNS)), rows_of_spark(known.select(*FACT_COLUMNS)))


def test_difference_counts_copies_and_swaps(spark):
    draw = random.Random(5)
    rows = lambda: [(draw.choice([1, 2, None]), draw.choice(["a", None])) for _ in range(40)]
    first, second = rows() + [(9, "only")], rows()
    old, new = (spark.createDataFrame(r, "k long, old string") for r in (first, second))
    expected = {r: (Counter(first)[r], Counter(second)[r]) for r in {*first, *second} if Counter(first)[r] != Counter(second)[r]}
    assert {(r.k, r.old): (r.old_copies, r.new_copies) for r in history.snapshot_difference(old, new).collect()} == expected
    assert {(r.k, r.old): (r.new_copies, r.old_copies) for r in history.snapshot_difference(new.select("old", "k"), old).collect()} == expected
    assert history.snapshot_difference(old, old).collect() == []
    with pytest.raises(ValueError, match="columns differ"):
        history.snapshot_difference(old, new.drop("k"))
