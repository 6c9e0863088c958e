"""Whole-batch validation of order files."""

from pyspark.sql import functions as F

from orderlake.operators.validation import batch_verdicts, load_verdicts
from tests.builders import HEADER, at, frames, line

def test_verdicts_name_the_first_failing_check(spark):
    landing = [
        (1, "orders_a.csv", "f", at(1), HEADER),                       # valid
        (2, "orders_b.csv", "f", at(1), HEADER.replace(",status", "")),  # header only and a column missing
        (3, "orders_c.csv", "f", at(1), HEADER.replace(",status", "")),  # missing column
        (4, "orders_d.csv", "f", at(1), HEADER),                       # NULL key and a repeat
        (5, "orders_e.csv", "f", at(1), HEADER),                       # whole line twice
        (6, "orders_f.csv", "f", at(1), HEADER),                       # impossible day
        (7, "orders_g.csv", "f", at(1), HEADER),                       # money text that is no number
        (8, "orders_h.csv", "f", at(1), HEADER + ",sales_channel"),    # extra column is fine
    ]
    feed = [line(1, 10), line(3, 11, status=None), line(4, None), line(4, 12), line(4, 12),
            line(5, 13), line(5, 13), line(6, 14, order_date="2026-02-30 10:00:00"), line(7, 15, price="12,50"),
            line(8, 16, updated="2026-03-01 12:00:00.123456")]
    inputs = frames(spark, landing, feed)
    got = {r["delivery_id"]: (r["failed_check"], r["row_count"], list(r["missing"]))
           for r in batch_verdicts(inputs.landing, inputs.feed).collect()}
    assert got[1] == (None, 1, [])
    assert got[2] == ("empty", 0, ["status"])
    assert got[3] == ("missing_columns", 1, ["status"])
    assert got[4][0] == "null_key"
    assert got[5][0] == "duplicate_key"
    assert got[6][0] == "bad_timestamp"
    assert got[7][0] is None
    rejected = load_verdicts(inputs.landing, inputs.feed).where("failed_check = 'bad_decimal'").collect()
    assert [r["delivery_id"] for r in rejected] == [7]
    assert got[8] == (None, 1, [])


def test_verdicts_keep_row_counts_of_dirty_files(spark):
    inputs = frames(spark, [(1, "orders_a.csv", "f", at(1), HEADER)], [line(1, None), line(1, None), line(1, 3)])
    row = batch_verdicts(inputs.landing, inputs.feed).where(F.col("delivery_id") == 1).first()
    assert (row["row_count"], row["null_keys"], row["distinct_orders"]) == (3, 2, 1)
