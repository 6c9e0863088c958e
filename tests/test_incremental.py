"""Incremental order fact: lookback cutoff, merge by key, floor for an empty fact."""

from datetime import datetime

FACT = ("order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
        "discount_pct decimal(5,2), total_amount decimal(12,2), order_status string, order_date timestamp_ntz, "
        "updated_at timestamp_ntz, customer_state string, membership_tier string, product_name string, "
        "category string")
RAW = ("order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
       "discount_pct decimal(5,2), total_amount decimal(12,2), status string, order_date timestamp_ntz, "
       "updated_at timestamp_ntz, loaded_at timestamp")


def _fact_row(order_id, updated, state="S1"):
    return (order_id, 1, 1, 1, None, None, None, "completed", updated, updated, state, "Gold", "P", "C")


def _raw_row(order_id, updated, customer=1):
    return (order_id, customer, 1, 1, None, None, None, "completed", updated, updated, None)


def test_upsert_twice_equals_once(spark):
    from orderlake.operators.upsert import upsert

    target = spark.createDataFrame([_raw_row(1, datetime(2026, 3, 1)), _raw_row(2, datetime(2026, 3, 2))], RAW)
    batch = spark.createDataFrame([_raw_row(2, datetime(2026, 2, 1), customer=9), _raw_row(3, None)], RAW)
    once = upsert(target, batch)
    twice = upsert(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["order_id"]: r["customer_id"] for r in once.collect()} == {1: 1, 2: 9, 3: 1}
