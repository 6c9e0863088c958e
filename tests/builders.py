"""Small hand-built inputs for tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

FEED_SCHEMA = ("delivery_id bigint, order_id bigint, customer_id bigint, product_id bigint, quantity int, "
               "unit_price string, discount_pct string, total_amount string, status string, order_date string, "
               "updated_at string")
LANDING_SCHEMA = "delivery_id bigint, file_name string, feed string, delivered_at timestamp, header_line string"
LEDGER_SCHEMA = ("file_name string, source_name string, status string, started_at timestamp, "
                 "completed_at timestamp, row_count bigint, error_message string")
HEADER = "order_id,customer_id,product_id,quantity,unit_price,discount_pct,total_amount,status,order_date,updated_at"


def at(day: int, hour: int = 1) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def line(delivery, order, status="completed", price="25.00", updated="2026-03-01T12:00:00", customer=1,
         product=1, quantity=1, discount="0", total="25.00", order_date="2026-03-01T12:00:00"):
    return (delivery, order, customer, product, quantity, price, discount, total, status, order_date, updated)


def frames(spark, landing_rows, feed_rows, ledger_rows=()):
    from orderlake.sources.tables import OrderInputs

    return OrderInputs(
        landing=spark.createDataFrame(list(landing_rows), LANDING_SCHEMA),
        feed=spark.createDataFrame(list(feed_rows), FEED_SCHEMA),
        ledger=spark.createDataFrame(list(ledger_rows), LEDGER_SCHEMA),
    )
