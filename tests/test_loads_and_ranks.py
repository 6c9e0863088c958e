"""Bulk reloads, exports, the single upsert, the order fact and ranked reports on hand-built rows.

All rows are made up for the tests.
"""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from orderlake.plans.models import fct_orders
from orderlake.plans.reports import top_products_by_revenue
from orderlake.queries.exports import upsert_largest_delivery
from orderlake.session import fresh_folder
from orderlake.sources.csv_files import read_bulk_orders
from orderlake.warehouse import Warehouse
from tests.builders import HEADER, at, frames, line

GOOD = "7,3,2,4,1.50,0,6.00,shipped,2026-03-04T08:00:00,2026-03-04T08:00:00"


def bulk(spark, *lines):
    path = fresh_folder(spark, "test_bulk")
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)
    return read_bulk_orders(spark, path)


def test_largest_valid_delivery_is_upserted_whole(spark):
    landing = [(1, "orders_a.csv", "f", at(1), HEADER), (2, "orders_b.csv", "f", at(5), HEADER),
               (3, "orders_c.csv", "f", at(6), HEADER), (4, "orders_d.csv", "f", at(7), HEADER)]
    feed = [line(1, 10), line(1, 11), line(2, 12), line(3, 11, status=None, updated="2020-01-01T00:00:00"), line(3, 13),
            line(4, 14), line(4, 14), line(4, 15)]
    got = upsert_largest_delivery(Warehouse.fresh(spark, "test_upsert"), frames(spark, landing, feed),
                                  datetime(2026, 3, 4, tzinfo=timezone.utc))
    assert sorted((r["order_id"], r["status"]) for r in got.collect()) == [(10, "completed"), (11, None), (13, "completed")]


def test_fact_keeps_orphans_and_repeats_rows_of_repeated_keys(spark):
    orders = spark.createDataFrame(
        [(1, 1, 5, "shipped"), (2, 9, 5, None), (3, None, 8, "cancelled")],
        "order_id long, customer_id long, product_id long, order_status string").selectExpr(
        "*", "1 quantity", "1.0 unit_price", "0 discount_pct", "1.0 total_amount", "now() order_date", "now() updated_at")
    customers = spark.createDataFrame([(1, "TX", "Gold"), (1, "CA", None)], "customer_id long, state string, membership_tier string")
    products = spark.createDataFrame([(5, "Lamp", "Home")], "product_id long, product_name string, category string")
    rows = [(r["order_id"], r["order_status"], r["customer_state"], r["membership_tier"], r["product_name"], r["category"])
            for r in fct_orders(orders, customers, products).collect()]
    assert sorted(rows, key=str) == [(1, "shipped", "CA", None, "Lamp", "Home"), (1, "shipped", "TX", "Gold", "Lamp", "Home"),
                                     (2, None, None, None, "Lamp", "Home"), (3, "cancelled", None, None, None, None)]


def test_products_without_id_or_amount_take_no_rank(spark):
    fact = spark.createDataFrame(
        [("A", 1, 5.0, "shipped"), ("A", 2, 7.0, "shipped"), ("A", 2, None, "shipped"), ("A", 3, None, "shipped"),
         ("A", None, 99.0, "shipped"), (None, 4, 1.0, "shipped"), ("A", 5, 50.0, "cancelled"), ("A", 6, 5.0, "shipped")],
        "category string, product_id long, total_amount double, order_status string")
    rows = [tuple(r) for r in top_products_by_revenue(fact).collect()]
    assert sorted(rows, key=str) == [("A", 1, 2, 7), ("A", 2, 1, 5), ("A", 3, 6, 5), (None, 1, 4, 1)]
