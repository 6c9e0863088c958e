"""What is shuffled and how often inputs are derived, read from the plans; results are checked elsewhere."""

import re

import pytest

from orderlake.plans.batches import replayed_file_report
from orderlake.plans.history import backlog_by_name, late_arrival_report
from orderlake.plans.order_load import applied_lines, latest_versions
from orderlake.plans.reports import state_sales_rollup, stock_cover_days
from orderlake.queries.exports import export_daily_batches
from orderlake.schemas import ORDER_COLUMNS
from orderlake.session import fresh_folder
from orderlake.sources import csv_files
from orderlake.sources.csv_files import read_bulk_orders, read_order_files
from tests.builders import HEADER, at, frames, line


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to all tasks unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def inputs(spark):
    return frames(spark, [(1, "a.csv", "s", at(1), HEADER), (2, "a.csv", "s", at(2), HEADER)], [line(1, 1), line(2, 1)])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def relations(df) -> int:
    return len(re.findall(r"Relation \[", df._jdf.queryExecution().optimizedPlan().toString()))


def test_lines_are_not_shuffled_to_find_their_delivery(large_tables, inputs):
    for lines in (applied_lines(inputs), late_arrival_report(inputs), inputs.delivered_before(at(2)).feed):
        assert not re.search(r"SortMergeJoin \[delivery_id#\d+L\], \[delivery_id#\d+L\], (Inner|LeftSemi)", plan(lines))


def test_versions_of_orders_are_shuffled_once_and_not_combined_before(inputs):
    lines = inputs.feed.join(inputs.landing, "delivery_id")
    assert "Aggregate" not in plan(latest_versions(lines))
    assert "REPARTITION_BY_COL" in plan(backlog_by_name(inputs))


def test_only_resent_files_are_compared(large_tables, inputs):
    assert "LeftSemi" in plan(replayed_file_report(inputs.landing, inputs.feed))


def test_text_of_order_files_is_not_shuffled(spark, large_tables, tmp_path):
    (tmp_path / "orders.csv").write_text(f"{HEADER}\n1,1,1,1,2.00,0,2.00,shipped,2026-03-01T12:00:00,2026-03-01T12:00:00\n")
    for orders in (read_order_files(spark, str(tmp_path)), read_bulk_orders(spark, str(tmp_path))):
        assert not re.search(r"SortMergeJoin \[_path#\d+\], \[_path#\d+\]", plan(orders))
        assert orders.count() == 1


def test_code_that_reads_order_files_is_short_enough_to_be_compiled(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(f"{HEADER}\n1,1,1,1,2.00,0,2.00,shipped,2026-03-01T12:00:00,2026-03-01T12:00:00\n")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan has its code before it runs
    try:
        for orders in (read_order_files(spark, str(tmp_path)), read_bulk_orders(spark, str(tmp_path))):
            stages = orders._jdf.queryExecution().debug().codegenToSeq()
            sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
            assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_reports_derive_their_orders_once(spark, inputs):
    folder = fresh_folder(spark, "test_reports")
    latest_versions(applied_lines(inputs)).select(*ORDER_COLUMNS).write.parquet(folder)
    raw = spark.read.parquet(folder)
    stock = spark.createDataFrame([(1, 56)], "product_id long, quantity_on_hand int")
    cover = stock_cover_days(raw, stock)
    assert not set(cover.inputFiles()) & set(raw.inputFiles())
    assert [tuple(r) for r in cover.collect()] == [(1, 56, 1 / 28, 1568.0)]
    fact = raw.selectExpr("order_id", "status order_status", "total_amount", "'CA' customer_state", "'Hats' category")
    sales = state_sales_rollup(fact)
    assert relations(sales) == 1
    assert sorted((r[0], r["orders"]) for r in sales.collect()) == [(0, 1), (1, 1), (2, 1)]
    none = state_sales_rollup(fact.where("false"))
    assert [tuple(r) for r in none.collect()] == [(0, None, None, 0, None)]


def test_exported_files_are_counted_without_storing_their_text(spark, inputs, tmp_path, monkeypatch):
    products = spark.createDataFrame([(1, "Cup", "Kitchen", "true", "2.50")],
                                     "product_id long, product_name string, category string, active string, price string")
    tables = {"landing_files": inputs.landing, "order_feed": inputs.feed, "load_ledger": inputs.ledger, "catalog_products": products}
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    purposes = []
    monkeypatch.setattr(csv_files, "stored", lambda df, purpose, store=csv_files.stored: purposes.append(purpose) or store(df, purpose))
    assert [tuple(r) for r in export_daily_batches(spark, str(tmp_path)).collect()] == [("orders_2026-03-01.csv", 1)]
    assert purposes == ["headers"]
