"""Every job with a reference statement equals it, on the small and on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every input.
"""

import pytest

from orderlake.queries import checks, exports, loads, models, reports
from orderlake.queries.oracle import available, compose, reference_sql
from orderlake.session import fresh_folder
from tests.conftest import duck_for
from tests.frames import assert_same

JOBS = {
    "dim_customers": models.dim_customers, "dim_products": models.dim_products,
    "daily_sales_mart": models.daily_sales_mart,
    "incremental_cutoff": models.incremental_cutoff, "order_fact_incremental": models.order_fact_incremental,
    "inventory_health_mart": models.inventory_health_mart, "raw_orders_as_of": loads.raw_orders_as_of,
    "validate_batches": loads.validate_batches, "batch_row_counts": loads.batch_row_counts,
    "pending_files": loads.pending_files, "next_landing_file": loads.next_landing_file,
    "parse_batch_timestamps": loads.parse_batch_timestamps, "replayed_file_report": loads.replayed_file_report,
    "feed_volume_daily": loads.feed_volume_daily, "order_status_history": loads.order_status_history,
    "stale_update_report": loads.stale_update_report, "landing_backlog_by_name": loads.landing_backlog_by_name,
    "late_arrival_report": loads.late_arrival_report, "check_unique_keys": checks.check_unique_keys,
    "check_not_null": checks.check_not_null, "check_accepted_status": checks.check_accepted_status,
    "check_negative_amount": checks.check_negative_amount, "quality_report": checks.quality_report,
    "revenue_by_tier_month": reports.revenue_by_tier_month, "customer_order_summary": reports.customer_order_summary,
    "cancellation_rate_by_category": reports.cancellation_rate_by_category,
    "stock_cover_days": reports.stock_cover_days, "state_sales_rollup": reports.state_sales_rollup,
    "discount_band_revenue": reports.discount_band_revenue, "new_vs_returning_daily": reports.new_vs_returning_daily,
    "orphan_order_report": reports.orphan_order_report, "price_mismatch_orders": reports.price_mismatch_orders,
    "amount_recompute_audit": reports.amount_recompute_audit,
    "inactive_product_sales": reports.inactive_product_sales, "customer_email_clash": reports.customer_email_clash,
    "hourly_order_profile": reports.hourly_order_profile, "guest_share_daily": reports.guest_share_daily,
    "price_orders": reports.price_orders, "export_daily_batches": exports.export_daily_batches,
    "gated_refresh": checks.gated_refresh,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "warehouse_stock_summary": reports.warehouse_stock_summary,
    "top_customers_by_orders": reports.top_customers_by_orders,
    "cohort_retention": reports.cohort_retention, "customer_identity_groups": reports.customer_identity_groups,
    "missing_order_days": loads.missing_order_days,
}

#: Statements that leave out a column whose value is open (a load instant).
IGNORED = {"stg_orders": ("loaded_at",), "daily_order_load": ("loaded_at",)}
OPEN_VALUED = {"stg_orders": models.stg_orders, "daily_order_load": loads.daily_order_load}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(spark, folder):
    """The input tables, and the order fact that the reports start from."""
    path = fresh_folder(spark, "test_fact")
    models.order_fact_full(spark, folder).write.parquet(path)
    duck = duck_for(folder)
    duck.execute(f"CREATE VIEW fact AS SELECT * FROM '{path.removeprefix('file:')}/*.parquet'")
    return duck


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS) | {"raw_orders_final", "daily_load_ledger"} | set(OPEN_VALUED)


@pytest.mark.parametrize("name", sorted(OPEN_VALUED))
def test_job_equals_reference_apart_from_load_instants(spark, folder, con, name):
    df = OPEN_VALUED[name](spark, folder)
    assert_same(df, con, reference_sql(name), ignore=IGNORED[name])
    assert df.select("loaded_at").distinct().count() <= 1 or name == "daily_order_load"


def test_final_ledger_equals_reference(spark, folder, con):
    from pyspark.sql import functions as F

    df = loads.daily_load_ledger(spark, folder).withColumn("no_error", F.col("error_message").isNull())
    assert_same(df, con, reference_sql("daily_load_ledger"),
                columns=["file_name", "source_name", "status", "row_count", "no_error"])
    given = spark.read.parquet(f"{folder}/load_ledger.parquet").select("file_name")
    rewritten = df.join(given, "file_name", "left_anti")
    assert rewritten.where("completed_at IS NULL OR started_at IS NULL").count() == 0


def test_approximate_reports_stay_within_their_bounds(spark, folder, con):
    approx = {r["sales_date"]: r for r in reports.approx_unique_customers_daily(spark, folder).collect()}
    exact = con.execute(compose("SELECT CAST(order_date AS DATE) d, count(DISTINCT customer_id) c, count(*) n "
                                "FROM sales_orders WHERE order_date IS NOT NULL GROUP BY 1")).fetchall()
    assert len(approx) == len(exact)
    for d, c, n in exact:
        assert approx[d]["exact_orders"] == n
        assert abs(approx[d]["approx_customers"] - c) <= 0.05 * c
    values = con.execute(compose(
        "SELECT CAST(date_trunc('month', order_date) AS DATE) m, list(total_amount ORDER BY total_amount) v "
        "FROM sales_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1")).fetchall()
    quantiles = {r["sales_month"]: r for r in reports.approx_order_value_quantiles(spark, folder).collect()}
    for month, ordered in values:
        n = len(ordered)
        row = quantiles[month]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == row[col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
