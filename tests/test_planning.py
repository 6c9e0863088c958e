"""Forecast error, identities over chains of addresses, and failures of a scheduled run."""

from datetime import datetime, timedelta

from orderlake.plans.planning import customer_identity_groups, demand_forecast
from orderlake.queries import checks, reports

ORDERS = "product_id bigint, quantity int, status string, order_date timestamp_ntz"


def test_forecast_is_no_worse_than_the_stretch_before(spark, sf_dir):
    rows = reports.demand_forecast(spark, sf_dir).collect()
    orders = reports.raw_orders(spark, sf_dir).where(
        "lower(trim(status)) <> 'cancelled' and product_id is not null and order_date is not null").selectExpr(
        "product_id", "to_date(order_date) day", "coalesce(quantity, 0) units").toPandas()
    age = (orders["day"].max() - orders["day"]).map(lambda d: d.days) // 28
    units = {n: orders[age == n].groupby("product_id")["units"].sum().to_dict() for n in (0, 1)}
    assert {r["product_id"]: r["actual_units"] for r in rows} == {
        p: units[0].get(p, 0) for p in orders["product_id"].unique()}
    error = sum(abs(r["backtest_units"] - r["actual_units"]) for r in rows)
    plain = sum(abs(units[1].get(r["product_id"], 0) - r["actual_units"]) for r in rows)
    assert error <= max(plain, 0.05 * sum(r["actual_units"] for r in rows))
    assert all(0 <= r["forecast_units"] < float("inf") for r in rows)


def test_forecast_of_odd_sales(spark):
    day = datetime(2026, 3, 1)
    # made-up orders: a steady product, a returned one, one without quantity, and no sale
    rows = [(1, 2, "completed", day + timedelta(days=d)) for d in range(140)]
    rows += [(2, -5, " Shipped", day), (3, None, "completed", day + timedelta(days=139)), (4, 9, "Cancelled", day)]
    got = {r["product_id"]: r for r in demand_forecast(spark.createDataFrame(rows, ORDERS)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].asDict() == {"product_id": 1, "actual_units": 56, "backtest_units": 56.0, "forecast_units": 56.0}
    assert got[2]["forecast_units"] >= 0 and got[3]["forecast_units"] == 0
    assert demand_forecast(spark.createDataFrame([], ORDERS)).count() == 0


def test_identities_follow_chains(spark):
    # made-up addresses: 9-5-7 form a chain, 3 has none, 4 an empty one
    rows = [(9, "a@x"), (5, " A@x "), (5, "b@x"), (7, "B@X"), (3, None), (4, "  "), (3, None)]
    got = {tuple(r) for r in customer_identity_groups(spark.createDataFrame(rows, "customer_id bigint, email string")).collect()}
    assert got == {(9, 5, 3, 2), (5, 5, 3, 2), (7, 5, 3, 2), (3, 3, 1, 0), (4, 4, 1, 0)}


def test_scheduled_run_names_every_failure(spark, data_root):
    folder = f"{data_root}/sf0.001"
    failures = checks.scheduled_run_failures(spark, folder).collect()
    outcomes = checks.gated_refresh(spark, folder).collect()
    assert {(f["name"], f["failures"]) for f in failures if f["kind"] == "check"} == {
        (o["node"], o["failures"]) for o in outcomes if o["outcome"] == "fail"}
    assert {f["name"] for f in failures if f["kind"] == "model"} == {
        o["node"] for o in outcomes if o["outcome"] == "skipped" and ":" not in o["node"]}
    assert any(f["kind"] == "file" for f in failures)
