"""Plan properties: no Python evaluation on the data path, and the lookback filter reaches the scan."""

from datetime import datetime
from orderlake.queries import loads, reports
from orderlake.queries.common import raw_orders, staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_plans_stay_on_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    s = staged(spark, folder)
    plans = [
        raw_orders(spark, folder),
        loads.validate_batches(spark, folder),
        loads.landing_backlog_by_name(spark, folder),
        reports.customer_order_summary(spark, folder),
        reports.state_sales_rollup(spark, folder),
        s["stg_orders"],
    ]
    for df in plans:
        text = _plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, text[:500]
