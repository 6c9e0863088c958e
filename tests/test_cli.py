"""The command line lists and runs jobs."""

from orderlake.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert {"daily_sales_mart", "daily_order_load", "gated_refresh", "daily_fact_replay"} <= set(jobs())
    assert main(["list"]) == 0
    assert "daily_sales_mart" in capsys.readouterr().out


def test_runs_a_job(spark, data_root, capsys):
    assert main(["run", "next_landing_file", "--data-dir", f"{data_root}/sf0.001", "--show", "1"]) == 0
    assert "orders_" in capsys.readouterr().out
