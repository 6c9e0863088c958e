"""Tables kept by month: changes by key write the months concerned and leave the files of all others."""

from datetime import datetime

from orderlake.warehouse import Warehouse

SCHEMA = "order_id long, order_date timestamp_ntz, status string"


def _files(wh):
    return {f for f in wh.read("gold", "orders").inputFiles()}


def test_only_months_with_changes_are_written(spark):
    wh = Warehouse.fresh(spark, "test_months", catalog=True)
    # made-up orders: three months, one without a date, and a repeated key
    rows = [(1, datetime(2026, 1, 5), "a"), (2, datetime(2026, 2, 5), "a"), (3, datetime(2026, 3, 5), "a"), (4, None, "a"),
            (5, datetime(2026, 3, 31, 23, 59), "a"), (5, datetime(2026, 3, 31, 23, 59), "b")]
    assert wh.upsert_by_month("gold", "orders", spark.createDataFrame(rows, SCHEMA)) == ["2026-01", "2026-02", "2026-03", "none"]
    before = _files(wh)
    assert sorted(map(tuple, wh.read("gold", "orders").collect()), key=str) == sorted(rows, key=str)

    # order 3 changes its month and leaves March; 5 is replaced as a whole; 6 is new
    changes = [(3, datetime(2026, 2, 1), "c"), (5, datetime(2026, 3, 1), "c"), (6, datetime(2026, 4, 1), "c")]
    assert wh.upsert_by_month("gold", "orders", spark.createDataFrame(changes, SCHEMA)) == ["2026-02", "2026-03", "2026-04"]
    want = sorted([rows[0], rows[1], rows[3], *changes], key=str)
    assert sorted(map(tuple, wh.read("gold", "orders").collect()), key=str) == want
    assert sorted(map(tuple, spark.table(wh.qualified("gold", "orders")).collect()), key=str) == want
    kept = before & _files(wh)
    assert {f.split("part_month=")[1].split("/")[0] for f in kept} == {"2026-01", "none"}

    # the only order of a month moves away, and the month is gone
    wh.upsert_by_month("gold", "orders", spark.createDataFrame([(1, datetime(2026, 4, 2), "d")], SCHEMA))
    assert sorted((r["order_id"], r["status"]) for r in wh.read("gold", "orders").collect()) == [
        (1, "d"), (2, "a"), (3, "c"), (4, "a"), (5, "c"), (6, "c")]
    wh.upsert_by_month("gold", "orders", spark.createDataFrame([], SCHEMA), replace=True)
    assert wh.read("gold", "orders").count() == 0 and wh.read("gold", "orders").columns == ["order_id", "order_date", "status"]


def test_a_write_that_fails_leaves_the_table_as_it_was(spark):
    wh = Warehouse.fresh(spark, "test_months")
    wh.upsert_by_month("gold", "orders", spark.createDataFrame([(1, datetime(2026, 1, 5), "a")], SCHEMA))
    broken = spark.createDataFrame([(1, datetime(2026, 1, 6), "b")], SCHEMA).selectExpr(
        "order_id", "order_date", "if(order_id = 1, raise_error('stop'), status) AS status")
    try:
        wh.upsert_by_month("gold", "orders", broken)
        raise AssertionError("the write should fail")
    except Exception as error:
        assert "stop" in str(error)
    assert [tuple(r) for r in wh.read("gold", "orders").collect()] == [(1, datetime(2026, 1, 5), "a")]


def test_a_table_written_as_a_whole_is_cut_into_months(spark):
    wh = Warehouse.fresh(spark, "test_months", catalog=True)
    rows = [(1, datetime(2026, 1, 5), "a"), (2, datetime(2026, 2, 5), "a")]
    wh.write("gold", "orders", spark.createDataFrame(rows, SCHEMA))
    wh.upsert_by_month("gold", "orders", spark.createDataFrame([(2, datetime(2026, 3, 5), "b")], SCHEMA))
    want = [rows[0], (2, datetime(2026, 3, 5), "b")]
    assert sorted(map(tuple, spark.table(wh.qualified("gold", "orders")).collect())) == want
    wh.write("gold", "orders", wh.read("gold", "orders"))  # and back
    assert sorted(map(tuple, spark.table(wh.qualified("gold", "orders")).collect())) == want
