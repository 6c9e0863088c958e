"""Daily order load: last arrival wins, ledger skips, retries, replays and restarts."""

from decimal import Decimal
from orderlake.plans.order_load import NAME_ORDER, delivery_outcomes, final_ledger, final_raw_orders
from tests.builders import HEADER, at, frames, line


def _scenario(spark):
    landing = [
        (1, "orders_2026-03-01_s1.csv", "s1", at(2), HEADER),
        (2, "orders_2026-03-02_s1.csv", "s1", at(3), HEADER),
        (3, "orders_2026-03-03_s1.csv", "s1", at(4), HEADER),         # rejected: repeated key
        (4, "orders_2026-03-03_s1.csv", "s1", at(5), HEADER),         # fixed re-send of 3
        (5, "orders_2026-03-02_s1.csv", "s1", at(6), HEADER),         # changed content under a loaded name
        (6, "orders_2026-02-01_s1.csv", "s1", at(6, 2), HEADER),      # name already SUCCESS in the ledger
        (7, "orders_2026-03-04_s1.csv", "s1", at(7), HEADER),         # header only
    ]
    feed = [
        line(1, 100, updated="2026-03-01T12:00:00"), line(1, 101),
        # order 100 again, with an older updated_at and a NULL price: it still wins
        line(2, 100, price=None, updated="2026-02-28T12:00:00", status=" Cancelled "),
        line(3, 102), line(3, 102),
        line(4, 102, status="shipped"), line(4, 103),
        line(5, 101, status="returned"),
        line(6, 104),
    ]
    ledger = [("orders_2026-02-01_s1.csv", "orders", "SUCCESS", at(1), at(1), 1, None),
              ("orders_2026-03-03_s1.csv", "orders", "FAILED", at(1), at(1), 7, "earlier failure")]
    return frames(spark, landing, feed, ledger)


def test_last_arrival_wins_and_skips(spark):
    inputs = _scenario(spark)
    raw = {r["order_id"]: r for r in final_raw_orders(inputs).collect()}
    assert sorted(raw) == [100, 101, 102, 103]
    assert raw[100]["unit_price"] is None and raw[100]["status"] == " Cancelled " and raw[100]["delivery_id"] == 2
    assert raw[101]["delivery_id"] == 1          # delivery 5 was skipped: its name already loaded
    assert raw[102]["status"] == "shipped" and raw[102]["delivery_id"] == 4
    assert raw[100]["total_amount"] == Decimal("25.00")
    outcomes = {r["delivery_id"]: r["outcome"] for r in delivery_outcomes(inputs).collect()}
    assert outcomes == {1: "loaded", 2: "loaded", 3: "failed", 4: "loaded", 5: "skipped", 6: "skipped", 7: "failed"}


def test_final_ledger(spark):
    ledger = {r["file_name"]: r for r in final_ledger(_scenario(spark)).collect()}
    assert ledger["orders_2026-02-01_s1.csv"]["completed_at"] is not None
    assert ledger["orders_2026-02-01_s1.csv"]["row_count"] == 1            # kept as given
    assert ledger["orders_2026-03-03_s1.csv"]["status"] == "SUCCESS"
    assert ledger["orders_2026-03-03_s1.csv"]["row_count"] == 2
    assert ledger["orders_2026-03-03_s1.csv"]["error_message"] is None
    assert ledger["orders_2026-03-04_s1.csv"]["status"] == "FAILED"
    assert ledger["orders_2026-03-04_s1.csv"]["row_count"] is None
    assert "empty" in ledger["orders_2026-03-04_s1.csv"]["error_message"]
    assert ledger["orders_2026-03-02_s1.csv"]["row_count"] == 1


def test_name_order_changes_only_the_winner(spark):
    inputs = _scenario(spark)
    by_name = {r["order_id"]: r["delivery_id"] for r in final_raw_orders(inputs, order=NAME_ORDER).collect()}
    assert by_name[100] == 2 and by_name[102] == 4


def _ten(df):
    cols = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "total_amount",
            "status", "order_date", "updated_at", "delivery_id"]
    return sorted(tuple(r) for r in df.select(*cols).collect())
