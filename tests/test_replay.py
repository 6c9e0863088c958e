"""The day-by-day fact replay equals a plain sequential simulation of the daily cycle."""

from datetime import timedelta

from orderlake.plans.order_load import final_raw_orders
from orderlake.plans.replay import FactReplay, incremental_vs_full
from orderlake.queries.common import raw_orders
from orderlake.session import fresh_folder
from tests.builders import HEADER, at, frames, line


def _simulate(lines, days):
    """Walk the days one by one with dictionaries: load the day's lines, then refresh the fact."""
    by_day = {}
    for r in sorted(lines, key=lambda r: (r["delivered_at"], r["delivery_id"])):
        by_day.setdefault(r["day"], []).append(r)
    raw, fact = {}, {}
    first = True
    for day in days:
        for r in by_day.get(day, []):
            raw[r["order_id"]] = r
        if first:
            fact = dict(raw)
            first = False
            continue
        stamps = [r["updated_at"] for r in fact.values() if r["updated_at"] is not None]
        cutoff = (max(stamps) - timedelta(days=2)) if stamps else None
        for order_id, r in raw.items():
            if r["updated_at"] is not None and (cutoff is None or r["updated_at"] >= cutoff):
                fact[order_id] = r
    return fact


def test_rows_are_looked_up_only_where_the_last_delivery_is_not_the_one_in_the_fact(spark):
    old = "2026-03-01T12:00:00"  # before the cutoff of the second day
    inputs = frames(
        spark, [(n, f"orders_{n}.csv", "web", at(n), HEADER) for n in (1, 2)],
        [line(1, 1, updated="2026-03-10T12:00:00"), line(1, 2, updated=old), line(1, 3, updated=old), line(1, 4, updated=old),
         line(2, 2, updated=old, status=" Completed"), line(2, 3, updated=old, status="cancelled"), line(2, 5, updated=old)])
    replay = FactReplay(spark, fresh_folder(spark, "test_replay_rows"))
    state = replay.run(inputs)
    last = final_raw_orders(inputs).select("order_id", "delivery_id")
    rows = incremental_vs_full(state, spark.read.parquet(f"{replay.folder}/versions"), last).collect()
    then = inputs.feed.selectExpr("cast(updated_at as timestamp_ntz)").where("delivery_id = 2").first()[0]
    assert sorted(tuple(r) for r in rows) == [(3, True, True, then, then), (5, False, True, None, then)]
