"""Decision table, week walks, sizing, windows, the run gate, weights and orphans."""

from __future__ import annotations

import datetime as dt

import pytest

from ebbtide.functions.columns import market_date
from ebbtide.operators import bars as B
from ebbtide.operators import portfolio as PF
from ebbtide.operators import rebalance as RB
from tests.helpers import by_key

INPUT_SCHEMA = ("account_id string, symbol string, weight double, status string, signal int, prev_close double, "
                "current_qty bigint, qty_available bigint, target_abs_qty bigint, shortable boolean, equity double, "
                "order_prefix string, error_kind string")


def plan_rows(spark, cases):
    rows = [("acct", f"S{i:02d}", 1.0, "ready", s, 10.0, c, abs(c), n, sh, 1000.0, "p", None)
            for i, (s, c, n, sh) in enumerate(cases)]
    return RB.rebalance_plan(spark.createDataFrame(rows, INPUT_SCHEMA)).orderBy("symbol").collect()


def test_decisions_follow_the_rules_on_every_border(spark):
    holdings = (-21, -4, -1, 0, 1, 4, 21)
    cases = [(s, c, n, sh) for s in (1, -1) for c in holdings for n in (0, 1, 3, 4, 5, 21) for sh in (True, False)]
    for (signal, held, size, shortable), row in zip(cases, plan_rows_by_number(spark, cases), strict=True):
        wanted = signal * size
        traded = {None: 0, "buy": row.order_qty, "sell": -(row.order_qty or 0)}[row.order_side]
        after = held + traded
        assert row.order_qty is None or row.order_qty > 0
        if signal < 0 and not shortable:
            # Nothing new is sold short: a long is closed, anything else stands.
            assert (row.transition, row.target_qty, after) == ("shortable_skip", 0, min(held, 0))
            continue
        crosses = held * wanted < 0
        assert after == (0 if crosses else wanted) == row.target_qty
        name = ("no_op" if held == wanted else "open" if not held else "flip" if crosses else "scale")
        assert (row.transition, row.delta) == (name, row.target_qty - held)
        if traded:
            opens = abs(after) > abs(held)
            assert row.order_intent == row.order_side + ("_to_open" if opens else "_to_close")


def plan_rows_by_number(spark, cases):
    rows = [("acct", f"S{i:04d}", 1.0, "ready", s, 10.0, c, abs(c), n, sh, 1000.0, "p", None)
            for i, (s, c, n, sh) in enumerate(cases)]
    return RB.rebalance_plan(spark.createDataFrame(rows, INPUT_SCHEMA)).orderBy("symbol").collect()


def test_flip_and_skip_actions_and_client_ids(spark):
    got = plan_rows(spark, [(-1, 10, 8, True), (-1, 10, 10, False), (1, 0, 5, True)])
    assert [r.order_action for r in got] == ["flip_close", "shortable_skip_close", "open"]
    rows = [("acct", "S0", 1.0, "ready", -1, 10.0, 10, 10, 8, True, 1000.0, "p", None)]
    tickets = RB.order_tickets(RB.rebalance_plan(spark.createDataFrame(rows, INPUT_SCHEMA)),
                               dt.date(2026, 6, 30)).collect()
    assert tickets[0].client_order_id == "p-2026-06-30-S0-flip_close"


def test_a_steady_signal_is_reached_in_two_sessions_through_flat(spark):
    starts = [(signal, held, 12, True) for signal in (1, -1) for held in (-30, -12, -5, 0, 5, 12, 30)]
    first = [row.target_qty for row in plan_rows_by_number(spark, starts)]
    second = [row.target_qty for row in plan_rows_by_number(
        spark, [(s, held, n, sh) for (s, _, n, sh), held in zip(starts, first, strict=True)])]
    assert second == [12 * signal for signal, *_ in starts]
    assert all(middle * held >= 0 for (_, held, _, _), middle in zip(starts, first, strict=True))


def test_no_close_gives_an_error_and_no_ticket(spark):
    row = _inputs(spark, closes=(727.0, None))
    assert (row.status, row.signal, row.target_abs_qty) == ("error", None, None)
    for held in (0, 7):
        bad = [("acct", "S0", 1.0, "error", 1, None, held, held, None, True, 1000.0, "p", "unexpected")]
        plan = RB.rebalance_plan(spark.createDataFrame(bad, INPUT_SCHEMA))
        assert plan.first().transition == "error"
        assert RB.order_tickets(plan, dt.date(2026, 6, 30)).count() == 0


def test_gated_sell_when_shares_are_held_by_orders(spark):
    rows = [("acct", "S0", 1.0, "ready", -1, 720.0, 65, 0, 65, True, 50000.0, "p", None)]
    plan = RB.rebalance_plan(spark.createDataFrame(rows, INPUT_SCHEMA))
    t = RB.order_tickets(plan, dt.date(2026, 6, 30)).collect()[0]
    assert (t.side, t.qty, t.gated) == ("sell", 65, True)


def _inputs(spark, weight=1.0, tradable=True, equity=50000.0, closes=(727.0, 720.0)):
    weights = spark.createDataFrame([("a", "X", weight)], "account_id string, symbol string, weight double")
    accounts = spark.createDataFrame([("a", equity, False, "p")],
                                     "account_id string, equity double, long_only boolean, order_prefix string")
    assets = spark.createDataFrame([("X", tradable, True, True)],
                                   "symbol string, tradable boolean, shortable boolean, easy_to_borrow boolean")
    clean = spark.createDataFrame([("X", dt.date(2026, 4, 27), closes[0]), ("X", dt.date(2026, 4, 28), closes[1])],
                                  "symbol string, et_date date, close double")
    universe = spark.createDataFrame([("a", "X")], "account_id string, symbol string")
    closed = B.last_two_closed_bars(clean, universe, dt.date(2026, 4, 29))
    positions = RB.position_state(universe, spark.createDataFrame(
        [], "account_id string, symbol string, side string, qty string, qty_available string"))
    return RB.inputs_view(RB.rebalance_inputs(weights, accounts, assets, closed, positions)).collect()[0]


def test_sizing_example(spark):
    row = _inputs(spark)
    assert (row.status, row.signal, row.target_abs_qty) == ("ready", 1, 65)


def test_status_order(spark):
    assert _inputs(spark, weight=0.0).status == "no_allocation"
    assert _inputs(spark, tradable=False).status == "not_tradable"
    missing = _inputs(spark, equity=None)
    assert missing.status == "error" and missing.signal is None and missing.target_abs_qty is None


def test_last_two_closed_bars_example(spark):
    clean = spark.createDataFrame([("X", dt.date(2026, 4, 24) + dt.timedelta(days=i), 100.0 + i) for i in range(5)],
                                  "symbol string, et_date date, close double")
    universe = spark.createDataFrame([("a", "X"), ("a", "Y")], "account_id string, symbol string")
    got = by_key(B.last_two_closed_bars(clean, universe, dt.date(2026, 4, 28)), "symbol")
    assert (got["X"]["prev_prev_close"], got["X"]["prev_close"], got["X"]["signal"]) == (102.0, 103.0, -1)
    assert got["Y"]["status"] == "too_few_bars" and got["Y"]["signal"] is None


def test_trade_window_examples(spark):
    cal = spark.createDataFrame([
        (dt.date(2026, 4, 28), True, dt.datetime(2026, 4, 28, 20, 0)),
        (dt.date(2026, 11, 27), True, dt.datetime(2026, 11, 27, 18, 0)),
        (dt.date(2026, 5, 2), False, dt.datetime(2026, 5, 4, 20, 0)),
    ], "et_date date, is_open boolean, next_close timestamp")
    got = by_key(RB.trade_window(cal), "et_date")
    assert got[dt.date(2026, 4, 28)]["window_start"] == dt.datetime(2026, 4, 28, 17, 30)
    assert got[dt.date(2026, 4, 28)]["window_end"] == dt.datetime(2026, 4, 28, 19, 49)
    assert got[dt.date(2026, 11, 27)]["window_start"] == dt.datetime(2026, 11, 27, 15, 30)
    assert got[dt.date(2026, 11, 27)]["window_end"] == dt.datetime(2026, 11, 27, 17, 49)
    assert got[dt.date(2026, 5, 2)]["window_start"] is None


def test_market_date_follows_new_york(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 29, 3, 0),), (dt.datetime(2026, 1, 15, 4, 59),),
                                (dt.datetime(2026, 1, 15, 5, 0),)], "ts timestamp")
    got = [r[0] for r in df.select(market_date("ts")).collect()]
    assert got == [dt.date(2026, 4, 28), dt.date(2026, 1, 14), dt.date(2026, 1, 15)]


def test_run_gate(spark):
    day = dt.date(2026, 4, 28)
    cal = spark.createDataFrame([(day, True, dt.datetime(2026, 4, 28, 20, 0)),
                                 (dt.date(2026, 4, 26), False, dt.datetime(2026, 4, 27, 20, 0))],
                                "et_date date, is_open boolean, next_close timestamp")
    attempts = spark.createDataFrame([
        ("a", dt.datetime(2026, 4, 28, 17, 0), False),
        ("a", dt.datetime(2026, 4, 28, 17, 30), False),
        ("a", dt.datetime(2026, 4, 28, 17, 30), False),
        ("a", dt.datetime(2026, 4, 28, 18, 0), False),
        ("a", dt.datetime(2026, 4, 28, 18, 0), True),
        ("a", dt.datetime(2026, 4, 28, 19, 50), False),
        ("b", dt.datetime(2026, 4, 28, 19, 49), False),
        ("b", dt.datetime(2026, 4, 28, 19, 50), False),
        ("c", dt.datetime(2026, 4, 26, 18, 0), False),
        ("c", dt.datetime(2026, 4, 26, 18, 0), True),
    ], "account_id string, ts timestamp, dry_run boolean")
    got = {(r.account_id, r.ts.strftime("%H:%M"), r.dry_run): r.outcome for r in RB.run_gate(attempts, cal).collect()}
    assert got == {
        ("a", "17:00", False): "too_early", ("a", "17:30", False): "run", ("a", "18:00", False): "already_ran",
        ("a", "18:00", True): "run", ("a", "19:50", False): "already_ran",
        ("b", "19:49", False): "run", ("b", "19:50", False): "already_ran",
        ("c", "18:00", False): "market_closed", ("c", "18:00", True): "market_closed",
    }


def test_weights_examples(spark):
    universe = spark.createDataFrame([("eq", s) for s in "ABCD"] + [("ex", s) for s in "ABC"] + [("eq", "A")],
                                     "account_id string, symbol string")
    weights = spark.createDataFrame([("ex", "A", 0.4), ("ex", "B", 0.2)], "account_id string, symbol string, weight double")
    got = by_key(PF.resolve_weights(universe, weights), "account_id", "symbol")
    assert all(got[("eq", s)]["weight"] == 0.25 and not got[("eq", s)]["explicit"] for s in "ABCD")
    assert got[("ex", "C")]["weight"] == 0.0 and got[("ex", "C")]["cash_weight"] == pytest.approx(0.4)
    assert len(got) == 7


def test_weight_violations(spark):
    accounts = spark.createDataFrame([("e",), ("s",), ("n",), ("u",), ("ok",)], "account_id string")
    universe = spark.createDataFrame([("s", "A"), ("s", "B"), ("n", "A"), ("u", "A"), ("ok", "A")],
                                     "account_id string, symbol string")
    weights = spark.createDataFrame([("s", "A", 0.6), ("s", "B", 0.6), ("n", "A", -0.1), ("u", "Z", 0.5),
                                     ("ok", "A", 1.0)], "account_id string, symbol string, weight double")
    got = {(r.account_id, r.violation): r for r in PF.validate_weights(accounts, universe, weights).collect()}
    assert set(got) == {("e", "empty_universe"), ("s", "sum_above_one"), ("n", "negative_weight"),
                        ("u", "unknown_symbol")}
    assert got[("s", "sum_above_one")].value == pytest.approx(1.2)
    assert all(r.first for r in got.values())
    with pytest.raises(ValueError):
        PF.assert_valid_weights(PF.validate_weights(accounts, universe, weights))


def test_orphans(spark):
    as_of = dt.date(2026, 4, 28)
    history = spark.createDataFrame([
        ("1", "a", "X", "new", "p-2026-04-28-X-open", dt.datetime(2026, 4, 28, 17, 0)),
        ("2", "a", "X", "accepted", "p-2026-04-27-X-open", dt.datetime(2026, 4, 27, 17, 0)),
        ("3", "a", "X", "filled", "p-2026-04-20-X-open", dt.datetime(2026, 4, 20, 17, 0)),
        ("4", "a", "X", "new", None, dt.datetime(2026, 4, 28, 15, 0)),
    ], "id string, account_id string, symbol string, status string, client_order_id string, created_at timestamp")
    inputs = spark.createDataFrame([("a", "X", "ready")], "account_id string, symbol string, status string")
    accounts = spark.createDataFrame([("a", "p")], "account_id string, order_prefix string")
    got = by_key(RB.orphan_orders(history, inputs, accounts, as_of), "id")
    assert set(got) == {"2", "4"} and got["2"]["n_orphans_symbol"] == 2
    no_prefix = RB.orphan_orders(history, inputs, accounts.filter("false"), as_of).collect()
    assert {r.id for r in no_prefix} == {"1", "2", "4"}


def test_classify_errors(spark):
    # The error texts are made up for the test.
    acks = spark.createDataFrame([
        ("a", "c1", "id1", None, None), ("a", "c2", None, "Duplicate ORDER", 422),
        ("a", "c3", None, '{"message":"CLIENT_ORDER_ID must be unique"}', 422),
        ("a", "c4", None, "insufficient buying power", 403), ("a", "c5", None, "timeout", None),
    ], "account_id string, client_order_id string, id string, error string, status_code int")
    from pyspark.sql import functions as F
    acks = acks.withColumn("acked_at", F.current_timestamp())
    got = {r.client_order_id: (r.kind, r.retry_needed) for r in RB.classify_errors(acks).collect()}
    assert got == {"c1": ("ok", False), "c2": ("duplicate", False), "c3": ("duplicate", False),
                   "c4": ("submission_failed", True), "c5": ("unexpected", True)}


@pytest.mark.parametrize("kinds, counts", [
    (("ok", "duplicate"), "duplicate"), (("duplicate", "unexpected", "ok"), "unexpected"),
    (("unexpected", "submission_failed", "duplicate"), "submission_failed"), (("ok", "ok"), None),
])
def test_of_responses_at_one_time_the_worst_counts(spark, kinds, counts):
    day, now = dt.date(2026, 4, 28), dt.datetime(2026, 4, 28, 19, 0)
    gate = spark.createDataFrame([("a", now, False, day, "run")],
                                 "account_id string, ts timestamp, dry_run boolean, et_date date, outcome string")
    accounts = spark.createDataFrame([("a", 100.0)], "account_id string, equity double")
    weights = spark.createDataFrame([("a", "X", 1.0)], "account_id string, symbol string, weight double")
    plan = spark.createDataFrame(
        [("a", "X", 1.0, "open", 1, 0, 5, 5, None)],
        "account_id string, symbol string, weight double, transition string, signal int, current_qty long, "
        "target_qty long, delta long, error_kind string")
    tickets = spark.createDataFrame([("a", "X", "p-2026-04-28-X-open", False)],
                                    "account_id string, symbol string, client_order_id string, gated boolean")
    for order in (kinds, kinds[::-1]):
        acks = spark.createDataFrame(
            [("a", "p-2026-04-28-X-open", now - dt.timedelta(minutes=1), "submission_failed")]
            + [("a", "p-2026-04-28-X-open", now, kind) for kind in order],
            "account_id string, client_order_id string, acked_at timestamp, kind string").coalesce(1)
        (record,) = RB.daily_rebalance(gate, accounts, weights, plan, tickets, acks, tickets, day).collect()
        assert record.decisions[0].error_kind == counts
        assert record.marker_written == (counts in (None, "duplicate"))


def test_only_ids_of_the_day_are_compared(spark):
    ids = [("p-2026-04-28-X-open",), ("p-2026-04-27-X-open",), (None,), ("2026-04-28",), ("q-r-2026-04-28-Y-scale",)]
    found = RB.ids_of_day(spark.createDataFrame(ids, "client_order_id string"), dt.date(2026, 4, 28))
    assert {row[0] for row in found.collect()} == {"p-2026-04-28-X-open", "q-r-2026-04-28-Y-scale"}
