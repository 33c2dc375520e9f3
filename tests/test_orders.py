"""Order plans on the worked scenarios, with made-up accounts, holdings and predictions."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barwise.operators import trading as trd

CLOSES = {"A": 100.0, "B": 50.0, "C": 20.0, "D": 10.0, "E": 40.0, "F": 30.0}
PREDICTIONS = {"A": 103.0, "B": 50.5, "C": 19.6, "D": 9.5, "E": 40.1}


def _signals(spark, predicted=PREDICTIONS, threshold=0.005):
    latest = spark.createDataFrame(
        [("t", s, p) for s, p in predicted.items()], "team string, symbol string, prediction double"
    )
    closes = spark.createDataFrame(list(CLOSES.items()), "symbol string, close double")
    return trd.return_signals(latest, closes, threshold)


def _accounts(spark, cash="1000"):
    return spark.createDataFrame([("acct", "t", Decimal(cash))], "account_id string, team string, cash decimal(18,4)")


def _positions(spark, held):
    rows = [("acct", s, Decimal(q), Decimal(q) > 0) for s, q in held.items()]
    return spark.createDataFrame(rows, "account_id string, symbol string, qty decimal(18,4), held boolean")


def _plan(spark, held, cash="1000", predicted=PREDICTIONS, **kw):
    plan = trd.plan_regression_orders(_accounts(spark, cash), _positions(spark, held), _signals(spark, predicted), **kw)
    return [(r["side"], r["symbol"], int(r["qty"])) for r in plan.orderBy("seq").collect()]


def test_classes(spark):
    got = {r["symbol"]: r["signal_class"] for r in _signals(spark).collect()}
    assert got == {"A": "gain", "B": "gain", "C": "loss", "D": "loss", "E": "neutral"}
    best = trd.best_and_worst(_signals(spark)).first()
    assert (best["best_symbol"], best["worst_symbol"]) == ("A", "D")


@pytest.mark.parametrize(
    "held, cash, expected",
    [
        ({}, "1000", [("buy", "A", 10)]),
        ({}, "50", []),
        ({"A": "5", "B": "4"}, "1000", []),
        ({"B": "4"}, "1000", [("sell", "B", 4), ("buy", "A", 12)]),
        ({"A": "5", "C": "10"}, "1000", [("sell", "C", 10), ("buy", "A", 12)]),
        ({"C": "10", "D": "10", "E": "5"}, "1000", [("sell", "C", 10), ("sell", "D", 10), ("sell", "E", 5), ("buy", "A", 15)]),
        ({"F": "3"}, "1000", [("buy", "A", 10)]),
    ],
)
def test_regression_scenarios(spark, held, cash, expected):
    assert _plan(spark, held, cash) == expected


def test_first_loser_only_without_a_gain(spark):
    only_losses = {"C": 19.6, "D": 9.5}
    assert _plan(spark, {"C": "10", "D": "10"}, predicted=only_losses) == [("sell", "C", 10)]
    positions = _positions(spark, {"C": "10", "D": "10"})
    worst = trd.loss_exits(_accounts(spark), positions, _signals(spark, only_losses), rule="worst").collect()
    every = trd.loss_exits(_accounts(spark), positions, _signals(spark, only_losses), rule="all").collect()
    assert [r["symbol"] for r in worst] == ["D"]
    assert sorted(r["symbol"] for r in every) == ["C", "D"]


def test_threshold_edges(spark):
    latest = spark.createDataFrame([("t", "X", 125.0), ("t", "Y", 75.0)], "team string, symbol string, prediction double")
    closes = spark.createDataFrame([("X", 100.0), ("Y", 100.0)], "symbol string, close double")
    got = {r["symbol"]: r["signal_class"] for r in trd.return_signals(latest, closes, 0.25).collect()}
    assert got == {"X": "gain", "Y": "neutral"}


def test_exact_decimal_sizing(spark):
    accounts = spark.createDataFrame([("a", "t", Decimal("100"))], "account_id string, team string, cash decimal(18,4)")
    best = spark.createDataFrame([("t", "X", 0.1)], "team string, best_symbol string, best_close double")
    assert trd.position_sizing(accounts, best).first()["shares"] == 1000


def test_classification_running_cash(spark):
    accounts = _accounts(spark, "1050")
    positions = _positions(spark, {"B": "4"})
    signals = spark.createDataFrame(
        [("t", "A", "buy"), ("t", "B", "sell"), ("t", "C", "buy"), ("t", "D", "hold")],
        "team string, symbol string, signal string",
    )
    closes = spark.createDataFrame(list(CLOSES.items()), "symbol string, close double")
    plan = trd.plan_classification_orders(accounts, positions, signals, closes).orderBy("seq").collect()
    assert [(r["seq"], r["side"], r["symbol"], r["qty"]) for r in plan] == [
        (1, "buy", "A", Decimal("10.0000")),
        (2, "sell", "B", Decimal("4.0000")),
        (3, "buy", "C", Decimal("12.0000")),
    ]


def test_plan_never_oversells(spark):
    plan = trd.plan_regression_orders(
        _accounts(spark), _positions(spark, {"C": "10", "D": "2.5", "E": "5"}), _signals(spark)
    ).collect()
    held = {"C": Decimal("10"), "D": Decimal("2.5"), "E": Decimal("5")}
    for r in plan:
        if r["side"] == "sell":
            assert r["qty"] <= held[r["symbol"]]


def _brute_force_classification(accounts, holdings, signals, closes):
    """Straight Python walk of the classification rules with exact decimals."""
    orders = []
    for account_id, team, cash in sorted(accounts):
        held = {s: q for a, s, q in holdings if a == account_id}
        seq = 0
        for symbol in sorted(s for t, s in signals if t == team):
            signal = signals[(team, symbol)]
            if symbol not in closes:
                continue
            close = Decimal(str(closes[symbol])).quantize(Decimal("0.0001"))
            qty = held.get(symbol, Decimal(0))
            if signal == "buy" and qty <= 0 and close > 0:
                n = cash // close if cash > 0 else 0
                if n > 0:
                    seq += 1
                    orders.append((account_id, seq, symbol, "buy", Decimal(n)))
                    cash -= n * close
            elif signal == "sell" and qty > 0:
                seq += 1
                orders.append((account_id, seq, symbol, "sell", qty))
                cash += qty * close
    return orders


def test_classification_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    symbols = [f"S{i:02d}" for i in range(12)]
    # Made-up accounts, holdings, signals and closes.
    accounts = [(f"a{i:03d}", rng.choice(["t1", "t2"]), Decimal(rng.randint(-50, 5000)) / 4) for i in range(40)]
    holdings = [(a, s, Decimal(rng.randint(1, 20))) for a, _, _ in accounts for s in rng.sample(symbols, 2)]
    signals = {(t, s): rng.choice(["buy", "sell", "hold"]) for t in ("t1", "t2") for s in symbols}
    closes = {s: round(rng.uniform(0.5, 400), 4) for s in symbols[:-1]}
    acc_df = spark.createDataFrame(accounts, "account_id string, team string, cash decimal(18,4)")
    pos_df = spark.createDataFrame(
        [(a, s, q, q > 0) for a, s, q in holdings], "account_id string, symbol string, qty decimal(18,4), held boolean"
    )
    sig_df = spark.createDataFrame([(t, s, v) for (t, s), v in signals.items()], "team string, symbol string, signal string")
    cl_df = spark.createDataFrame(list(closes.items()), "symbol string, close double")
    plan = trd.plan_classification_orders(acc_df, pos_df, sig_df, cl_df).collect()
    got = sorted((r["account_id"], r["seq"], r["symbol"], r["side"], r["qty"]) for r in plan)
    assert got == sorted(_brute_force_classification(accounts, holdings, signals, closes))
    assert got


def test_cash_audit_on_real_plan(spark, data_root):
    from barwise.plans import queries

    audit = queries.order_plan_cash_audit(spark, f"{data_root}/sf0.01").collect()
    assert audit
    for r in audit:
        assert r["oversold"] == 0
        if r["cash"] >= 0:
            assert r["cash_after"] >= 0


def test_budget_keeps_all_decimals(spark):
    """Selling 0.1111 shares at 9.0009 gives 0.99999999, which doesn't buy a share at 1."""
    latest = spark.createDataFrame([("t", "X", 1.1), ("t", "Y", 8.0)], "team string, symbol string, prediction double")
    closes = spark.createDataFrame([("X", 1.0), ("Y", 9.0009)], "symbol string, close double")
    plan = trd.plan_regression_orders(
        _accounts(spark, "0"), _positions(spark, {"Y": "0.1111"}), trd.return_signals(latest, closes, 0.005)
    )
    assert [(r["side"], r["symbol"]) for r in plan.collect()] == [("sell", "Y")]


def test_sign_rules_sell_the_worst_loss_and_count_proceeds_or_not(spark):
    # Made-up accounts: one holds the worst loss, one another loss, one the best gain.
    accounts = spark.createDataFrame(
        [("a", "t", Decimal("10.0000")), ("b", "t", Decimal("7.0000")), ("c", "t", Decimal("9.0000"))],
        "account_id string, team string, cash decimal(18,4)",
    )
    positions = spark.createDataFrame(
        [("a", "W", Decimal("2.5000"), True), ("b", "L", Decimal("1.0000"), True), ("c", "G", Decimal("1.0000"), True)],
        "account_id string, symbol string, qty decimal(18,4), held boolean",
    )
    signals = spark.createDataFrame(
        [("t", "G", 3.0, 0.001, "neutral"), ("t", "L", 5.0, 0.0, "neutral"), ("t", "W", 4.0, -0.002, "neutral")],
        "team string, symbol string, close double, ret double, signal_class string",
    )
    plans = [trd.plan_regression_orders(accounts, positions, signals, r).withColumn("rule", F.lit(r)) for r in trd.RULES]
    totals = trd.plan_totals(accounts, plans[0].union(plans[1]).union(plans[2]), signals.select("symbol", "close")).collect()
    got = {(r["account_id"], r["rule"]): (r["n_sells"], r["buy_symbol"], r["shares"], float(r["cash_after"])) for r in totals}
    assert got == {
        ("a", "threshold"): (0, None, 0, 10.0), ("b", "threshold"): (0, None, 0, 7.0), ("c", "threshold"): (0, None, 0, 9.0),
        ("a", "sign"): (1, "G", 6, 2.0), ("b", "sign"): (0, "G", 2, 1.0), ("c", "sign"): (0, None, 0, 9.0),
        ("a", "sign_cash"): (1, "G", 3, 11.0), ("b", "sign_cash"): (0, "G", 2, 1.0), ("c", "sign_cash"): (0, None, 0, 9.0),
    }


def test_classification_stays_in_the_jvm(spark, small_dir):
    from barwise.plans.trading_job import _inputs

    parts = _inputs(spark, small_dir, "classification", trd.DEFAULT_THRESHOLD)
    plan = trd.plan_classification_orders(parts["accounts"], parts["positions"], parts["signals"], parts["closes"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Pandas" not in text and "Cartesian" not in text and "NestedLoop" not in text


def test_equity_is_valued_at_closes_known_on_the_day(spark):
    """Against a loop over invented bars, with gaps of more than five missing closes."""
    rng, start = random.Random(6), dt.date(2024, 1, 1)
    bars = {(s, start + dt.timedelta(days=d)): rng.choice([None, None, 10.05, 20.5, float(d)]) for s in "ABC" for d in range(40) if rng.random() < 0.7}
    accounts = [(f"a{i}", Decimal(1000 + i), Decimal(100), dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=rng.randint(-3, 45))) for i in range(60)]
    holdings = [(a[0], s, Decimal(rng.randint(-3, 5))) for a in accounts[:50] for s in "ABCX" if rng.random() < 0.6]
    found = trd.reconcile_equity(
        spark.createDataFrame(accounts, "account_id string, equity decimal(18,4), cash decimal(18,4), updated_at timestamp"),
        spark.createDataFrame(holdings, "account_id string, symbol string, qty decimal(18,4)"),
        spark.createDataFrame([(*k, v) for k, v in bars.items()], "symbol string, date date, close double"),
    )
    found = {r["account_id"]: r for r in found.collect()}
    assert len(found) == len(accounts)
    for name, equity, cash, at in accounts:
        own, dates, missing = [h for h in holdings if h[0] == name and h[2]], [], 0
        for _, symbol, qty in own:
            recent = sorted(d for s, d in bars if s == symbol and d <= at.date())[-5:]
            usable = [d for d in recent if bars[symbol, d] is not None]
            if usable:
                cash += qty * Decimal(str(bars[symbol, usable[-1]]))
                dates.append(usable[-1])
            missing += not usable
        r = found[name]
        assert (r["day"], r["n_positions"], r["n_unpriced"]) == (at.date(), len(own), missing)
        assert (r["oldest_close"], r["computed_equity"], r["difference"]) == (min(dates, default=None), cash, equity - cash)
