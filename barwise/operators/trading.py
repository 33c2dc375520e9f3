"""Signals and order plans: predictions, closes and holdings become intended market orders.

Nothing is sent to a broker; the output is a table of orders per account.
Money is exact: cash and quantities are decimal(18,4), closes are converted to
decimal(18,4) before any money arithmetic, and whole-share counts use exact
integral division.

Accounts can be far more numerous than symbols, and one team can own a large
share of them. Per-account work therefore joins on (team, symbol) or
(account, symbol) keys, never pairs every account with every team symbol. In
classification mode, where each buy depends on the cash left by the previous
one, each account folds over its team's list of signals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import floor_div, to_money
from barwise.functions.columns import utc_date
from barwise.schemas import MONEY, ORDER_PLAN

DEFAULT_THRESHOLD = 0.005
ASOF_BARS = 5


# --- prices and signals ---------------------------------------------------------------------------


def latest_close_asof(bars: DataFrame, asof=None, max_bars: int = ASOF_BARS) -> DataFrame:
    """Newest non-null close among each symbol's ``max_bars`` newest bars on or before ``asof``.

    With ``asof`` unset, every bar qualifies (the decision date is the newest
    bar date overall). Symbols whose recent closes are all null keep a row
    with null close and date.
    """
    if asof is not None:
        bars = bars.where(F.col("date") <= F.lit(asof))
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    recent = bars.select("symbol", "date", "close").withColumn("rn", F.row_number().over(newest_first)).where(
        F.col("rn") <= max_bars
    )
    pick = F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close")))
    return recent.groupBy("symbol").agg(pick.alias("p")).select(
        "symbol", F.col("p.date").alias("close_date"), F.col("p.close").alias("close")
    )


def closes_for_requests(bars: DataFrame, requests: DataFrame, max_bars: int = ASOF_BARS) -> DataFrame:
    """:func:`latest_close_asof` for many dates at once: one row per distinct (symbol, day) in ``requests``.

    Each bar knows the newest usable close of the bars up to it, and a request takes over that of the last bar before
    it. Bars and distinct requests of a symbol are bounded by the calendar, so one ordered pass serves them all.
    """
    by_date = Window.partitionBy("symbol").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    recent = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - max_bars, 0)
    usable = F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close"))).over(recent)
    # A bar without a usable close counts too: it hides older ones.
    known = bars.select("symbol", F.col("date").alias("day"), F.struct(usable.alias("u")).alias("known"), F.lit(False).alias("asked"))
    asked = requests.select("symbol", "day").distinct().select("symbol", "day", F.lit(None).cast(known.schema["known"].dataType).alias("known"), F.lit(True).alias("asked"))
    merged = known.union(asked).withColumn("at", F.last("known", ignorenulls=True).over(by_date)["u"])
    return merged.where("asked").select("symbol", "day", F.col("at.date").alias("close_date"), F.col("at.close").alias("close"))


def return_signals(latest: DataFrame, closes: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Expected return of each (team, symbol) prediction against the latest close, classed.

    ``gain`` if ret >= t, ``loss`` if ret < -t, ``neutral`` otherwise; null when
    the close is 0.
    """
    ret = F.try_divide(F.col("prediction") - F.col("close"), F.col("close"))
    klass = (
        F.when(F.col("ret").isNull(), F.lit(None).cast("string"))
        .when(F.col("ret") >= threshold, F.lit("gain"))
        .when(F.col("ret") < -threshold, F.lit("loss"))
        .otherwise(F.lit("neutral"))
    )
    return (
        latest.select("team", "symbol", "prediction")
        .join(closes.select("symbol", "close").where(F.col("close").isNotNull()), "symbol")
        .withColumn("ret", F.when(F.col("close") != 0, ret))
        .withColumn("signal_class", klass)
        .select("team", "symbol", "prediction", "close", "ret", "signal_class")
    )


def classed_by_sign(signals: DataFrame) -> DataFrame:
    """The signals with every positive return a gain and every other one a loss; none is neutral."""
    by_sign = F.when(F.col("ret") > 0, F.lit("gain")).when(F.col("ret") <= 0, F.lit("loss"))
    return signals.withColumn("signal_class", by_sign)


def best_and_worst(signals: DataFrame) -> DataFrame:
    """Per team: the gain with the largest return and the loss with the smallest; ties to the smaller symbol."""
    gain = F.when(F.col("signal_class") == "gain", F.struct((-F.col("ret")).alias("k"), "symbol", "ret", "close"))
    loss = F.when(F.col("signal_class") == "loss", F.struct(F.col("ret").alias("k"), "symbol", "ret", "close"))
    return signals.groupBy("team").agg(F.min(gain).alias("b"), F.min(loss).alias("w")).select(
        "team",
        F.col("b.symbol").alias("best_symbol"),
        F.col("b.ret").alias("best_ret"),
        F.col("b.close").alias("best_close"),
        F.col("w.symbol").alias("worst_symbol"),
        F.col("w.ret").alias("worst_ret"),
    )


# --- positions ------------------------------------------------------------------------------------


def account_positions(holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net position per (account, symbol) of existing accounts; identical snapshot rows count once."""
    known = accounts.select("account_id")
    return (
        holdings.distinct()
        .join(known, "account_id", "left_semi")
        .groupBy("account_id", "symbol")
        .agg(F.sum("qty").cast(MONEY).alias("qty"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("held", F.col("qty") > 0)
        .select("account_id", "symbol", "qty", "held", "n_rows")
    )


def _team_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("team").isNotNull()).select("account_id", "team", "cash")


def position_sizing(accounts: DataFrame, best: DataFrame) -> DataFrame:
    """Whole shares of its team's best-gain symbol each account could buy with all its cash."""
    rows = _team_accounts(accounts).join(
        best.where(F.col("best_symbol").isNotNull()).select(
            "team", F.col("best_symbol").alias("symbol"), F.col("best_close").alias("close")
        ),
        "team",
    )
    shares = F.coalesce(floor_div(F.col("cash"), to_money(F.col("close"))), F.lit(0))
    return rows.select(
        "account_id", "symbol", "close", "cash", F.greatest(shares, F.lit(0)).cast("long").alias("shares")
    )


def _held_signals(accounts: DataFrame, positions: DataFrame, signals: DataFrame) -> DataFrame:
    """Held positions of team accounts with their team's signal for the symbol (if any)."""
    held = positions.where(F.col("held")).select("account_id", "symbol", "qty")
    return (
        held.join(_team_accounts(accounts), "account_id")
        .join(signals.select("team", "symbol", "close", "ret", "signal_class"), ["team", "symbol"], "left")
    )


def _proceeds(qty: Column, close: Column) -> Column:
    return qty * to_money(close)


def loss_exits(accounts: DataFrame, positions: DataFrame, signals: DataFrame, rule: str = "first") -> DataFrame:
    """Sells of held symbols the account's team classes as a loss.

    ``first`` sells the held loss with the smallest symbol; ``worst`` the team's
    worst loss if held; ``all`` every held loss.
    """
    held = _held_signals(accounts, positions, signals).where(F.col("signal_class") == "loss")
    if rule == "all":
        sells = held
    elif rule == "first":
        first = Window.partitionBy("account_id").orderBy("symbol")
        sells = held.withColumn("rn", F.row_number().over(first)).where(F.col("rn") == 1)
    elif rule == "worst":
        worst = best_and_worst(signals).select("team", F.col("worst_symbol").alias("symbol"))
        sells = held.join(worst, ["team", "symbol"], "left_semi")
    else:
        raise ValueError(f"unknown loss-exit rule: {rule!r}")
    return sells.select(
        "account_id", "symbol", "qty", "close", _proceeds(F.col("qty"), F.col("close")).cast("double").alias("proceeds")
    )


def _regression_steps(
    accounts: DataFrame, positions: DataFrame, signals: DataFrame, rotate: bool = True, exit_rule: str = "first"
):
    """Loss exit, rebalance decision and rotation sells per account (regression mode)."""
    held = _held_signals(accounts, positions, signals)
    exits = loss_exits(accounts, positions, signals, exit_rule).select("account_id", "symbol", "qty", "close")
    best = best_and_worst(signals).where(F.col("best_symbol").isNotNull()).select(
        "team", "best_symbol", "best_ret", "best_close"
    )
    # Per account: best symbol, whether it is held, and which symbol (if any) the loss exit sold.
    acct = (
        _team_accounts(accounts)
        .join(best, "team")
        .join(
            positions.where(F.col("held")).select("account_id", F.col("symbol").alias("best_symbol"), F.lit(True).alias("best_held")),
            ["account_id", "best_symbol"],
            "left",
        )
        .join(exits.select("account_id", F.col("symbol").alias("exit_symbol")), "account_id", "left")
    )
    rebalance = acct.where(F.col("exit_symbol").isNotNull() | F.col("best_held").isNull())
    if rotate:
        rotation = (
            held.join(rebalance.select("account_id", "best_symbol", "best_ret", "exit_symbol"), "account_id")
            .where(
                (F.col("symbol") != F.col("best_symbol"))
                & (F.col("exit_symbol").isNull() | (F.col("symbol") != F.col("exit_symbol")))
                & (F.col("ret") < F.col("best_ret"))
            )
            .select("account_id", "symbol", "qty", "close", "ret")
        )
    else:
        rotation = held.where(F.lit(False)).select("account_id", "symbol", "qty", "close", "ret")
    return exits, rebalance, rotation


def rotation_sells(accounts: DataFrame, positions: DataFrame, signals: DataFrame) -> DataFrame:
    """Held symbols of rebalancing accounts whose return is strictly below the team's best gain."""
    _, _, rotation = _regression_steps(accounts, positions, signals)
    return rotation.select(
        "account_id", "symbol", "qty", "ret", _proceeds(F.col("qty"), F.col("close")).cast("double").alias("proceeds")
    )


def _order_rows(df: DataFrame, side: str, rank: int) -> DataFrame:
    return df.select(
        "account_id", "symbol", F.lit(side).alias("side"), F.col("qty").cast(MONEY).alias("qty"), F.lit(rank).alias("phase")
    )


RULES = ("threshold", "sign", "sign_cash")


def plan_regression_orders(accounts: DataFrame, positions: DataFrame, signals: DataFrame, rule: str = "threshold") -> DataFrame:
    """Order plan in regression mode, one row per order with ``seq`` from 1 per account.

    1. Sell all of the held loss with the smallest symbol.
    2. If the team has a best gain and step 1 sold or the best is not held:
       sell every other held symbol whose return is strictly below the best's,
       then buy ``floor((cash + proceeds) / best close)`` shares of the best.

    With the rule ``sign`` there are no neutral returns, step 1 sells the
    team's worst loss if held, and step 2 sells nothing. ``sign_cash`` is the
    same, but buys with the account's cash alone.
    """
    if rule not in RULES:
        raise ValueError(f"unknown trading rule: {rule!r}")
    by_sign, reuse_proceeds = rule != "threshold", rule != "sign_cash"
    exits, rebalance, rotation = _regression_steps(
        accounts, positions, classed_by_sign(signals) if by_sign else signals, not by_sign, "worst" if by_sign else "first"
    )
    sold = exits.select("account_id", "qty", "close").unionByName(rotation.select("account_id", "qty", "close"))
    proceeds = sold.groupBy("account_id").agg(F.sum(_proceeds(F.col("qty"), F.col("close"))).alias("proceeds"))
    # Narrow enough that the sum keeps all eight decimals of the proceeds.
    budget = F.col("cash") + F.coalesce(F.col("proceeds") if reuse_proceeds else F.lit(None), F.lit(0)).cast("decimal(30,8)")
    buys = (
        rebalance.join(proceeds, "account_id", "left")
        .select(
            "account_id",
            F.col("best_symbol").alias("symbol"),
            floor_div(budget, to_money(F.col("best_close"))).alias("qty"),
        )
        .where(F.col("qty") > 0)
    )
    orders = (
        _order_rows(exits, "sell", 1)
        .unionByName(_order_rows(rotation, "sell", 2))
        .unionByName(_order_rows(buys, "buy", 3))
    )
    return _with_seq(orders)


def _with_seq(orders: DataFrame) -> DataFrame:
    seq = F.row_number().over(Window.partitionBy("account_id").orderBy("phase", "symbol"))
    return orders.select(
        "account_id",
        seq.cast("int").alias("seq"),
        "symbol",
        "side",
        "qty",
        F.lit("market").alias("type"),
        F.lit("gtc").alias("time_in_force"),
    )


# --- classification mode: a running-cash fold ------------------------------------------------------

CASH = "decimal(38,8)"


def _next_order(held: Column) -> Callable[[Column, Column], Column]:
    """One step of an account's walk: takes its cash and orders so far and a signal, and gives them after it."""

    def step(state: Column, signal: Column) -> Column:
        cash, close = state["cash"], signal["close"]
        own = F.coalesce(F.try_element_at(held, signal["symbol"]), F.lit(0).cast(MONEY))
        shares = F.coalesce(floor_div(cash, close), F.lit(0))
        buys = (signal["signal"] == "buy") & (own <= 0) & (shares > 0)
        sells = (signal["signal"] == "sell") & (own > 0)
        qty = F.when(buys, shares.cast(MONEY)).when(sells, own)
        order = F.struct(signal["symbol"].alias("symbol"), signal["signal"].alias("side"), qty.alias("qty"))
        after = F.when(buys, cash - qty * close).when(sells, cash + qty * close).otherwise(cash)
        return F.struct(
            after.cast(CASH).alias("cash"), F.when(buys | sells, F.concat(state["orders"], F.array(order))).otherwise(state["orders"]).alias("orders")
        )

    return step


def plan_classification_orders(accounts: DataFrame, positions: DataFrame, team_signals: DataFrame, closes: DataFrame) -> DataFrame:
    """Order plan in classification mode.

    Per account, running cash starts at its cash; taking its team's symbols
    in ascending order, ``buy`` and not held buys ``floor(cash / close)``
    shares and pays for them, ``sell`` and held sells the whole position and
    adds the proceeds. Symbols without a signal or a close are skipped.

    Each buy depends on the cash the previous step left, so an account's walk
    is a fold over its team's signals, in exact decimals. The signals of a team
    are one sorted list; accounts meet it in a join and are never shuffled by team.
    """
    priced = closes.where(F.col("close").isNotNull()).select("symbol", to_money("close").alias("close"))
    signals = team_signals.where(F.col("signal").isin("buy", "sell")).join(priced, "symbol")
    lists = signals.groupBy("team").agg(F.sort_array(F.collect_list(F.struct("symbol", "signal", "close"))).alias("signals"))
    held = positions.where(F.col("held")).groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", "qty"))).alias("held")
    )
    rows = _team_accounts(accounts).join(held, "account_id", "left").join(lists, "team")
    start = F.struct(F.col("cash").cast(CASH).alias("cash"), F.array().cast(f"array<struct<symbol: string, side: string, qty: {MONEY.simpleString()}>>").alias("orders"))
    orders = F.aggregate("signals", start, _next_order(F.col("held")), lambda state: state["orders"])
    return rows.select("account_id", F.posexplode(orders).alias("place", "order")).select(
        "account_id",
        (F.col("place") + 1).alias("seq"),
        "order.*",
        F.lit("market").alias("type"),
        F.lit("gtc").alias("time_in_force"),
    )


def empty_plan(spark) -> DataFrame:
    return spark.createDataFrame([], ORDER_PLAN)


# --- valuation ------------------------------------------------------------------------------------


def portfolio_valuation(accounts: DataFrame, positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Every account's holdings at the latest usable close, plus its cash."""
    nonzero = positions.where(F.col("qty") != 0).join(closes.select("symbol", "close"), "symbol", "left")
    value = F.col("qty").cast("double") * F.col("close")
    per_account = nonzero.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if(F.col("close").isNull()).alias("n_unpriced"),
        F.sum(value).alias("positions_value"),
    )
    return accounts.select("account_id", "team", "cash").join(per_account, "account_id", "left").select(
        "account_id",
        "team",
        "cash",
        F.coalesce("n_positions", F.lit(0)).cast("long").alias("n_positions"),
        F.coalesce("n_unpriced", F.lit(0)).cast("long").alias("n_unpriced"),
        F.coalesce("positions_value", F.lit(0.0)).alias("positions_value"),
        (F.col("cash").cast("double") + F.coalesce("positions_value", F.lit(0.0))).alias("total_value"),
    )


def reconcile_equity(accounts: DataFrame, positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each account's reported equity against its cash and positions, valued at the closes known on its snapshot's day.

    Closes after that day never count, so accounts may value a symbol differently. Sums are exact decimals; positions
    without a close are counted, not valued.
    """
    days = accounts.select("account_id", "equity", "cash", utc_date("updated_at").alias("day"))
    held = positions.where(F.col("qty") != 0).select("account_id", "symbol", "qty").join(days.select("account_id", "day"), "account_id")
    priced = held.join(closes_for_requests(bars, held), ["symbol", "day"], "left")
    sums = priced.groupBy("account_id").agg(
        F.count("*").alias("n_positions"), F.count_if(F.col("close").isNull()).alias("n_unpriced"),
        F.min("close_date").alias("oldest_close"), F.sum(F.col("qty") * to_money("close")).cast("decimal(30,8)").alias("value"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    worth = F.col("cash") + zero(F.col("value"))
    return days.join(sums, "account_id", "left").select(
        "account_id", "day", zero(F.col("n_positions")).alias("n_positions"), zero(F.col("n_unpriced")).alias("n_unpriced"),
        "oldest_close", worth.cast("decimal(38,8)").alias("computed_equity"), (F.col("equity") - worth).cast("decimal(38,8)").alias("difference"),
    )


def team_exposure(accounts: DataFrame, positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Per team and symbol: accounts with a non-zero position, total quantity and its value."""
    rows = positions.where(F.col("qty") != 0).join(_team_accounts(accounts).select("account_id", "team"), "account_id")
    agg = rows.groupBy("team", "symbol").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("qty").cast(MONEY).alias("total_qty")
    )
    return agg.join(closes.select("symbol", "close"), "symbol", "left").select(
        "team", "symbol", "n_accounts", "total_qty", (F.col("total_qty").cast("double") * F.col("close")).alias("value")
    )


__all__ = [
    "account_positions",
    "best_and_worst",
    "latest_close_asof",
    "loss_exits",
    "plan_classification_orders",
    "plan_regression_orders",
    "portfolio_valuation",
    "position_sizing",
    "return_signals",
    "rotation_sells",
    "team_exposure",
]


def plan_totals(accounts: DataFrame, plans: DataFrame, closes: DataFrame) -> DataFrame:
    """Sales, purchase and remaining cash of every team account under each rule, in exact decimals.

    ``plans`` holds order plans with at most one buy per account, told apart by ``rule``.
    """
    priced = plans.join(closes.select("symbol", to_money("close").alias("price")), "symbol")
    value, sell, buy = F.col("qty") * F.col("price"), F.col("side") == "sell", F.col("side") == "buy"
    # Narrow enough that sums with cash keep all eight decimals.
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(30,8)")
    totals = priced.groupBy("account_id", "rule").agg(
        F.count_if(sell).alias("n_sells"), money(F.sum(F.when(sell, value))).alias("proceeds"),
        F.max(F.when(buy, F.col("symbol"))).alias("buy_symbol"), F.max(F.when(buy, F.col("qty"))).alias("shares"),
        money(F.sum(F.when(buy, value))).alias("spent"),
    )
    every = _team_accounts(accounts).select("account_id", "cash", F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
    proceeds, spent = money(F.col("proceeds")), money(F.col("spent"))
    return every.join(totals, ["account_id", "rule"], "left").select(
        "account_id", "rule", F.coalesce("n_sells", F.lit(0)).cast("long").alias("n_sells"),
        proceeds.cast("decimal(38,8)").alias("proceeds"), "buy_symbol", F.coalesce("shares", F.lit(0)).cast("long").alias("shares"),
        spent.cast("decimal(38,8)").alias("spent"), (F.col("cash") + proceeds - spent).cast("decimal(38,8)").alias("cash_after"),
    )


def plan_cash_audit(accounts: DataFrame, positions: DataFrame, plan: DataFrame, closes: DataFrame) -> DataFrame:
    """Per account with orders: cash before, sale proceeds, spend on buys and cash after, in exact decimals.

    Also flags sells of more than the account holds. Orders are valued at the
    latest usable close, like the plans themselves.
    """
    priced = plan.join(closes.select("symbol", "close"), "symbol", "left").join(
        positions.select("account_id", "symbol", F.col("qty").alias("held_qty")), ["account_id", "symbol"], "left"
    )
    value = F.col("qty") * to_money(F.col("close"))
    per_account = priced.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", value)), F.lit(0)).alias("proceeds"),
        F.coalesce(F.sum(F.when(F.col("side") == "buy", value)), F.lit(0)).alias("spend"),
        F.count_if((F.col("side") == "sell") & (F.col("qty") > F.coalesce(F.col("held_qty"), F.lit(0)))).alias("oversold"),
    )
    return per_account.join(accounts.select("account_id", "cash"), "account_id").select(
        "account_id",
        "n_orders",
        "cash",
        F.col("proceeds").cast("decimal(38,8)").alias("proceeds"),
        F.col("spend").cast("decimal(38,8)").alias("spend"),
        (F.col("cash") + F.col("proceeds") - F.col("spend")).cast("decimal(38,8)").alias("cash_after"),
        "oversold",
    )
