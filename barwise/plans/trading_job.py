"""The trading job: the latest team predictions, closes and holdings become an order plan.

Reads the teams' logs, the bars, the accounts and the holdings in one job and
writes the ``order_plan`` table. Nothing is sent to a broker. The mode and
the threshold are typed parameters; an unknown mode plans no orders.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import predictions as pred
from barwise.operators import trading as trd
from barwise.plans import inputs
from barwise.schemas import ORDER_PLAN
from barwise.sources.sinks import new_run_dir, write_team_exports
from barwise.sources.tables import read_table

log = logging.getLogger(__name__)

MODES = ("regression", "classification")
PLAN_COLUMNS = tuple(f.name for f in ORDER_PLAN.fields)


def _inputs(spark: SparkSession, data_dir: str, mode: str, threshold: float) -> dict[str, DataFrame]:
    """Accounts, net positions, latest closes and the team signals the plan needs."""
    tickers = read_table(spark, data_dir, "tickers")
    accounts = read_table(spark, data_dir, "accounts")
    positions = trd.account_positions(read_table(spark, data_dir, "holdings"), accounts)
    closes = trd.latest_close_asof(inputs.current_bars(spark, data_dir))
    deduped = inputs.deduped_log(spark, data_dir, keep=("run_ts", "prediction", "signal"))
    if mode == "regression":
        signals = trd.return_signals(pred.latest_predictions(deduped, tickers), closes, threshold)
    else:
        signals = pred.latest_signals(deduped, tickers)
    return {"accounts": accounts, "positions": positions, "closes": closes, "signals": signals}


def _plan(spark: SparkSession, mode: str, parts: dict[str, DataFrame], rule: str = "threshold") -> DataFrame:
    if mode == "regression":
        return trd.plan_regression_orders(parts["accounts"], parts["positions"], parts["signals"], rule)
    return trd.plan_classification_orders(parts["accounts"], parts["positions"], parts["signals"], parts["closes"])


def plan_orders(
    spark: SparkSession,
    data_dir: str,
    mode: str = "regression",
    threshold: float = trd.DEFAULT_THRESHOLD,
) -> DataFrame:
    """The order plan for every team account (lazy; see :func:`run_trading` for the job)."""
    if mode not in MODES:
        log.warning("unknown trading mode %r: no orders are planned", mode)
        return trd.empty_plan(spark)
    return _plan(spark, mode, _inputs(spark, data_dir, mode, threshold))


def run_trading(
    spark: SparkSession,
    data_dir: str,
    mode: str = "regression",
    threshold: float = trd.DEFAULT_THRESHOLD,
    out_root: str | None = None,
    rule: str = "threshold",
) -> DataFrame:
    """Write the order plan table under ``out_root`` and return it. ``rule`` applies in regression mode.

    Signals (one row per team and symbol) and net positions feed several
    branches of the plan (loss exit, best gain, rotation, buy), so they are
    materialised once per run instead of being recomputed by each branch.
    """
    out_root = out_root or new_run_dir(spark, f"order_plan_{mode}")
    path = f"{out_root}/order_plan"
    if mode not in MODES:
        log.warning("unknown trading mode %r: no orders are planned", mode)
        trd.empty_plan(spark).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).select(*PLAN_COLUMNS)
    parts = _inputs(spark, data_dir, mode, threshold)
    cached = {k: parts[k].persist(StorageLevel.MEMORY_AND_DISK) for k in ("positions", "signals", "closes")}
    try:
        plan = _plan(spark, mode, {**parts, **cached}, rule)
        plan.select(*PLAN_COLUMNS).write.mode("overwrite").parquet(path)
    finally:
        for df in cached.values():
            df.unpersist()
    return spark.read.parquet(path).select(*PLAN_COLUMNS)


def latest_prediction_exports(latest: DataFrame) -> DataFrame:
    """One row per team: a JSON object of its symbols (ascending) to predictions, and the key count."""
    rows = latest.where(F.col("team").isNotNull() & F.col("symbol").isNotNull())
    entries = F.array_sort(F.collect_list(F.struct("symbol", "prediction")))
    return rows.groupBy("team").agg(
        F.to_json(F.map_from_entries(entries)).alias("predictions_json"),
        F.count(F.lit(1)).alias("n_symbols"),
    )


def compare_trading_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team account's orders under each regression-mode rule, as sales, purchase and remaining cash."""
    parts = _inputs(spark, data_dir, "regression", trd.DEFAULT_THRESHOLD)
    folder = new_run_dir(spark, "rules")
    for name in ("positions", "signals", "closes"):  # each feeds several branches of every plan
        parts[name].write.parquet(f"{folder}/{name}")
        parts[name] = spark.read.parquet(f"{folder}/{name}")
    for rule in trd.RULES:
        _plan(spark, "regression", parts, rule).write.parquet(f"{folder}/plans/rule={rule}")
    return trd.plan_totals(parts["accounts"], spark.read.parquet(f"{folder}/plans"), parts["closes"])


def reconcile_account_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the equity the broker reports for each account and that of its cash and holdings."""
    accounts = read_table(spark, data_dir, "accounts")
    positions = trd.account_positions(read_table(spark, data_dir, "holdings"), accounts)
    return trd.reconcile_equity(accounts, positions, inputs.current_bars(spark, data_dir))


def run_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each team's latest predictions as a headered CSV and a JSON object; return the JSON table."""
    out_root = out_root or new_run_dir(spark, "latest_predictions")
    tickers = read_table(spark, data_dir, "tickers")
    latest = pred.latest_predictions(inputs.deduped_log(spark, data_dir, keep=("run_ts", "prediction", "signal")), tickers)
    latest.write.mode("overwrite").parquet(f"{out_root}/latest")
    stored = spark.read.parquet(f"{out_root}/latest")
    exports = latest_prediction_exports(stored)
    write_team_exports(stored, exports, out_root)
    return exports
