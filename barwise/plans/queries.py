"""Named queries over a data directory of landed tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame with the
query's documented columns. Queries that belong to a job with side effects
(publishing tables, recording runs, writing plans) run that job with outputs
below the session's ``spark.checkpoint.dir`` and return what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as bar_ops
from barwise.operators import features as feat
from barwise.operators import indicators as ind
from barwise.operators import model as mdl
from barwise.operators import monitoring as mon
from barwise.operators import predictions as pred
from barwise.operators import trading as trd
from barwise.plans import inputs
from barwise.sources.tables import read_table

# --- bars ------------------------------------------------------------------------------------------


def vendor_bars_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every vendor A delivery into the keyed current-bars table and return the table.

    ``table`` defaults to a fresh folder below the session's work folder; an
    existing table is merged into (a rerun with the same deliveries changes nothing).
    """
    from barwise.sources.sinks import new_run_dir
    from barwise.streaming.bars import BAR_COLUMNS, read_bars, upsert_bars

    root = table or new_run_dir(spark, "bars")
    rows = inputs.current_bars(spark, data_dir).select(*BAR_COLUMNS)
    upsert_bars(spark, rows, f"{root}/bars", new_run_dir(spark, "staged"))
    return read_bars(spark, root)


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values changed between deliveries."""
    return bar_ops.revision_audit(inputs.raw_vendor_a(spark, data_dir))


def vendor_b_bars_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor B bars in canonical form, one per symbol and UTC trading date."""
    return bar_ops.canonical_vendor_b(read_table(spark, data_dir, "vendor_b_bars"))


def vendor_close_reconciliation(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """Days where the two vendors' closes disagree beyond a relative tolerance."""
    b = bar_ops.canonical_vendor_b(read_table(spark, data_dir, "vendor_b_bars"))
    return bar_ops.close_reconciliation(inputs.current_bars(spark, data_dir), b, tol).select(
        "symbol", "date", "close_a", "close_b", "rel_diff"
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """History span and delivery counts per symbol, with its listing in the symbol dimension."""
    raw = inputs.raw_vendor_a(spark, data_dir)
    return bar_ops.symbol_coverage(raw, bar_ops.latest_bars(raw), read_table(spark, data_dir, "tickers"))


def backfill_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor B backfill requests of at most 1,001 days covering each listing period."""
    return bar_ops.backfill_ranges(read_table(spark, data_dir, "tickers"))


def vendor_indicators_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's indicator deliveries as one row per symbol and day."""
    return inputs.vendor_wide(spark, data_dir)


def bars_with_vendor_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars left-joined with the vendor's indicators of the same day."""
    return feat.bars_with_vendor_indicators(inputs.current_bars(spark, data_dir), inputs.vendor_wide(spark, data_dir))


def vendor_indicator_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the vendor's SMA/EMA and values computed from the bars."""
    return feat.vendor_indicator_check(inputs.vendor_wide(spark, data_dir), inputs.current_bars(spark, data_dir))


# --- indicators and labels ---------------------------------------------------------------------------


def _bar_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.current_bars(spark, data_dir).select("symbol", "date", "close")


def sma_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bar simple moving average of every current bar's close."""
    return _bar_closes(spark, data_dir).withColumn("sma", ind.sma())


def ema_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bar exponential moving average of every current bar's close, seeded by the first close."""
    return ind.with_recursive_indicators(_bar_closes(spark, data_dir), which=("ema",))


def dema_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double exponential moving average (span 10) of every current bar's close."""
    return ind.with_recursive_indicators(_bar_closes(spark, data_dir), which=("dema",))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-period Wilder RSI of every current bar's close."""
    return ind.with_recursive_indicators(_bar_closes(spark, data_dir), which=("rsi",))


def up_day_ratio_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rising days in the fourteen-bar window ending at every current bar."""
    return _bar_closes(spark, data_dir).withColumn("up_day_ratio", ind.up_day_ratio())


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close and date of each symbol's next bar: the training label."""
    return _bar_closes(spark, data_dir).select(
        "symbol", "date", "close", ind.next_value("date").alias("next_date"), ind.next_value("close").alias("next_close")
    )


def daily_change_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday change, direction and advice of every current bar."""
    return feat.daily_change_labels(inputs.current_bars(spark, data_dir)).select(
        "symbol", "date", "change", "direction", "advice"
    )


# --- gate ---------------------------------------------------------------------------------------------


def newest_bar_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and zero checks of each symbol's newest bar and the publish verdict."""

    from barwise.operators.quality import newest_bar_gate as gate

    return gate(inputs.current_bars(spark, data_dir))


def newest_bar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: newest bar, its ten-bar average, advice and publish verdict (one window pass)."""
    from barwise.operators.quality import with_gate

    bars = feat.daily_change_labels(inputs.current_bars(spark, data_dir)).withColumn("sma", ind.sma())
    gated = with_gate(bars)
    newest = F.col("date") == F.max("date").over(ind.Window.partitionBy("symbol"))
    return gated.withColumn("_newest", newest).where("_newest").select("symbol", "date", "close", "sma", "advice", "accepted")


# --- features and model inputs -------------------------------------------------------------------------


def missing_value_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows: missing inputs as 0, rows without a next close dropped."""
    joined = feat.bars_with_vendor_indicators(inputs.current_bars(spark, data_dir), inputs.vendor_wide(spark, data_dir))
    labelled = joined.withColumn("next_close", ind.next_value("close")).withColumn(
        "change", F.col("close") - F.col("open")
    )
    return mdl.apply_missing_policy(labelled).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "rsi", "sma", "ema", "dema", "change", "next_close"
    )


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.labelled_features(spark, data_dir).withColumn("split", mdl.chronological_split())


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split of each symbol's labelled feature rows by date."""
    return _split_rows(spark, data_dir).select("symbol", "date", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 70/10/20 split of labelled feature rows from a hash of (seed, symbol, date)."""
    return inputs.labelled_features(spark, data_dir).select("symbol", "date", mdl.random_split(seed).alias("split"))


CUTOFF = dt.date(2023, 12, 31)


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """History up to 2023-12-31 and the later holdout of each symbol's feature rows."""
    return mdl.cutoff_split(inputs.published_features(spark, data_dir), CUTOFF).select(
        "symbol", "date", "side", "next_close"
    )


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model inputs standardised per symbol with its training rows' statistics."""
    scaled = mdl.standardize(_split_rows(spark, data_dir))
    return scaled.select("symbol", "date", "split", *mdl.MODEL_INPUTS, "next_close")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday and day of year of each feature row."""
    return mdl.date_features(inputs.published_features(spark, data_dir).select("symbol", "date")).select(
        "symbol", "date", *[F.col(c).cast("int").alias(c) for c in mdl.DATE_INPUTS]
    )


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the ten-bar-average and today's-close forecasters per symbol and split."""
    from barwise.plans.training import record_stand_in_metrics

    return record_stand_in_metrics(spark, data_dir, _split_rows(spark, data_dir))


# --- prediction logs ---------------------------------------------------------------------------------


def parse_log_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct prediction-log file name split into stock, model and team."""
    return pred.log_names(inputs.prediction_log(spark, data_dir))


def company_symbol_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log file's company token resolved to its trading symbol."""
    return pred.company_symbol_lookup(inputs.prediction_log(spark, data_dir), read_table(spark, data_dir, "tickers"))


def prediction_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per identity and scored date, the latest run winning."""
    return inputs.deduped_log(spark, data_dir, keep=("run_ts", "close", "prediction", "signal")).select(
        "stock", "model", "team", "date", "run_ts", "close", "prediction", "signal", "copies"
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction paired with the next logged close of its log."""
    deduped = inputs.deduped_log(spark, data_dir, keep=("run_ts", "close", "prediction", "signal"))
    return pred.align(deduped).select(
        "stock", "model", "team", "date", "target", "prev_date", "prediction", F.col("gap_days").cast("int")
    )


def read_team_prediction_logs(spark: SparkSession, data_dir: str, team: str = "blue") -> DataFrame:
    """Every log row of one team, matched in the file name ignoring case."""
    return pred.team_log_rows(inputs.prediction_log(spark, data_dir), team)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest numeric prediction per team and symbol."""
    return pred.latest_predictions(
        inputs.deduped_log(spark, data_dir, keep=("run_ts", "prediction", "signal")), read_table(spark, data_dir, "tickers")
    )


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest normalised buy, sell or hold signal per team and symbol."""
    return pred.latest_signals(
        inputs.deduped_log(spark, data_dir, keep=("run_ts", "prediction", "signal")), read_table(spark, data_dir, "tickers")
    )


def stale_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs whose newest scored date lags behind their symbol's newest bar."""
    return pred.stale_logs(
        inputs.deduped_log(spark, data_dir, keep=("run_ts", "prediction", "signal")),
        read_table(spark, data_dir, "tickers"),
        inputs.current_bars(spark, data_dir).select("symbol", "date"),
    )


def export_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each team's latest predictions as CSV and a JSON object; return the JSON per team."""

    from barwise.plans.trading_job import run_export

    return run_export(spark, data_dir)


# --- monitoring ------------------------------------------------------------------------------------------


def error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per log and calendar month of the target date."""
    return mon.error_by_month(inputs.aligned_pairs(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of each log's forecast errors."""
    return mon.error_histogram(inputs.aligned_pairs(spark, data_dir))


def error_extremes_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features behind the lowest 5%, middle and highest 5% of each log's errors."""
    return mon.error_extremes_profile(inputs.aligned_pairs(spark, data_dir))


def _profiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun-collapsed log rows with every column of the winning row."""
    return inputs.deduped_log(spark, data_dir)


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of each log's numeric columns."""
    return mon.column_profile(_profiled_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of each pair of numeric log columns, per log."""
    return mon.feature_correlations(_profiled_rows(spark, data_dir))


def log_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift between the earlier and later half of each log."""
    return mon.data_drift(_profiled_rows(spark, data_dir))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of target and prediction between the halves of each aligned log."""
    return mon.target_drift(inputs.aligned_pairs(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's models ranked by pooled forecast error."""
    return mon.model_leaderboard(inputs.aligned_pairs(spark, data_dir))


def direction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each log's predictions got the direction of the next close right."""
    return mon.direction_hit_rate(inputs.aligned_pairs(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each log's absolute error."""
    return mon.approx_error_quantiles(inputs.aligned_pairs(spark, data_dir))


def approx_bar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct closes and close quartiles per symbol."""
    return mon.approx_bar_profile(inputs.current_bars(spark, data_dir))


# --- trading --------------------------------------------------------------------------------------------


def latest_close_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest usable close per symbol among its five newest bars."""
    return trd.latest_close_asof(inputs.current_bars(spark, data_dir))


def _signals(spark: SparkSession, data_dir: str, threshold: float = trd.DEFAULT_THRESHOLD) -> DataFrame:
    return trd.return_signals(latest_predictions(spark, data_dir), latest_close_asof(spark, data_dir), threshold)


def return_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected return of each team's latest prediction against the latest close, classed."""
    return _signals(spark, data_dir)


def best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, the largest expected gain and the most negative expected loss."""
    return trd.best_and_worst(_signals(spark, data_dir)).drop("best_close")


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trd.account_positions(read_table(spark, data_dir, "holdings"), _accounts(spark, data_dir))


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net position per account and symbol from the broker snapshot."""
    return _positions(spark, data_dir)


def position_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole shares of its team's best gain each account could buy with all its cash."""
    best = trd.best_and_worst(_signals(spark, data_dir))
    return trd.position_sizing(_accounts(spark, data_dir), best)


def loss_exits(spark: SparkSession, data_dir: str, rule: str = "first") -> DataFrame:
    """Loss-exit sells per account (the first held loss by default)."""
    return trd.loss_exits(_accounts(spark, data_dir), _positions(spark, data_dir), _signals(spark, data_dir), rule)


def rotation_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation sells of rebalancing accounts."""
    return trd.rotation_sells(_accounts(spark, data_dir), _positions(spark, data_dir), _signals(spark, data_dir))


def plan_orders_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trading job in regression mode and return the written order plan."""

    from barwise.plans.trading_job import run_trading

    return run_trading(spark, data_dir, mode="regression")


def plan_orders_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trading job in classification mode and return the written order plan."""

    from barwise.plans.trading_job import run_trading

    return run_trading(spark, data_dir, mode="classification")


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's holdings at the latest usable close plus its cash."""
    return trd.portfolio_valuation(_accounts(spark, data_dir), _positions(spark, data_dir), latest_close_asof(spark, data_dir))


def team_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and symbol, the total held quantity and its value."""
    return trd.team_exposure(_accounts(spark, data_dir), _positions(spark, data_dir), latest_close_asof(spark, data_dir))


# --- jobs: feature build, training, scoring ---------------------------------------------------------


def feature_table_fingerprint(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fingerprint each published symbol's feature rows and store them, stamped, beside earlier versions."""
    from barwise.sources.sinks import work_dir

    path = store or f"{work_dir(spark)}/fingerprints"
    stamp = F.current_timestamp()
    fps = feat.fingerprint(inputs.published_features(spark, data_dir)).withColumn("built_at", stamp)
    version = F.date_format("built_at", "yyyyMMddHHmmssSSSSSS")
    fps = fps.withColumn("version", version)
    fps.write.mode("append").partitionBy("version").parquet(path)
    newest = spark.read.parquet(path).agg(F.max("version").alias("v"))
    return spark.read.parquet(path).join(newest, F.col("version") == F.col("v")).select("symbol", "n_rows", "fingerprint")


def train_next_close_model(spark: SparkSession, data_dir: str, model: str = "ridge", team: str = "blue") -> DataFrame:
    """Train, evaluate and record one model per symbol; return the per-split errors."""

    from barwise.plans.training import run_training

    return run_training(spark, data_dir, model=model, team=team)["metrics"]


def record_training_run(spark: SparkSession, data_dir: str, model: str = "ridge", team: str = "blue") -> DataFrame:
    """Train one model per symbol and return the recorded runs."""

    from barwise.plans.training import run_training

    return run_training(spark, data_dir, model=model, team=team)["runs"]


def train_pooled_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the pooled linear model; return its error per split."""

    from barwise.plans.training import run_pooled_training

    return run_pooled_training(spark, data_dir, kind="linear")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save pooled boosted trees; return their error per split."""

    from barwise.plans.training import run_pooled_training

    return run_pooled_training(spark, data_dir, kind="gbt")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol error of models trained on history, measured on the later holdout."""

    from barwise.plans.training import holdout_evaluation as evaluate

    return evaluate(inputs.published_features(spark, data_dir), CUTOFF)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published feature row scored by the saved pooled model."""

    from barwise.plans.training import batch_score as score

    return score(spark, data_dir).select("symbol", "date", "close", "prediction")


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """sma, ema, dema and rsi of every current bar, computed from the bars in one pass per symbol.

    The batch rebuild of what the streaming refresh maintains incrementally;
    run it after late bars have been merged, since a stream cannot rewrite history.
    """
    return feat.indicator_series(_bar_closes(spark, data_dir)).select("symbol", "date", "close", "sma", "ema", "dema", "rsi")


def order_plan_cash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash before and after each account's regression-mode plan; cash_after never drops below 0 when cash starts at or above 0."""
    from barwise.plans.trading_job import plan_orders

    plan = plan_orders(spark, data_dir, mode="regression")
    return trd.plan_cash_audit(_accounts(spark, data_dir), _positions(spark, data_dir), plan, latest_close_asof(spark, data_dir))
