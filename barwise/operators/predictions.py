"""Prediction logs: identities, reruns, alignment with outcomes and the latest forecast per symbol.

A log's identity is (stock, model, team) from its file name. Reruns give a
second row for the same identity and date; the latest run wins. A log holds
at most a few rows per trading day, so per-identity windows are bounded; the
log is shuffled once by identity, and the rerun collapse and the alignment
windows reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import iso_date, normalize_signal, parse_log_name

IDENTITY = ("stock", "model", "team")


def with_identity(log: DataFrame) -> DataFrame:
    """Add stock, model and team parsed from ``source_file``."""
    parsed = parse_log_name("source_file")
    return log.withColumn("_id", parsed).select("*", "_id.stock", "_id.model", "_id.team").drop("_id")


def log_names(log: DataFrame) -> DataFrame:
    """Every distinct log file name split into stock, model and team, with its row count."""
    counts = log.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return with_identity(counts).select("source_file", "stock", "model", "team", "n_rows")


def dedup_log(log: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (stock, model, team, date), the latest run winning; ``copies`` counts the reruns.

    Rows whose date is not a ``yyyy-MM-dd`` date are dropped. Files that differ
    only in the case of the team token merge. ``keep`` lists the log columns
    to carry from the winning row (all of them by default).
    """
    rows = with_identity(log).withColumn("date", iso_date("date")).where(F.col("date").isNotNull())
    carried = [c for c in (keep or log.columns) if c not in ("date",)]
    # Co-locate each log once; the collapse and later per-log windows reuse this partitioning
    # (a log holds a few rows per trading day, so a log is a bounded group).
    rows = rows.repartition(*IDENTITY)
    same_key = Window.partitionBy(*IDENTITY, "date")
    order = [F.col(c).desc_nulls_last() for c in ("run_ts", "prediction", "signal")]
    # Remaining columns only break exact ties, so the winner never depends on input order.
    order += [F.col(c).desc_nulls_last() for c in carried if c not in ("run_ts", "prediction", "signal")]
    ranked = rows.select(
        *IDENTITY,
        "date",
        *carried,
        F.row_number().over(same_key.orderBy(*order)).alias("_rn"),
        F.count(F.lit(1)).over(same_key).alias("copies"),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def align(deduped: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pair each logged prediction with the close of the log's next logged date.

    Every row except a log's first becomes one pair: ``target`` is its close,
    ``prediction`` and ``prev_date`` come from the previous logged row, and
    ``gap_days`` counts the calendar days between. Columns in ``carry`` are
    taken from the previous row under a ``prev_`` prefix.
    """
    w = Window.partitionBy(*IDENTITY).orderBy("date")
    prev = {c: F.lag(c).over(w) for c in ("date", "prediction", "close", *carry)}
    return (
        deduped.select(
            *IDENTITY,
            "date",
            F.col("close").alias("target"),
            prev["date"].alias("prev_date"),
            prev["prediction"].alias("prediction"),
            prev["close"].alias("prev_close"),
            *[prev[c].alias(f"prev_{c}") for c in carry],
        )
        .where(F.col("prev_date").isNotNull())
        .withColumn("gap_days", F.datediff("date", "prev_date"))
    )


def scored_pairs(aligned: DataFrame) -> DataFrame:
    """Aligned pairs with a prediction, and their error ``prediction - target``."""
    return aligned.where(F.col("prediction").isNotNull()).withColumn("error", F.col("prediction") - F.col("target"))


def company_symbols(tickers: DataFrame) -> DataFrame:
    """Company to trading symbol: the primary listing wins, then the smaller symbol."""
    pick = F.min(F.struct((~F.col("primary_listing")).alias("secondary"), F.col("symbol")))
    return tickers.groupBy("company").agg(pick.alias("p"), F.count(F.lit(1)).alias("n_symbols")).select(
        "company", F.col("p.symbol").alias("symbol"), "n_symbols"
    )


def company_symbol_lookup(log: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each distinct stock token of the log files resolved to its symbol; null when unmatched."""
    stocks = log_names(log).select("stock").where(F.col("stock").isNotNull()).distinct()
    mapping = company_symbols(tickers)
    return stocks.join(mapping, stocks.stock == mapping.company, "left").select(
        "stock",
        "symbol",
        F.coalesce("n_symbols", F.lit(0)).cast("long").alias("n_symbols"),
        F.col("symbol").isNotNull().alias("matched"),
    )


def with_symbol(deduped: DataFrame, tickers: DataFrame) -> DataFrame:
    """Resolve each log row's stock to a symbol; rows of unmatched stocks are dropped."""
    mapping = company_symbols(tickers).select(F.col("company").alias("stock"), "symbol")
    return deduped.join(mapping, "stock")


def _latest_per_team_symbol(rows: DataFrame, value: str) -> DataFrame:
    # Newest date, then the latest run (null oldest), then the larger model name.
    pick = F.max(F.struct("date", "run_ts", "model", value))
    return rows.groupBy("team", "symbol").agg(pick.alias("p")).select(
        "team", "symbol", F.col("p.date").alias("date"), F.col("p.model").alias("model"), F.col(f"p.{value}").alias(value)
    )


def latest_predictions(deduped: DataFrame, tickers: DataFrame) -> DataFrame:
    """Latest numeric prediction per (team, symbol) across all of the team's logs and models."""
    rows = with_symbol(deduped.where(F.col("team").isNotNull() & F.col("prediction").isNotNull()), tickers)
    return _latest_per_team_symbol(rows, "prediction")


def latest_signals(deduped: DataFrame, tickers: DataFrame) -> DataFrame:
    """Latest buy, sell or hold signal per (team, symbol), labels normalised."""
    rows = deduped.where(F.col("team").isNotNull()).withColumn("signal", normalize_signal("signal"))
    rows = with_symbol(rows.where(F.col("signal").isNotNull()), tickers)
    return _latest_per_team_symbol(rows, "signal")


def stale_logs(deduped: DataFrame, tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Logs whose newest prediction lags behind their symbol's newest bar.

    ``bars_missed`` counts the symbol's bars after the log's last date. Logs
    and bars of one symbol meet in one ordered pass over the symbol (no
    pairing of every log with every bar): a running count of bars up to each
    log's last date.
    """
    logs = with_symbol(deduped, tickers).groupBy(*IDENTITY, "symbol").agg(F.max("date").alias("last_logged"))
    events = logs.select(
        "symbol", F.col("last_logged").alias("at"), F.lit(1).alias("kind"), *IDENTITY
    ).unionByName(
        bars.select(
            "symbol", F.col("date").alias("at"), F.lit(0).alias("kind"),
            *[F.lit(None).cast("string").alias(c) for c in IDENTITY],
        )
    )
    by_symbol = Window.partitionBy("symbol")
    running = by_symbol.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    is_bar = (F.col("kind") == 0).cast("long")
    counted = events.select(
        "*",
        F.sum(is_bar).over(running).alias("bars_upto"),
        F.sum(is_bar).over(by_symbol).alias("n_bars"),
        F.max(F.when(F.col("kind") == 0, F.col("at"))).over(by_symbol).alias("last_bar"),
    )
    return counted.where(F.col("kind") == 1).select(
        *IDENTITY,
        "symbol",
        F.col("at").alias("last_logged"),
        "last_bar",
        (F.col("n_bars") - F.col("bars_upto")).alias("bars_missed"),
    ).withColumn("stale", F.col("bars_missed") > 0)


def team_log_rows(log: DataFrame, team: str) -> DataFrame:
    """Every row of the logs whose file name contains ``team``, ignoring case, repeats kept."""
    return log.where(F.lower("source_file").contains(team.lower())).select(
        "source_file", iso_date("date").alias("date"), "run_ts", "close", "prediction", "signal"
    )
