"""Declared schemas of the landed tables and of the tables the jobs write.

Every reader binds one of these instead of inferring types, so a vendor
that changes a column type fails the read instead of silently changing
results downstream.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TICKERS = _struct(
    ("symbol", StringType()),
    ("company", StringType()),
    ("legal_name", StringType()),
    ("exchange", StringType()),
    ("currency", StringType()),
    ("sector", StringType()),
    ("primary_listing", BooleanType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

# Vendor A bar deliveries: one symbol's contiguous window per fetch, newest first.
VENDOR_A_BARS = _struct(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("symbol", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
)

# Vendor B bars, in the vendor's own column order.
VENDOR_B_BARS = _struct(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("trade_count", LongType()),
    ("open", DoubleType()),
    ("volume", DoubleType()),
    ("vwap", DoubleType()),
)

# Vendor A's precomputed indicator series in long form.
VENDOR_INDICATORS = _struct(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("symbol", StringType()),
    ("date", StringType()),
    ("indicator", StringType()),
    ("value", DoubleType()),
)

PREDICTION_LOG = _struct(
    ("source_file", StringType()),
    ("run_ts", TimestampType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("rsi", DoubleType()),
    ("sma", DoubleType()),
    ("ema", DoubleType()),
    ("dema", DoubleType()),
    ("change", DoubleType()),
    ("direction", StringType()),
    ("advice", StringType()),
    ("next_close", DoubleType()),
    ("prediction", DoubleType()),
    ("signal", StringType()),
)

# Exchanged prediction-log files, one row per line; the cells are text under the files' own headings.
LOG_FILES = _struct(
    *[
        (c, StringType())
        for c in (
            "source_file", "Datum", "Eroeffnung", "Tageshoch", "Tagestief", "Schluss", "Umsatz", "RSI", "SMA", "EMA", "DEMA",
            "Differenz", "Status", "Empfehlung", "Schluss_predictions",
        )
    ]
)

ACCOUNTS = _struct(
    ("account_id", StringType()),
    ("team", StringType()),
    ("cash", MONEY),
    ("buying_power", MONEY),
    ("equity", MONEY),
    ("last_equity", MONEY),
    ("currency", StringType()),
    ("status", StringType()),
    ("updated_at", TimestampType()),
)

HOLDINGS = _struct(
    ("account_id", StringType()),
    ("symbol", StringType()),
    ("qty", MONEY),
    ("side", StringType()),
    ("avg_entry_price", DoubleType()),
    ("as_of", TimestampType()),
)

LANDED = {
    "tickers": TICKERS,
    "vendor_a_bars": VENDOR_A_BARS,
    "vendor_b_bars": VENDOR_B_BARS,
    "vendor_indicators": VENDOR_INDICATORS,
    "prediction_log": PREDICTION_LOG,
    "log_files": LOG_FILES,
    "accounts": ACCOUNTS,
    "holdings": HOLDINGS,
}

# Tables the jobs write.
ORDER_PLAN = _struct(
    ("account_id", StringType()),
    ("seq", IntegerType()),
    ("symbol", StringType()),
    ("side", StringType()),
    ("qty", MONEY),
    ("type", StringType()),
    ("time_in_force", StringType()),
)

RUNS = _struct(
    ("run_id", StringType()),
    ("run_name", StringType()),
    ("symbol", StringType()),
    ("stock", StringType()),
    ("model", StringType()),
    ("team", StringType()),
    ("data_name", StringType()),
    ("n_train_rows", LongType()),
    ("run_ts", TimestampType()),
)

RUN_METRICS = _struct(
    ("run_id", StringType()),
    ("symbol", StringType()),
    ("model", StringType()),
    ("split", StringType()),
    ("metric", StringType()),
    ("step", IntegerType()),
    ("value", DoubleType()),
)

# The ten numeric model inputs of a feature row, in the order the model config lists them.
MODEL_INPUTS = ("open", "high", "low", "volume", "rsi", "sma", "ema", "dema", "close", "change")

# Numeric columns of a prediction log that the data-quality reports profile.
LOG_NUMERIC_COLUMNS = (
    "open", "high", "low", "close", "volume", "rsi", "sma", "ema", "dema", "change", "prediction",
)
LOG_LABEL_COLUMNS = ("direction", "advice")

# Published feature tables (partitioned by symbol when written).
FEATURES = _struct(
    ("symbol", StringType()),
    ("date", DateType()),
    *[(c, DoubleType()) for c in ("open", "high", "low", "close", "volume", "rsi", "sma", "ema", "dema", "change")],
    ("direction", StringType()),
    ("advice", StringType()),
    ("next_close", DoubleType()),
)
VENDOR_B_FEATURES = _struct(
    ("symbol", StringType()),
    ("date", DateType()),
    *[(c, DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    ("trade_count", LongType()),
    *[(c, DoubleType()) for c in ("vwap", "sma", "ema", "dema", "up_day_ratio", "change")],
    ("direction", StringType()),
    ("advice", StringType()),
    ("next_close", DoubleType()),
)
# Forecast error report per log identity (partitioned by team, model and stock when written).
REPORT = _struct(
    ("stock", StringType()),
    ("model", StringType()),
    ("team", StringType()),
    ("n_pairs", LongType()),
    *[(c, DoubleType()) for c in ("mean_error", "error_std", "mae", "mse", "rmse", "mape", "max_abs_error", "r2")],
)
