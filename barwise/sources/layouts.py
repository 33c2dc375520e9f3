"""CSV file layouts of the daily file exchange, read into and written from the canonical tables.

The daily jobs exchange headered CSV files: per-company feature files with
German column names, prediction logs (the feature columns plus the model's
``Schluss_predictions``), vendor A bar and indicator downloads, and vendor B
bars in the vendor's column order. Readers bind one declared schema per
layout and let Spark check each file's header against it
(``enforceSchema=False``), because the layouts order their columns
differently; then they rename to the canonical English columns. Identity
that lived in file names (company, symbol, log) comes from
``_metadata.file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barwise.functions import iso_date, nan_to_null, normalize_signal
from barwise.operators.series import sort_series
from barwise.sources.sinks import new_run_dir, put_files

# Feature-file columns as the pipeline names them, in file order, with the canonical name of each.
FEATURE_FILE = [
    ("Datum", "date"),
    ("Eroeffnung", "open"),
    ("Tageshoch", "high"),
    ("Tagestief", "low"),
    ("Schluss", "close"),
    ("Umsatz", "volume"),
    ("RSI", "rsi"),
    ("SMA", "sma"),
    ("EMA", "ema"),
    ("DEMA", "dema"),
    ("Differenz", "change"),
    ("Status", "direction"),
    ("Empfehlung", "advice"),
    ("Schlusskurs naechster Tag", "next_close"),
    ("Schluss naechster Tag", "next_close"),
]
# The manually built feature file has a single label column with this name.
MANUAL_LABEL = "Schlusskurs nächster Tag"
# Second-vendor feature files, in file order.
VENDOR_B_FEATURE_FILE = [
    ("Datum", "date"),
    ("Schluss", "close"),
    ("Tageshoch", "high"),
    ("Tagestief", "low"),
    ("Handelsanzahl", "trade_count"),
    ("Eroeffnung", "open"),
    ("Umsatz", "volume"),
    ("VWAP", "vwap"),
    ("RSI", "up_day_ratio"),
    ("EMA", "ema"),
    ("SMA", "sma"),
    ("DEMA", "dema"),
    ("Differenz", "change"),
    ("Status", "direction"),
    ("Empfehlung", "advice"),
    ("Schluss naechster Tag", "next_close"),
]
# The model's response column appended to each prediction-log row.
PREDICTION_COLUMN = "Schluss_predictions"
# Labels as the files write them, and ours.
FILE_LABELS = {"gestiegen": "up", "gefallen": "down", "kaufen": "buy", "verkaufen": "sell"}
# Vendor A daily bar download: the vendor's column names and ours.
VENDOR_A_BAR_FILE = [
    ("date", "date"),
    ("1. open", "open"),
    ("2. high", "high"),
    ("3. low", "low"),
    ("4. close", "close"),
    ("5. volume", "volume"),
]
# Vendor B bar download, in the vendor's column order.
VENDOR_B_BAR_FILE = ["timestamp", "close", "high", "low", "trade_count", "open", "volume", "vwap"]

_TYPES = {"trade_count": LongType(), "date": StringType(), "direction": StringType(), "advice": StringType(), "answer": StringType()}


def _file_schema(layout: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(name, StringType(), True) for name, _ in layout])


def _decoded(name: Column) -> Column:
    """Text with ``%XX`` turned back into bytes. A plus sign stays one."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("_file", _decoded(F.col("_metadata.file_name")))  # Spark gives it as in a URL
    )


def _translate(c: Column) -> Column:
    out = None
    for file_label, ours in FILE_LABELS.items():
        out = F.when(c == file_label, F.lit(ours)) if out is None else out.when(c == file_label, F.lit(ours))
    return out.otherwise(c)


def _canonical(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Rename file columns to canonical names and types; duplicated label columns are merged."""
    values: dict[str, list[Column]] = {}
    for name, ours in layout:
        values.setdefault(ours, []).append(F.col(f"`{name}`"))
    cols = []
    for ours, sources in values.items():
        c = F.coalesce(*sources) if len(sources) > 1 else sources[0]
        if ours == "date":
            c = iso_date(F.substring(F.trim(c), 1, 10))
        elif ours in ("direction", "advice"):
            c = _translate(c)
        else:
            c = nan_to_null(c.cast(DoubleType())) if ours not in _TYPES else c.cast(_TYPES[ours])
        cols.append(c.alias(ours))
    # Files written partitioned by symbol carry it as a folder name.
    return df.select("_file", *[c for c in ("symbol",) if c in df.columns], *cols)


def stock_from_file(prefix: str = "data") -> Column:
    """The token after ``<prefix>_`` in a ``<prefix>_<token>.csv`` file name."""
    return F.regexp_extract(F.col("_file"), rf"^{prefix}_(.+)\.csv$", 1)


def with_symbol_from_token(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Resolve the file's token to a symbol: a company name maps to its primary symbol, else the token is one."""
    from barwise.operators.predictions import company_symbols

    if "symbol" in df.columns:
        return df.drop("_file")
    mapping = company_symbols(tickers).select(F.col("company").alias("_token"), F.col("symbol").alias("_mapped"))
    return (
        df.withColumn("_token", stock_from_file())
        .join(mapping, "_token", "left")
        .withColumn("symbol", F.coalesce("_mapped", "_token"))
        .drop("_token", "_mapped", "_file")
    )


def read_feature_files(spark: SparkSession, path: str, tickers: DataFrame, layout: str = "vendor_a") -> DataFrame:
    """Read ``data_<company or symbol>.csv`` feature files of one layout into canonical feature rows.

    ``layout`` is ``vendor_a`` (both label columns), ``manual`` (one label
    column) or ``vendor_b`` (second-vendor column order).
    """
    if layout == "vendor_a":
        cols = FEATURE_FILE
    elif layout == "manual":
        cols = FEATURE_FILE[:-2] + [(MANUAL_LABEL, "next_close")]
    elif layout == "vendor_b":
        cols = VENDOR_B_FEATURE_FILE
    else:
        raise ValueError(f"unknown feature-file layout: {layout!r}")
    rows = _canonical(_read(spark, path, _file_schema(cols)), cols)
    return with_symbol_from_token(rows, tickers)


def _file_token(symbol: Column) -> Column:
    """A symbol as part of a file name: bytes that a file system may refuse, or a path may misread, become ``%XX``."""
    kept = F.split(symbol, r"(?<=[^A-Za-z0-9._=+@^~-])|(?=[^A-Za-z0-9._=+@^~-])")
    coded = F.transform(kept, lambda c: F.when(c.rlike("^[A-Za-z0-9._=+@^~-]*$"), c).otherwise(F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "%$1")))
    return F.array_join(coded, "")


def write_feature_files(spark: SparkSession, features: DataFrame, path: str) -> None:
    """Write one file ``data_<symbol>.csv`` per symbol in the vendor A layout, its rows in date order.

    All files are written beside ``path`` first and then moved to their names at once, each replacing the symbol's
    earlier file; files of other symbols stay. Numbers keep every digit, and a null is an empty cell.
    """
    names = {v: k for k, v in FILE_LABELS.items()}
    label = lambda c: F.coalesce(*[F.when(F.col(c) == ours, F.lit(label)) for ours, label in names.items()], F.col(c))
    cells = {"date": F.date_format("date", "yyyy-MM-dd"), "direction": label("direction"), "advice": label("advice")}
    columns = [cells.get(ours, F.col(ours)).alias(name) for name, ours in FEATURE_FILE]
    staged = f"{new_run_dir(spark, 'feature_files')}/csv"
    rows = sort_series(features).select(_file_token(F.col("symbol")).alias("file"), *columns)
    rows.write.option("header", True).partitionBy("file").csv(staged)
    put_files(spark, staged, path, lambda token: f"data_{token}.csv")


def read_symbol_files(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows from ``data_<symbol>.csv`` files alone."""
    rows = _canonical(_read(spark, path, _file_schema(FEATURE_FILE)), FEATURE_FILE)
    return rows.withColumn("symbol", _decoded(stock_from_file())).drop("_file")


def read_prediction_log_files(spark: SparkSession, path: str, team: str | None = None) -> DataFrame:
    """Read ``Predictions_<stock>_<model>_<team>.csv`` logs into the prediction-log table layout.

    The answer column holds a price (``prediction``) or a buy, sell or hold label (``signal``).

    With ``team``, only files whose name contains it (ignoring case) are kept;
    the file name filter runs before any row is parsed.
    """
    cols = FEATURE_FILE + [(PREDICTION_COLUMN, "answer")]
    raw = _read(spark, path, _file_schema(cols))
    if team is not None:
        raw = raw.where(F.lower("_file").contains(team.lower()))
    rows = _canonical(raw, cols)
    log_label = {v: k for k, v in FILE_LABELS.items()}
    relabel = {
        c: F.coalesce(*[F.when(F.col(c) == ours, F.lit(file_label)) for ours, file_label in log_label.items()], F.col(c))
        for c in ("direction", "advice")
    }
    return rows.select(
        F.col("_file").alias("source_file"),
        F.lit(None).cast("timestamp").alias("run_ts"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "open", "high", "low", "close", "volume", "rsi", "sma", "ema", "dema", "change",
        relabel["direction"].alias("direction"),
        relabel["advice"].alias("advice"),
        "next_close",
        nan_to_null(F.col("answer").try_cast("double")).alias("prediction"),
        normalize_signal("answer").alias("signal"),
    )


def read_vendor_a_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Vendor A bar downloads named ``<symbol>.csv`` in the canonical vendor A bar layout.

    A download has no fetch id; the file's modification time stands in for
    ``fetched_at`` and a hash of the file name for ``fetch_id``.
    """
    raw = _read(spark, path, _file_schema(VENDOR_A_BAR_FILE))
    renamed = raw.select(
        F.regexp_extract("_file", r"^(.+)\.csv$", 1).alias("symbol"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.xxhash64("_file", F.col("_metadata.file_modification_time")).alias("fetch_id"),
        *[(F.col(f"`{name}`") if ours == "date" else F.col(f"`{name}`").cast(DoubleType())).alias(ours) for name, ours in VENDOR_A_BAR_FILE],
    )
    return renamed.select("fetch_id", "fetched_at", "symbol", "date", "open", "high", "low", "close", "volume")


def read_vendor_indicator_files(spark: SparkSession, path: str, indicator: str) -> DataFrame:
    """One indicator's downloads named ``<symbol>_<indicator>.csv`` (columns ``date`` and the indicator) in long form."""
    schema = StructType([StructField("date", StringType()), StructField(indicator, StringType())])
    raw = _read(spark, path, schema)
    return raw.select(
        F.xxhash64("_file", F.col("_metadata.file_modification_time")).alias("fetch_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.regexp_extract("_file", r"^(.+?)_[^_]+\.csv$", 1).alias("symbol"),
        "date",
        F.lit(indicator).alias("indicator"),
        F.col(indicator).cast(DoubleType()).alias("value"),
    )


def read_vendor_b_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Vendor B bar downloads named ``<symbol>.csv`` (vendor column order) as vendor B bar rows."""
    schema = StructType([StructField(c, StringType()) for c in VENDOR_B_BAR_FILE])
    raw = _read(spark, path, schema)
    typed = {c: F.col(c).cast(LongType() if c == "trade_count" else DoubleType()) for c in VENDOR_B_BAR_FILE[1:]}
    return raw.select(
        F.regexp_extract("_file", r"^(.+)\.csv$", 1).alias("symbol"),
        F.to_timestamp("timestamp").alias("timestamp"),
        *[typed[c].alias(c) for c in VENDOR_B_BAR_FILE[1:]],
    )


__all__ = [
    "read_feature_files",
    "read_prediction_log_files",
    "read_symbol_files",
    "read_vendor_a_bar_files",
    "read_vendor_b_bar_files",
    "read_vendor_indicator_files",
    "write_feature_files",
]
