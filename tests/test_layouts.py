"""File layouts: feature files round-trip, vendor downloads and logs map to the canonical tables."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from barwise.operators import features as feat
from barwise.operators import series
from barwise.plans import inputs
from barwise.sources import layouts
from barwise.sources.sinks import put_files


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_feature_files_are_named_by_symbol_and_replaced_alone(spark, small_dir):
    few = inputs.published_features(spark, small_dir).limit(4)
    symbols = ["BRK.B", "A/B", "x y", "50%2F", "a+b", "a:b", "..", "007", "Ü日本", "a=b\\#?"]
    rows = few.crossJoin(spark.createDataFrame([(s,) for s in symbols], "s string")).withColumn("symbol", F.col("s")).drop("s").persist()
    folder = tempfile.mkdtemp(prefix="barwise-featcsv-")
    layouts.write_feature_files(spark, rows, folder)
    names = {f for f in os.listdir(folder) if not f.startswith(".")}
    assert {"data_BRK.B.csv", "data_007.csv", "data_a+b.csv"} < names and len(names) == len(symbols)
    assert rows.exceptAll(layouts.read_symbol_files(spark, folder).select(*rows.columns)).isEmpty()
    layouts.write_feature_files(spark, rows.where("symbol = '007'").limit(1), folder)
    counts = dict(layouts.read_symbol_files(spark, folder).groupBy("symbol").count().collect())
    assert counts == {s: 1 if s == "007" else 4 for s in symbols}
    with open(f"{folder}/data_007.csv", encoding="utf-8") as file:
        assert file.readline().strip() == ",".join(name for name, _ in layouts.FEATURE_FILE)


def test_new_files_take_less_time_than_replacements_one_by_one(spark):
    staged, target = tempfile.mkdtemp(prefix="barwise-staged-"), tempfile.mkdtemp(prefix="barwise-put-")
    for i in range(200):
        os.mkdir(f"{staged}/file={i}")
        _write(f"{staged}/file={i}/part.csv", str(i))
    start = time.perf_counter()
    put_files(spark, staged, target, lambda token: f"{token}.csv")
    each = (time.perf_counter() - start) / 200
    for i in range(200):
        with open(f"{target}/{i}.csv") as file:
            assert file.read() == str(i)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    context = fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    start = time.perf_counter()
    for i in range(10):
        context.rename(fs.Path(f"{target}/{i}.csv"), fs.Path(f"{target}/{i + 1}.csv"), options)
    assert each < (time.perf_counter() - start) / 10 / 2


def test_company_file_names_resolve_to_symbols(spark):
    folder = tempfile.mkdtemp(prefix="barwise-companies-")
    header = ",".join(name for name, _ in layouts.FEATURE_FILE)
    # Made-up rows in the feature-file layout.
    row = "2024-01-02,10,11,9,10.5,1000,55,10.2,10.1,10.3,0.5,gestiegen,kaufen,10.7,10.7"
    _write(os.path.join(folder, "data_Acme.csv"), f"{header}\n{row}\n")
    _write(os.path.join(folder, "data_ZZZ.csv"), f"{header}\n{row}\n")
    tickers = spark.createDataFrame(
        [("ACM", "Acme", True), ("ACM2", "Acme", False)], "symbol string, company string, primary_listing boolean"
    )
    got = {r["symbol"]: r for r in layouts.read_feature_files(spark, folder, tickers).collect()}
    assert set(got) == {"ACM", "ZZZ"}
    assert got["ACM"]["direction"] == "up" and got["ACM"]["advice"] == "buy" and got["ACM"]["next_close"] == 10.7
    assert got["ACM"]["date"] == dt.date(2024, 1, 2)


def test_wrong_header_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="barwise-badheader-")
    _write(os.path.join(folder, "data_X.csv"), "Datum,Schluss\n2024-01-02,1\n")
    with pytest.raises(Exception):
        layouts.read_feature_files(spark, folder, spark.createDataFrame([], "symbol string, company string, primary_listing boolean")).collect()


def test_vendor_downloads(spark):
    folder = tempfile.mkdtemp(prefix="barwise-vendor-")
    # Made-up downloads, newest first as the vendor sends them.
    _write(os.path.join(folder, "ACM.csv"), "date,1. open,2. high,3. low,4. close,5. volume\n2024-01-03,2,3,1,2.5,100\n2024-01-02,1,2,0.5,1.5,90\n")
    bars = layouts.read_vendor_a_bar_files(spark, folder)
    from barwise.operators.bars import latest_bars

    merged = {r["date"]: r["close"] for r in latest_bars(bars).collect()}
    assert merged == {dt.date(2024, 1, 2): 1.5, dt.date(2024, 1, 3): 2.5}
    ind = tempfile.mkdtemp(prefix="barwise-ind-")
    _write(os.path.join(ind, "ACM_RSI.csv"), "date,RSI\n2024-01-03,55.5\n")
    wide = feat.vendor_indicators_wide(layouts.read_vendor_indicator_files(spark, ind, "RSI")).first()
    assert (wide["symbol"], wide["rsi"]) == ("ACM", 55.5)
    vb = tempfile.mkdtemp(prefix="barwise-vb-")
    _write(os.path.join(vb, "ACM.csv"), "timestamp,close,high,low,trade_count,open,volume,vwap\n2024-01-03T05:00:00Z,2.5,3,1,7,2,100,2.2\n")
    row = layouts.read_vendor_b_bar_files(spark, vb).first()
    assert (row["symbol"], row["trade_count"], row["open"]) == ("ACM", 7, 2.0)


def test_prediction_log_files_filter_team_by_name(spark):
    folder = tempfile.mkdtemp(prefix="barwise-logs-")
    header = ",".join([name for name, _ in layouts.FEATURE_FILE] + [layouts.PREDICTION_COLUMN])
    row = "2024-01-02,10,11,9,10.5,1000,55,10.2,10.1,10.3,0.5,gestiegen,kaufen,,,10.9"
    _write(os.path.join(folder, "Predictions_Acme_ridge_Blue.csv"), f"{header}\n{row}\n")
    _write(os.path.join(folder, "Predictions_Acme_ridge_red.csv"), f"{header}\n{row}\n")
    rows = layouts.read_prediction_log_files(spark, folder, team="blue").collect()
    assert [r["source_file"] for r in rows] == ["Predictions_Acme_ridge_Blue.csv"]
    assert rows[0]["prediction"] == 10.9 and rows[0]["direction"] == "gestiegen" and rows[0]["date"] == "2024-01-02"


def test_require_history_and_union(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), ("y", 1)], "k string, v int")
    b = spark.createDataFrame([("z",)], "k string")
    assert {r["k"] for r in series.require_history(a, ["k"], 2).collect()} == {"x"}
    assert series.union_chunks(a, b).where(F.col("v").isNull()).count() == 1


def test_answers_of_log_files_are_prices_or_labels(spark):
    folder = tempfile.mkdtemp(prefix="barwise-answers-")
    header = ",".join([name for name, _ in layouts.FEATURE_FILE] + [layouts.PREDICTION_COLUMN])
    # Made-up rows in the log-file layout.
    row = "2024-01-02,10,11,9,10.5,1000,55,10.2,10.1,10.3,0.5,gestiegen,kaufen,,"
    _write(os.path.join(folder, "Predictions_Acme_signal_v1_blue.csv"), f"{header}\n{row},Kaufen\n{row},12.5\n")
    got = layouts.read_prediction_log_files(spark, folder).collect()
    assert {(r["prediction"], r["signal"]) for r in got} == {(None, "buy"), (12.5, None)}
