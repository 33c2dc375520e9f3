"""Prediction-log names, rerun collapse, alignment and the error report on made-up logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.functions import parse_log_name
from barwise.operators import bars as bar_ops
from barwise.operators import monitoring as mon
from barwise.operators import predictions as pred
from barwise.schemas import PREDICTION_LOG


@pytest.mark.parametrize(
    "name, expected",
    [
        ("Predictions_Acme_deep_lstm_v2_blue.csv", ("Acme", "deep_lstm_v2", "blue")),
        ("Predictions_Acme_ridge_Blue.csv", ("Acme", "ridge", "blue")),
        ("Predictions_Acme_deep_lstm_2024-06-05_15-18-19.csv", ("Acme", "deep_lstm_2024-06-05_15-18-19", None)),
        ("Predictions_Acme_finalModel.csv", ("Acme", "finalModel", None)),
        ("Predictions_Acme.csv", ("Acme", None, None)),
        ("Predictions.csv", (None, None, None)),
    ],
)
def test_parse_log_name(spark, name, expected):
    row = spark.createDataFrame([(name,)], "f string").select(parse_log_name("f").alias("p")).first()["p"]
    assert (row["stock"], row["model"], row["team"]) == expected


def _log(spark, rows):
    """rows: (source_file, run_ts, date, close, prediction, signal); other columns filled."""
    full = []
    for f, ts, d, close, p, s in rows:
        full.append((f, ts, d, close, close, close, close, 1.0, 50.0, close, close, close, 0.0, "gestiegen", "kaufen", None, p, s))
    return spark.createDataFrame(full, PREDICTION_LOG)


FILE = "Predictions_Acme_ridge_blue.csv"


def test_worked_report(spark):
    rows = [
        (FILE, None, "2024-01-01", 100.0, 101.0, None),
        (FILE, None, "2024-01-02", 102.0, 103.0, None),
        (FILE, None, "2024-01-03", 101.0, 104.0, None),
        (FILE, None, "2024-01-04", 105.0, 106.0, None),
    ]
    deduped = pred.dedup_log(_log(spark, rows))
    aligned = pred.align(deduped).orderBy("date").collect()
    assert [(r["target"], r["prediction"]) for r in aligned] == [(102.0, 101.0), (101.0, 103.0), (105.0, 104.0)]
    report = mon.regression_metrics(pred.scored_pairs(pred.align(deduped))).first()
    assert report["n_pairs"] == 3
    assert report["mean_error"] == pytest.approx(0.0, abs=1e-12)
    assert report["mae"] == pytest.approx(1.333333, abs=1e-6)
    assert report["mse"] == pytest.approx(2.0)
    assert report["rmse"] == pytest.approx(1.414214, abs=1e-6)
    assert report["mape"] == pytest.approx(1.304324, abs=1e-6)
    assert report["r2"] == pytest.approx(0.307692, abs=1e-6)


def test_one_row_log_gives_no_report(spark):
    deduped = pred.dedup_log(_log(spark, [(FILE, None, "2024-01-01", 100.0, 101.0, None)]))
    assert mon.regression_metrics(pred.scored_pairs(pred.align(deduped))).count() == 0


def test_rerun_latest_wins_and_team_case_merges(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 5, 1)
    rows = [
        (FILE, t1, "2024-01-01", 100.0, 101.0, None),
        ("Predictions_Acme_ridge_Blue.csv", t2, "2024-01-01", 100.0, 111.0, None),
        (FILE, None, "2024-01-01", 100.0, 999.0, None),
        (FILE, t1, "01/02/2024", 100.0, 5.0, None),
    ]
    out = pred.dedup_log(_log(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["prediction"] == 111.0 and out[0]["copies"] == 3 and out[0]["team"] == "blue"


def test_gap_days_and_null_prediction(spark):
    rows = [(FILE, None, "2024-01-05", 100.0, None, None), (FILE, None, "2024-01-08", 101.0, 102.0, None)]
    aligned = pred.align(pred.dedup_log(_log(spark, rows))).first()
    assert aligned["gap_days"] == 3 and aligned["prediction"] is None
    assert pred.scored_pairs(pred.align(pred.dedup_log(_log(spark, rows)))).count() == 0


def test_ks_drift_of_disjoint_halves(spark):
    rows = [(FILE, None, f"2024-01-{d:02d}", float(d), float(d), None) for d in range(1, 21)]
    drift = {r["column_name"]: r for r in mon.data_drift(pred.dedup_log(_log(spark, rows))).collect()}
    assert drift["close"]["statistic"] == pytest.approx(1.0)
    assert drift["close"]["drifted"]
    assert drift["direction"]["statistic"] == pytest.approx(0.0) and not drift["direction"]["drifted"]
    assert drift["volume"]["statistic"] == pytest.approx(0.0)


def test_backfill_covers_the_end_date(spark):
    tickers = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), dt.date(2022, 9, 29)), ("B", dt.date(2020, 1, 1), dt.date(2020, 1, 1))],
        "symbol string, listed_on date, delisted_on date",
    )
    out = sorted(bar_ops.backfill_ranges(tickers).collect(), key=lambda r: (r["symbol"], r["chunk_no"]))
    assert [(r["chunk_start"], r["chunk_end"], r["chunk_no"]) for r in out if r["symbol"] == "A"] == [
        (dt.date(2020, 1, 1), dt.date(2022, 9, 27), 1),
        (dt.date(2022, 9, 28), dt.date(2022, 9, 28), 2),
    ]
    assert not [r for r in out if r["symbol"] == "B"]


def test_strict_dates(spark):
    from barwise.functions import iso_date

    texts = ["2021-02-30", "2021-2-03", " 2021-02-03", "2021-02-03 ", "03/02/2021", "20210203", "", "2020-02-29"]
    out = spark.createDataFrame([(t,) for t in texts], "d string").select(iso_date("d").alias("p")).collect()
    assert [r["p"] for r in out] == [None] * 7 + [dt.date(2020, 2, 29)]


def test_correlations_pairwise_complete(spark):
    rows = [(FILE, None, f"2024-01-{d:02d}", float(d), float(d * d) if d != 3 else None, None) for d in range(1, 8)]
    corr = {(r["col_a"], r["col_b"]): r for r in mon.feature_correlations(pred.dedup_log(_log(spark, rows))).collect()}
    c = corr[("close", "prediction")]
    assert c["n"] == 6 and c["spearman"] == pytest.approx(1.0)
    assert corr[("rsi", "volume")]["pearson"] is None


def test_revision_audit_first_and_last(spark):
    raw = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 2), "A", "2024-01-01", 1.0, 1.0, 1.0, 10.0, 5.0),
            (2, dt.datetime(2024, 1, 3), "A", "2024-01-01", 1.0, 1.0, 1.0, 11.0, 6.0),
            (3, dt.datetime(2024, 1, 3), "A", "2024-01-02", 1.0, 1.0, 1.0, 11.0, 6.0),
            (4, dt.datetime(2024, 1, 4), "A", "2024-01-02", 1.0, 1.0, 1.0, 11.0, 6.0),
        ],
        "fetch_id long, fetched_at timestamp, symbol string, date string, open double, high double, low double, close double, volume double",
    )
    out = bar_ops.revision_audit(raw).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["n_deliveries"], r["n_versions"], r["first_close"], r["last_close"], r["close_change"]) == (2, 2, 10.0, 11.0, 1.0)
    latest = bar_ops.latest_bars(raw).where(F.col("date") == dt.date(2024, 1, 1)).first()
    assert latest["fetch_id"] == 2


def test_strict_dates_fail_on_bad_text(spark):
    from barwise.functions import iso_date_strict

    good = spark.createDataFrame([("2020-02-29",), (None,)], "d string").select(iso_date_strict("d").alias("p"))
    assert sorted(str(r["p"]) for r in good.collect()) == ["2020-02-29", "None"]
    bad = spark.createDataFrame([("2021-02-30",)], "d string").select(iso_date_strict("d").alias("p"))
    with pytest.raises(Exception, match="2021-02-30"):
        bad.collect()


def _parse_in_python(name):
    """The log-name rule written out in plain Python."""
    import re

    base = name[: -len(".csv")] if name.endswith(".csv") else name
    tokens = base.split("_")
    stock = tokens[1] if len(tokens) > 1 else None
    rest = tokens[2:]
    if len(rest) >= 2 and re.fullmatch(r"[A-Za-z]+", rest[-1]):
        return stock, "_".join(rest[:-1]), rest[-1].lower()
    return stock, ("_".join(rest) if rest else None), None


def test_parse_log_name_matches_plain_python_on_random_names(spark):
    import random

    rng = random.Random(17)
    alphabet = ["Acme", "blue", "Blue", "v2", "2024-06-05", "15-18-19", "", "x", "lstm", "RED", "a1", "Ünï"]
    # Made-up file names with odd token mixes.
    names = []
    for _ in range(400):
        tokens = ["Predictions"] + [rng.choice(alphabet) for _ in range(rng.randint(0, 5))]
        names.append("_".join(tokens) + rng.choice([".csv", ".csv", ""]))
    got = spark.createDataFrame([(n,) for n in names], "f string").select("f", parse_log_name("f").alias("p")).collect()
    for r in got:
        assert (r["p"]["stock"], r["p"]["model"], r["p"]["team"]) == _parse_in_python(r["f"]), r["f"]


def test_latest_signals_normalise_labels(spark):
    # Made-up classification logs: German labels, odd case and spaces, a junk value.
    t1, t2 = dt.datetime(2024, 1, 3, 1), dt.datetime(2024, 1, 4, 1)
    rows = [
        ("Predictions_Acme_signal_v1_blue.csv", t1, "2024-01-02", 10.0, None, " Kaufen "),
        ("Predictions_Acme_signal_v1_blue.csv", t2, "2024-01-03", 10.0, None, "junk"),
        ("Predictions_Bolt_signal_v1_blue.csv", t1, "2024-01-02", 10.0, None, "SELL"),
        ("Predictions_Bolt_signal_v2_blue.csv", t1, "2024-01-02", 10.0, None, "halten"),
        ("Predictions_Core_signal_v1.csv", t1, "2024-01-02", 10.0, None, "buy"),
    ]
    tickers = spark.createDataFrame(
        [("ACM", "Acme", True), ("BLT", "Bolt", True), ("COR", "Core", True)],
        "symbol string, company string, primary_listing boolean",
    )
    got = {(r["team"], r["symbol"]): (r["model"], r["signal"]) for r in pred.latest_signals(pred.dedup_log(_log(spark, rows)), tickers).collect()}
    # The junk row is newer but not a signal; same date ties go to the larger model name; no team, no row.
    assert got == {("blue", "ACM"): ("signal_v1", "buy"), ("blue", "BLT"): ("signal_v2", "hold")}


def test_profile_counts_both_zeros_as_one_value(spark):
    rows = spark.createDataFrame([("A", "m", "t", x) for x in (0.0, -0.0, 1.0, float("nan"), None)], "stock string, model string, team string, close double")
    (r,) = mon.column_profile(rows, ["close"]).collect()
    assert (r["n_rows"], r["n_missing"], r["n_distinct"]) == (5, 2, 2)
