"""Labels and the publish gate on small made-up bars."""

import datetime as dt

from barwise.operators import features as feat
from barwise.operators.quality import newest_bar_gate, with_gate

SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume double"
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 4)


def _bars(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_flat_day_is_down_and_sell(spark):
    out = feat.daily_change_labels(_bars(spark, [("A", D1, 10.0, 11.0, 9.0, 10.0, 1.0)])).first()
    assert (out["change"], out["direction"], out["advice"]) == (0.0, "down", "sell")


def test_missing_open_counts_as_zero(spark):
    out = feat.daily_change_labels(_bars(spark, [("A", D1, None, 11.0, 9.0, 10.0, 1.0)])).first()
    assert (out["change"], out["direction"]) == (10.0, "up")


def _verdicts(spark, rows, checks=("range", "nonzero")):
    return {r["symbol"]: r for r in newest_bar_gate(_bars(spark, rows), checks=checks).collect()}


def test_bounds_are_inclusive(spark):
    v = _verdicts(spark, [("A", D2, 1.0, 5000.0, 1.0, 2.0, 1.0)])
    assert v["A"]["accepted"] and v["A"]["range_ok"]


def test_range_failure_only_blocks_by_default(spark):
    rows = [("A", D2, 10.0, 5000.01, 9.0, 10.0, 1.0)]
    v = _verdicts(spark, rows)
    assert not v["A"]["range_ok"] and v["A"]["nonzero_ok"] and not v["A"]["accepted"]
    assert _verdicts(spark, rows, checks=("nonzero",))["A"]["accepted"]


def test_zero_or_missing_newest_price_quarantines_every_row(spark):
    rows = [
        ("A", D1, 10.0, 11.0, 9.0, 10.0, 1.0),
        ("A", D2, 10.0, 11.0, 9.0, 0.0, 1.0),
        ("B", D1, 10.0, 11.0, 9.0, 10.0, 1.0),
        ("B", D2, 10.0, 11.0, 9.0, None, 1.0),
    ]
    v = _verdicts(spark, rows)
    assert v["A"]["first_zero"] == "close" and v["B"]["first_zero"] == "close"
    gated = with_gate(_bars(spark, rows)).collect()
    assert {(r["symbol"], r["reason"]) for r in gated} == {("A", "zero"), ("B", "zero")}
    assert len(gated) == 4


def test_older_zero_does_not_matter(spark):
    v = _verdicts(spark, [("A", D1, 0.0, 11.0, 9.0, 10.0, 1.0), ("A", D2, 10.0, 11.0, 9.0, 10.0, 1.0)])
    assert v["A"]["accepted"]


def test_first_zero_follows_price_order(spark):
    v = _verdicts(spark, [("A", D2, 5.0, 0.0, 0.0, 5.0, 1.0)])
    assert v["A"]["first_zero"] == "high"


def test_accepted_and_quarantined_partition_the_bars(spark):
    rows = [("A", D1, 10.0, 11.0, 9.0, 10.0, 1.0), ("B", D2, 10.0, 6000.0, 9.0, 10.0, 1.0)]
    gated = with_gate(_bars(spark, rows))
    assert gated.where("accepted").count() + gated.where("not accepted").count() == 2
    assert {r["symbol"] for r in gated.where("not accepted").collect()} == {"B"}
