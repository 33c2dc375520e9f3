"""Missed scoring runs are found, forecast and appended once."""

from barwise.operators import predictions as pred
from barwise.plans import backfill, inputs
from barwise.plans.training import batch_score
from barwise.sources.tables import read_table


def test_missed_bars_match_a_loop_over_logs(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    found = backfill.backfill_missed_predictions(spark, small_dir, log).collect()
    forecasts = {(r["symbol"], r["date"]): r["prediction"] for r in batch_score(spark, small_dir).collect()}
    tickers = read_table(spark, small_dir, "tickers")
    logs = {}
    for r in pred.with_symbol(inputs.deduped_log(spark, small_dir), tickers).collect():
        logs.setdefault((r["stock"], r["model"], r["team"], r["symbol"]), {})[r["date"]] = r["prediction"]
    expected = {
        (*key, date): forecast
        for key, own in logs.items() if any(p is not None for p in own.values())
        for (symbol, date), forecast in forecasts.items() if symbol == key[3] and date > min(own) and date not in own
    }
    assert expected
    assert {(r["stock"], r["model"], r["team"], r["symbol"], r["date"]): r["prediction"] for r in found} == expected
    assert len(found) == len(expected)
    assert backfill.backfill_missed_predictions(spark, small_dir, log).count() == 0
