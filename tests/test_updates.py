"""Tables that are updated more than once: merges that stop halfway, results that disappear, symbols that recover."""

import datetime as dt

import pytest
from barwise.plans.team_logs_job import import_team_logs
from barwise.schemas import PREDICTION_LOG
from barwise.sources.sinks import replace_groups
from barwise.streaming import bars as sbars
from barwise.streaming import upsert as ups


def _bars(spark, *rows):
    """Made-up bars: (symbol, day of January, close, fetch_id)."""
    at = dt.datetime(2024, 2, 1)
    full = [(s, dt.date(2024, 1, day), c, c, c, c, 1.0, f, at) for s, day, c, f in rows]
    return spark.createDataFrame(full, sbars.BARS)


def _closes(spark, root):
    return sorted((r["symbol"], r["date"].day, r["close"]) for r in sbars.read_bars(spark, root).collect())


def test_merge_reads_only_touched_parts_and_keeps_symbols_as_text(spark, tmp_path):
    sbars.upsert_bars(spark, _bars(spark, ("005930", 2, 1.0, 1), ("7", 2, 5.0, 1)), f"{tmp_path}/bars", f"{tmp_path}/s1")
    sbars.upsert_bars(spark, _bars(spark, ("005930", 2, 2.0, 2), ("005930", 3, 3.0, 2)), f"{tmp_path}/bars", f"{tmp_path}/s2")
    assert _closes(spark, tmp_path) == [("005930", 2, 2.0), ("005930", 3, 3.0), ("7", 2, 5.0)]
    assert not (tmp_path / "s1").exists()
    read = ups.touched_parts(spark, f"{tmp_path}/bars", _bars(spark, ("7", 9, 1.0, 3)), ["symbol"])
    filters = read._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in filters and "bucket" in filters
    assert [r["symbol"] for r in read.collect()] == ["7"]


def test_a_day_of_deliveries_rewrites_its_year_alone(spark, tmp_path):
    table, at = f"{tmp_path}/bars", dt.datetime(2024, 2, 1)
    bar = lambda s, year, close, fetch: (s, dt.date(year, 3, 1), close, close, close, close, 1.0, fetch, at)
    symbols = [f"S{i}" for i in range(40)]
    old = spark.createDataFrame([bar(s, y, 1.0, 1) for s in symbols for y in (2022, 2023, 2024)], sbars.BARS)
    ups.upsert(spark, old, table, sbars.BAR_KEY, sbars.BAR_ORDER, ["symbol"], f"{tmp_path}/s1", buckets=3)
    files = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "bars").rglob("*.parquet")}
    before = files()
    sbars.upsert_bars(spark, spark.createDataFrame([bar(s, 2024, 2.0, 2) for s in symbols], sbars.BARS), table, f"{tmp_path}/s2")
    kept = {f for f, t in files().items() if before.get(f) == t}
    assert kept == {f for f in before if "year=2024" not in f} and len(kept) == 6
    closes = {(r["symbol"], r["date"].year): r["close"] for r in sbars.read_bars(spark, str(tmp_path)).collect()}
    assert closes == {(s, y): 2.0 if y == 2024 else 1.0 for s in symbols for y in (2022, 2023, 2024)}


def test_merge_that_stops_during_the_swap_loses_no_rows(spark, tmp_path, monkeypatch):
    table, staging = f"{tmp_path}/bars", f"{tmp_path}/staged/1"
    sbars.upsert_bars(spark, _bars(spark, ("A", 2, 1.0, 1)), table, f"{tmp_path}/staged/0")
    batch = _bars(spark, ("A", 3, 2.0, 2))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ups, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError):
            sbars.upsert_bars(spark, batch, table, staging)
    # The worst case: the old partition is already gone when the batch is replayed.
    sbars.upsert_bars(spark, batch, f"{tmp_path}/lost/bars", staging)
    assert _closes(spark, f"{tmp_path}/lost") == [("A", 2, 1.0), ("A", 3, 2.0)]


def _log(spark, *rows):
    """Made-up log rows: (file, day of January, run day, close, prediction)."""
    names = [f.name for f in PREDICTION_LOG.fields]
    full = []
    for name, day, run, close, prediction in rows:
        values = dict.fromkeys(names) | {"source_file": name, "date": f"2024-01-{day:02d}", "close": close, "prediction": prediction}
        values["run_ts"] = dt.datetime(2024, 2, run)
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, PREDICTION_LOG)


FILE = "Predictions_Acme_ridge_blue.csv"


def test_small_groups_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(64).selectExpr("concat('s', id) as symbol", "id as n")
    replace_groups(rows, rows, f"{tmp_path}/t", ["symbol"])
    files = [f.name for f in tmp_path.glob("t/symbol=*/*.parquet")]
    assert len(files) == 64 and len({name.split("-")[1] for name in files}) > 1
