"""Streaming jobs equal their batch counterparts, whatever the micro-batch boundaries, and resume."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwise.operators import bars as bar_ops
from barwise.operators import features as feat
from barwise.schemas import VENDOR_A_BARS, VENDOR_B_BARS
from barwise.sources.tables import read_table, table_path
from barwise.streaming import bars as sbars
from barwise.streaming import vendor_b


def _land_in_chunks(src: str, order: str, n_chunks: int) -> str:
    """Copy a table into a landing folder as ``n_chunks`` files in arrival order.

    Rows sharing a value of ``order`` stay in one file; file times increase
    with the order, so a file stream reads them oldest first.
    """
    arrow = pq.read_table(src)
    schema = arrow.schema
    table = arrow.to_pandas()
    table = table.sort_values(order, kind="stable", na_position="first").reset_index(drop=True)
    keys = table[order].astype("int64") if order != "source_file" else table[order].rank(method="dense")
    bounds = pd.qcut(keys.rank(method="dense"), n_chunks, labels=False, duplicates="drop")
    landing = tempfile.mkdtemp(prefix="barwise-landing-")
    for i, (_, chunk) in enumerate(table.groupby(bounds, sort=True)):
        path = os.path.join(landing, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return landing


def _stream(spark, landing, schema, per_trigger):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(landing)


def _sorted(df, keys):
    return df.toPandas().sort_values(list(keys)).reset_index(drop=True)


@pytest.fixture(scope="module")
def bar_landing(small_dir):
    return _land_in_chunks(table_path(small_dir, "vendor_a_bars"), "fetched_at", 5)


def test_bars_upsert_equals_batch_merge(spark, small_dir, bar_landing):
    out = tempfile.mkdtemp(prefix="barwise-upsert-")
    sbars.run_bars_upsert(spark, _stream(spark, bar_landing, VENDOR_A_BARS, 1), out, f"{out}/ck")
    got = _sorted(sbars.read_bars(spark, out), ["symbol", "date"])
    want = _sorted(bar_ops.latest_bars(read_table(spark, small_dir, "vendor_a_bars")), ["symbol", "date"])
    pd.testing.assert_frame_equal(got[want.columns.tolist()], want, check_dtype=False)


@pytest.fixture(scope="module")
def log_landing(small_dir):
    return _land_in_chunks(table_path(small_dir, "prediction_log"), "source_file", 3)


def test_bar_validation_reasons(spark):
    # Made-up landed rows, one per failure kind.
    ts = pd.Timestamp("2024-01-02").to_pydatetime()
    rows = [
        (1, ts, "A", "2024-01-01", 1.0, 2.0, 0.5, 1.5, 10.0),
        (1, ts, "A", "2024-1-02", 1.0, 2.0, 0.5, 1.5, 10.0),
        (1, ts, "A", "2024-01-03", float("nan"), 2.0, 0.5, 1.5, 10.0),
        (1, ts, "A", "2024-01-04", 0.0, 2.0, 0.5, 1.5, 10.0),
        (1, ts, "A", "2024-01-05", 1.0, 0.4, 0.5, 1.5, 10.0),
    ]
    df = spark.createDataFrame(rows, VENDOR_A_BARS).withColumn("reason", sbars.rejection_reason())
    assert sorted((r["date"], r["reason"] or "") for r in df.collect()) == [
        ("2024-01-01", ""),
        ("2024-01-03", "missing_price"),
        ("2024-01-04", "zero_price"),
        ("2024-01-05", "high_below_low"),
        ("2024-1-02", "bad_date"),
    ]


def test_vendor_b_refresh_equals_the_batch_table(spark, small_dir):
    """Batches of any size, and a stop after the first one, give what the batch build gives."""
    landing = _land_in_chunks(table_path(small_dir, "vendor_b_bars"), "timestamp", 4)
    want = _sorted(feat.build_features_from_closes(bar_ops.canonical_vendor_b(read_table(spark, small_dir, "vendor_b_bars"))), ["symbol", "date"])
    later = sorted(os.listdir(landing))[1:]
    for per_trigger, stops in ((1, False), (10, False), (2, True)):
        out = tempfile.mkdtemp(prefix="barwise-vendor-b-")
        source = landing
        if stops:
            source = tempfile.mkdtemp(prefix="barwise-landing-")
            shutil.copy2(f"{landing}/part-0000.parquet", source)
            vendor_b.run_vendor_b_refresh(spark, _stream(spark, source, VENDOR_B_BARS, per_trigger), f"{out}/bars", f"{out}/ck")
            for name in later:
                shutil.copy2(f"{landing}/{name}", source)
        vendor_b.run_vendor_b_refresh(spark, _stream(spark, source, VENDOR_B_BARS, per_trigger), f"{out}/bars", f"{out}/ck")
        got = _sorted(vendor_b.read_vendor_b_refresh(spark, f"{out}/bars"), ["symbol", "date"])
        pd.testing.assert_frame_equal(got, want[got.columns], check_dtype=False)
        assert vendor_b.read_vendor_b_refresh(spark, f"{out}/bars", "late").isEmpty()


def test_vendor_b_refresh_sets_late_bars_aside(spark):
    folder = tempfile.mkdtemp(prefix="barwise-landing-")
    out = tempfile.mkdtemp(prefix="barwise-vendor-b-")
    row = lambda day, close: ("S", dt.datetime(2024, 1, day, 5), close, close, close, 1, close, 1.0, None)
    for i, rows in enumerate([[row(2, 10.0), row(4, 12.0), row(4, 13.0)], [row(3, 11.0), row(5, 14.0)]]):
        spark.createDataFrame(rows, VENDOR_B_BARS).coalesce(1).write.parquet(part := f"{out}/{i}")
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copy(f"{part}/{name}", f"{folder}/{i}.parquet")
        vendor_b.run_vendor_b_refresh(spark, _stream(spark, folder, VENDOR_B_BARS, 10), f"{out}/bars", f"{out}/ck")
    closes = lambda kind: [r["close"] for r in vendor_b.read_vendor_b_refresh(spark, f"{out}/bars", kind).orderBy("date").collect()]
    assert closes("features") == [10.0, 13.0, 14.0]
    assert closes("late") == [11.0]
