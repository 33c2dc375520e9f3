"""Approximate and fingerprint queries checked against exact computations of the same data."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import features as feat
from barwise.plans import inputs, queries


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _rank_ok(values, q, p, n):
    """q is one of the values and its rank is within 1% of n (at least 1) of the exact rank p * n."""
    s = np.sort(np.asarray(values))
    if not np.any(np.isclose(s, q, rtol=0, atol=0)):
        return False
    lo, hi = np.searchsorted(s, q, "left"), np.searchsorted(s, q, "right")
    tol = max(1, math.ceil(0.01 * n))
    target = p * n
    return lo - tol <= target <= hi + tol


def test_approx_error_quantiles_are_close_ranks(spark, data_dir):
    pairs = inputs.aligned_pairs(spark, data_dir).select("stock", "model", "team", F.abs("error").alias("a")).toPandas()
    approx = queries.approx_error_quantiles(spark, data_dir).toPandas()
    assert len(approx) > 0
    for r in approx.itertuples(index=False):
        mask = (pairs["stock"] == r.stock) & (pairs["model"] == r.model) & (pairs["team"].fillna("") == (r.team or ""))
        values = pairs.loc[mask, "a"].to_numpy()
        assert r.n_pairs == len(values)
        assert r.q50 <= r.q90 <= r.q99
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(values, q, p, len(values))


def test_approx_bar_profile(spark, data_dir):
    bars = inputs.current_bars(spark, data_dir).select("symbol", "close").toPandas()
    prof = queries.approx_bar_profile(spark, data_dir).toPandas()
    for r in prof.itertuples(index=False):
        closes = bars.loc[bars["symbol"] == r.symbol, "close"]
        assert r.n_bars == len(closes)
        present = closes.dropna().to_numpy()
        exact = len(np.unique(present))
        assert abs(r.approx_distinct_close - exact) <= 0.05 * exact
        if len(present) == 0:
            assert r.p50 is None or math.isnan(r.p50)
            continue
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(present, q, p, len(present))


def test_fingerprint_ignores_order_and_sees_changes(spark, data_dir):
    rows = inputs.published_features(spark, data_dir)
    base = {r["symbol"]: r["fingerprint"] for r in feat.fingerprint(rows).collect()}
    shuffled = {r["symbol"]: r["fingerprint"] for r in feat.fingerprint(rows.repartition(5).orderBy(F.rand(3))).collect()}
    assert base == shuffled
    victim = sorted(base)[0]
    changed_rows = rows.withColumn(
        "volume", F.when(F.col("symbol") == victim, F.col("volume") + F.lit(1.0)).otherwise(F.col("volume"))
    )
    changed = {r["symbol"]: r["fingerprint"] for r in feat.fingerprint(changed_rows).collect()}
    assert changed[victim] != base[victim]
    assert all(changed[s] == base[s] for s in base if s != victim)


def test_export_matches_latest_predictions(spark, data_dir):
    latest = queries.latest_predictions(spark, data_dir).toPandas()
    exported = queries.export_latest_predictions(spark, data_dir).toPandas()
    for r in exported.itertuples(index=False):
        obj = json.loads(r.predictions_json)
        assert list(obj) == sorted(obj)
        want = latest[latest["team"] == r.team].set_index("symbol")["prediction"].to_dict()
        assert set(obj) == set(want) and r.n_symbols == len(want)
        assert all(math.isclose(obj[k], want[k], rel_tol=1e-12) for k in obj)
