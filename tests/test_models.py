"""Trained models against the naive forecast, plus splits, scaling and scoring properties."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import model as mdl
from barwise.plans import inputs, queries, training
from barwise.plans.training import split_rows


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def _naive(rows, keys):
    e = F.col("close") - F.col("next_close")
    return rows.groupBy(*keys).agg(F.sqrt(F.avg(e * e)).alias("naive"), F.count(F.lit(1)).alias("n")).toPandas()


def test_per_symbol_model_is_not_much_worse_than_naive(spark, mid_dir):
    metrics = queries.train_next_close_model(spark, mid_dir).toPandas()
    naive = _naive(split_rows(inputs.published_features(spark, mid_dir)), ["symbol", "split"])
    joined = metrics.merge(naive, on=["symbol", "split"])
    test = joined[(joined["split"] == "test") & (joined["n"] >= 100)]
    assert len(test) > 0
    assert (test["rmse"] <= 1.5 * test["naive"]).all()
    assert set(metrics["split"]) == {"train", "validation", "test"}


def test_holdout_law(spark, mid_dir):
    h = queries.holdout_evaluation(spark, mid_dir).toPandas()
    big = h[h["n_holdout"] >= 100]
    assert (big["rmse"] ** 2 * big["n_holdout"]).sum() <= 2.25 * (big["naive_rmse"] ** 2 * big["n_holdout"]).sum()


def test_pooled_model_and_batch_scores(spark, mid_dir):
    metrics = {r["split"]: r for r in queries.train_pooled_regressor(spark, mid_dir).collect()}
    naive = _naive(split_rows(inputs.published_features(spark, mid_dir)).where("split = 'test'"), [])
    assert metrics["test"]["rmse"] <= 1.5 * float(naive["naive"].iloc[0])
    scores = queries.batch_score(spark, mid_dir)
    first = scores.orderBy("symbol", "date").toPandas()
    again = queries.batch_score(spark, mid_dir).orderBy("symbol", "date").toPandas()
    assert first["prediction"].notna().all() and np.isfinite(first["prediction"]).all()
    np.testing.assert_array_equal(first["prediction"].to_numpy(), again["prediction"].to_numpy())
    assert len(first) == inputs.published_features(spark, mid_dir).count()


def test_a_first_batch_score_builds_its_features_once(spark, small_dir, monkeypatch):
    builds, build = [], inputs.published_features
    monkeypatch.setattr(training.inputs, "published_features", lambda *args: builds.append(args) or build(*args))
    store = tempfile.mkdtemp(prefix="barwise-models-")
    first = training.batch_score(spark, small_dir, store=store)
    assert len(builds) == 1
    assert first.exceptAll(training.batch_score(spark, small_dir, store=store)).isEmpty()


def test_random_split_shares_and_stability(spark, mid_dir):
    split = queries.random_split(spark, mid_dir)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total >= 10_000
    for name, share in (("train", 0.7), ("validation", 0.1), ("test", 0.2)):
        assert abs(counts[name] / total - share) <= 0.02
    reshuffled = queries.random_split(spark, mid_dir).repartition(3)
    assert split.exceptAll(reshuffled).count() == 0


def test_chronological_split_boundaries(spark):
    rows = spark.createDataFrame([("A", i) for i in range(1, 21)], "symbol string, date int")
    got = [r["s"] for r in rows.select("date", mdl.chronological_split().alias("s")).orderBy("date").collect()]
    assert got == ["train"] * 14 + ["validation"] * 3 + ["test"] * 3


def test_scaling_uses_training_rows_only(spark):
    rows = spark.createDataFrame(
        [("A", 1, "train", 1.0), ("A", 2, "train", 3.0), ("A", 3, "test", 100.0), ("B", 1, "train", 5.0)],
        "symbol string, date int, split string, close double",
    )
    out = {(r["symbol"], r["date"]): r["close"] for r in mdl.standardize(rows, inputs=("close",)).collect()}
    sd = math.sqrt(2.0)
    assert out[("A", 1)] == pytest.approx(-1 / sd) and out[("A", 3)] == pytest.approx(98 / sd)
    assert out[("B", 1)] == 0.0


def test_runs_are_recorded_and_reloadable_by_name(spark, mid_dir):
    from barwise.plans.training import load_symbol_model

    runs = queries.record_training_run(spark, mid_dir).toPandas()
    assert runs["run_id"].is_unique and runs["symbol"].is_unique
    for r in runs.itertuples(index=False):
        assert r.run_name.startswith(f"{r.stock}_ridge_blue_")
        assert r.data_name == f"data_{r.stock}.csv"
    one = runs.iloc[0]
    model = load_symbol_model(spark, mid_dir, one.run_name).collect()
    assert [m["symbol"] for m in model] == [one.symbol]
    assert len(model[0]["coefs"]) == len(model[0]["inputs"])


def test_models_of_other_data_or_teams_are_not_served(spark, small_dir, tmp_path):
    from barwise.plans.training import latest_symbol_models, run_training

    run_training(spark, small_dir, team="red")
    assert latest_symbol_models(spark, small_dir, team="red").count() > 0
    assert latest_symbol_models(spark, small_dir, team="nobody") is None
    assert latest_symbol_models(spark, str(tmp_path), team="red") is None


def test_stored_models_reproduce_the_evaluated_forecasts(spark, mid_dir):
    rows = split_rows(inputs.published_features(spark, mid_dir))
    scored, models = mdl.ridge_by_key(rows, mdl.MODEL_INPUTS, fit_split="train")
    served = mdl.score_with_coefficients(rows, models).select("symbol", "date", F.col("prediction").alias("served"))
    gap = scored.join(served, ["symbol", "date"]).agg(F.max(F.abs(F.col("served") - F.col("prediction")))).first()[0]
    assert gap < 1e-6


def test_scoring_looks_inputs_up_once_per_model(spark):
    model = [("A", ["close", "rsi", "year"], [10.0, 1.0, 2000.0], [2.0, 0.0, 1000.0], [3.0, 5.0, 1.0], 0.5)]
    schema = "symbol string, inputs array<string>, means array<double>, sds array<double>, coefs array<double>, intercept double"
    rows = spark.createDataFrame([("A", 14.0, None), ("B", 7.0, 1.0)], "symbol string, close double, rsi double")
    scored = mdl.score_with_coefficients(rows, spark.createDataFrame(model, schema))
    assert {r["symbol"]: r["prediction"] for r in scored.collect()} == {"A": 14.0 + 6.0 - 2.0 + 0.5, "B": 7.0}
    per_row = scored._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[0]
    assert "lambda" not in per_row


def test_constant_inputs_are_standardised_to_zero():
    x = np.full((50, 1), 10.1)
    z, _, sd = mdl._standardise_block(x, np.ones(50, bool))
    assert not z.any()
    assert sd[0] == 0


@pytest.mark.parametrize("kind", ["linear", "gbt"])
def test_pooled_models_are_no_worse_than_todays_close_by_much(spark, data_root, tmp_path, kind):
    from barwise.plans import inputs
    from barwise.plans.training import run_pooled_training, split_rows

    data_dir = f"{data_root}/sf0.01"
    features = inputs.published_features(spark, data_dir)
    found = {r["split"]: r for r in run_pooled_training(spark, data_dir, kind, str(tmp_path), features).collect()}
    naive = F.sqrt(F.avg((F.col("close") - F.col("next_close")) ** 2)).alias("rmse")
    for r in split_rows(features).groupBy("split").agg(naive, F.count("*").alias("n")).collect():
        assert found[r["split"]]["n_rows"] == r["n"]
        assert found[r["split"]]["rmse"] < 1.5 * r["rmse"]
