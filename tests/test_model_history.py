"""Training steps and yearly models against direct solutions, and independence of later data."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import learning
from barwise.plans import inputs, model_history
from barwise.plans.training import latest_symbol_models


def test_steps_approach_the_solution():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(50, 7))
    a, b = x.T @ x + np.eye(7), x.T @ rng.normal(size=50)
    path = learning.conjugate_gradients(a, b)
    assert np.allclose(path[-1], np.linalg.solve(a, b))
    errors = [w @ a @ w - 2 * b @ w for w in path]
    assert errors == sorted(errors, reverse=True)
    assert len(learning.conjugate_gradients(a, np.zeros(7))) == 2


def test_training_curves(spark, small_dir, tmp_path):
    store = str(tmp_path)
    curves = model_history.training_curves(spark, small_dir, store=store).toPandas()
    for (symbol, split), own in curves.groupby(["symbol", "split"]):
        own = own.sort_values("step")
        assert own["step"].tolist() == list(range(1, len(own) + 1)), symbol
        assert 2 <= len(own) <= 100
        if split == "train":
            assert own["rmse"].iloc[-1] <= own["rmse"].iloc[0] * (1 + 1e-9)
    assert (curves.groupby("symbol")["step"].nunique() == curves.groupby(["symbol", "split"])["step"].max().groupby("symbol").max()).all()
    # The saved models give the errors of the last step.
    from barwise.operators import model as mdl
    from barwise.plans.training import split_rows

    models = latest_symbol_models(spark, small_dir, store=store, model="stepwise")
    rows = split_rows(inputs.published_features(spark, small_dir))
    scored = mdl.split_metrics(mdl.score_with_coefficients(rows, models), ("symbol", "split")).toPandas().set_index(["symbol", "split"])
    last = curves.sort_values("step").groupby(["symbol", "split"]).last()
    assert len(last) > 5
    assert np.allclose(scored.loc[last.index, "rmse"], last["rmse"])
    recorded = spark.read.parquet(f"{store}/run_metrics")
    assert recorded.count() == 2 * len(curves)


@pytest.fixture(scope="module")
def series(spark):
    """Invented closes of twelve symbols over six years."""
    rng, rows = random.Random(5), []
    for s in range(12):
        close, day = 20.0 + 10 * s, dt.date(2018, 1, 1)
        for i in range(700):
            before, close, day = close, close * (1 + rng.gauss(0, 0.01)), day + dt.timedelta(days=3)
            rows.append((f"S{s}", day, before, max(before, close), min(before, close), close, before, before, close, 50.0 + s))
            if i == 300:
                rows[-1] = (f"S{s}", day, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)  # a gap that was filled
    names = "symbol string, date date, open double, high double, low double, close double, sma double, ema double, dema double, rsi double"
    df = spark.createDataFrame(rows, names)
    from barwise.operators.indicators import next_value

    return df.withColumn("next_close", next_value("close")).persist()


def test_years_learn_from_earlier_ones_alone(series):
    found = {r["year"]: r for r in model_history.walk_forward(series).collect()}
    assert sorted(found) == [2019, 2020, 2021, 2022, 2023]
    rows = [r for r in series.collect() if r["next_close"] is not None]
    assert found[2021]["n_rows"] == sum(r["date"].year == 2021 for r in rows) and found[2021]["n_symbols"] == 12
    assert found[2019]["n_train"] == sum((r["date"] + dt.timedelta(days=3)).year < 2019 for r in rows)
    assert sum(r["rmse"] ** 2 * r["n_rows"] for r in found.values()) < 1.1 * sum(r["naive_rmse"] ** 2 * r["n_rows"] for r in found.values())
    # Twice the price from 2022 on changes the models of later years only.
    later = F.year("date") >= 2022
    doubled = series.withColumns({c: F.when(later, F.col(c) * 2).otherwise(F.col(c)) for c in ("close", "high", "low")})
    changed = {r["year"]: r for r in model_history.walk_forward(doubled).collect()}
    for year in (2019, 2020, 2021):
        assert changed[year] == pytest.approx(found[year])
    assert changed[2023]["rmse"] != pytest.approx(found[2023]["rmse"])


def test_sums_give_the_direct_solution(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, 3)) * (1, 10, 0)
    y = x @ (2.0, -1.0, 5.0) + 3
    df = spark.createDataFrame([(*map(float, r), float(t), i % 4) for i, (r, t) in enumerate(zip(x, y, strict=True))], "a double, b double, c double, y double, g int")
    sums = learning.product_sums(df, ["g"], {c: F.col(c) for c in "abc"}, F.col("y")).collect()
    found = learning.solve(np.sum([r["sums"] for r in sums], axis=0), 3, penalty=1e-9)
    assert np.allclose(found, [2, -1, 0, 3], atol=1e-4)


def test_validation_rows_choose_the_setting(spark, data_root, tmp_path):
    store, data_dir = str(tmp_path), f"{data_root}/sf0.01"
    found = model_history.tune_next_close_model(spark, data_dir, store=store).toPandas()
    assert (found.groupby("symbol")["chosen"].sum() == 1).all()
    assert (found.groupby("symbol")["setting"].nunique() == len(model_history.SETTINGS)).all()
    best = found.sort_values(["validation_rmse", "setting"]).groupby("symbol").first()
    chosen = found[found["chosen"]].set_index("symbol").sort_index()
    assert (best["setting"] == chosen["setting"]).all()
    # The saved model gives the chosen error, and is no worse than today's close by much.
    from barwise.operators import model as mdl
    from barwise.plans.training import split_rows

    rows = split_rows(inputs.published_features(spark, data_dir)).where("split = 'test'")
    models = spark.read.parquet(f"{store}/symbol_models")
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("next_close")) ** 2)).alias(c)
    scored = mdl.score_with_coefficients(rows, models).groupBy("symbol").agg(error("prediction"), error("close"), F.count("*").alias("n"))
    scored = scored.toPandas().set_index("symbol").join(chosen, how="inner")
    assert np.allclose(scored["prediction"], scored["test_rmse"])
    large = scored[scored["n"] >= 100]
    assert len(large) and (large["prediction"] <= 1.5 * large["close"]).all()
    runs = {r["symbol"]: r["model"] for r in spark.read.parquet(f"{store}/runs").collect()}
    assert runs == chosen["setting"].to_dict()
