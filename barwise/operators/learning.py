"""Models that are fitted from sums over their training rows.

The sums of all products of inputs and target are small and add up, so rows of many symbols or years are reduced where
they lie. :func:`fit_in_steps` follows one symbol's model from step to step; :func:`product_sums` and :func:`solve` fit
pooled models for any set of groups, such as all years before a given one.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.model import LABEL, RIDGE_PENALTY, SPLITS, _standardise_block

#: Steps that a model takes at most.
STEPS = 40
FITTED = (
    "symbol string, n_fit_rows long, inputs array<string>, means array<double>, sds array<double>, coefs array<double>, "
    "intercept double, curve array<struct<split: string, step: int, n_rows: long, rmse: double, mae: double>>"
)


def conjugate_gradients(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """The solutions of ``a x = b`` after each step from 0; two steps at least, even if the first one arrives."""
    x, left = np.zeros(len(b)), b.copy()
    towards, size = left.copy(), float(left @ left)
    enough, path = 1e-20 * size, []
    while len(path) < 2 or (size > enough and len(path) < steps):
        if size > enough:
            ahead = a @ towards
            length = size / float(towards @ ahead)
            x, left = x + length * towards, left - length * ahead
            size, before = float(left @ left), size
            towards = left + size / before * towards
        path.append(x)
    return np.array(path)


def fit_in_steps(rows: DataFrame, inputs: tuple[str, ...], penalty: float = RIDGE_PENALTY, steps: int = STEPS) -> DataFrame:
    """One ridge model of the next move per symbol with training rows, and its errors after each step, as :data:`FITTED`.

    ``rows`` has symbol, date, split, close, next_close and ``inputs``. Each step lowers the error on the training rows.
    The validation rows decide how much of the forecast moves to keep, from none to all, and the test rows nothing.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        split = pdf["split"].to_numpy()
        train = split == "train"
        if not train.any():
            return pd.DataFrame(columns=[c.split()[0] for c in FITTED.split(", ")[:8]])
        x = pdf[list(inputs)].to_numpy(dtype="float64", na_value=0.0)
        close, label = pdf["close"].to_numpy("float64", na_value=0.0), pdf[LABEL].to_numpy("float64")
        z, mean, sd = _standardise_block(x, train)
        z, move = np.hstack([z, np.ones((len(z), 1))]), label - close
        path = conjugate_gradients(z[train].T @ z[train] + penalty * train.sum() * np.eye(z.shape[1]), z[train].T @ move[train], steps)
        checked = split == "validation"
        forecast = z[checked] @ path[-1]
        weight = float(forecast @ move[checked]) / float(forecast @ forecast) if forecast.any() else float(not checked.any())
        path = path * min(max(weight, 0.0), 1.0)
        errors, curve = (z @ path.T) - move[:, None], []
        for name in SPLITS:
            own = errors[split == name]
            if len(own):
                rmse, mae = np.sqrt((own**2).mean(axis=0)).tolist(), np.abs(own).mean(axis=0).tolist()
                curve += [{"split": name, "step": i + 1, "n_rows": len(own), "rmse": rmse[i], "mae": mae[i]} for i in range(len(path))]
        last = path[-1].tolist()
        model = [pdf["symbol"].iloc[0], int(train.sum()), list(inputs), mean.tolist(), sd.tolist(), last[:-1], last[-1], curve]
        return pd.DataFrame([model], columns=["symbol", "n_fit_rows", "inputs", "means", "sds", "coefs", "intercept", "curve"])

    columns = list(dict.fromkeys(["symbol", "date", "split", "close", LABEL, *inputs]))
    return rows.select(*columns).groupBy("symbol").applyInPandas(fit, FITTED)


TUNED = (
    "symbol string, n_fit_rows long, inputs array<string>, means array<double>, sds array<double>, coefs array<double>, "
    "intercept double, setting string, n_validation long, validation_rmse double, test_rmse double, chosen boolean"
)


def fit_settings(rows: DataFrame, inputs: tuple[str, ...], penalties: dict[str, float]) -> DataFrame:
    """A ridge model of the next move per symbol and penalty, fitted on its training rows alone, as :data:`TUNED`.

    ``chosen`` marks the smallest error on the validation rows, of equals the smaller name. Symbols without training or
    validation rows are left out. A penalty counts per training row; a high one forecasts little more than today's close.
    """
    names = [c.split()[0] for c in TUNED.split(", ")]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        part = {name: (pdf["split"] == name).to_numpy() for name in SPLITS}
        train, validation = part["train"], part["validation"]
        if not (train.any() and validation.any()):
            return pd.DataFrame(columns=names)
        x = pdf[list(inputs)].to_numpy(dtype="float64", na_value=0.0)
        z, mean, sd = _standardise_block(x, train)
        z = np.hstack([z, np.ones((len(z), 1))])
        move = pdf[LABEL].to_numpy("float64") - pdf["close"].to_numpy("float64", na_value=0.0)
        a, b = z[train].T @ z[train], z[train].T @ move[train]
        models = []
        for setting, penalty in penalties.items():
            w = np.linalg.solve(a + penalty * train.sum() * np.eye(len(b)), b)
            rmse = {k: float(np.sqrt(np.mean((z[own] @ w - move[own]) ** 2))) if own.any() else None for k, own in part.items()}
            model = [pdf["symbol"].iloc[0], int(train.sum()), list(inputs), mean.tolist(), sd.tolist(), w[:-1].tolist(), float(w[-1])]
            models.append([*model, setting, int(validation.sum()), rmse["validation"], rmse["test"]])
        best = min(models, key=lambda m: (m[-2], m[-4]))
        return pd.DataFrame([[*m, m is best] for m in models], columns=names)

    columns = list(dict.fromkeys(["symbol", "split", "close", LABEL, *inputs]))
    return rows.select(*columns).groupBy("symbol").applyInPandas(fit, TUNED)


def product_sums(rows: DataFrame, keys: list[str], inputs: dict[str, Column], target: Column) -> DataFrame:
    """``n`` and, per group, the sums of the products of all inputs (and 1) with each other and the target.

    Sums of groups add up to those of all their rows, so one pass serves models for any set of groups.
    """
    named = {**inputs, "one": F.lit(1.0), "target": target}
    pairs = combinations_with_replacement(named, 2)
    flat = rows.select(*keys, *[c.alias(f"x_{name}") for name, c in named.items()])
    return flat.groupBy(*keys).agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col(f"x_{a}") * F.col(f"x_{b}")) for a, b in pairs]).alias("sums")
    )


def solve(sums: np.ndarray, n_inputs: int, penalty: float = RIDGE_PENALTY) -> np.ndarray:
    """Coefficients of the inputs and of 1 from summed products, each shrunk in proportion to its input's spread."""
    full = np.zeros((n_inputs + 2, n_inputs + 2))
    full[np.triu_indices(n_inputs + 2)] = sums
    full += np.triu(full, 1).T
    a, b = full[:-1, :-1], full[:-1, -1]
    return np.linalg.solve(a + np.diag(penalty * a.diagonal() + 1e-12 * (1 + a.trace())), b)
