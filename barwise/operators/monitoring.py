"""Monitoring reports over aligned prediction logs: error statistics, profiles and drift.

Every report groups by log identity (or finer). The aligned pairs arrive
partitioned by identity from the alignment window, so per-identity
aggregates and windows here add no shuffle of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barwise.functions import nan_to_null
from barwise.operators.predictions import IDENTITY
from barwise.schemas import LOG_LABEL_COLUMNS, LOG_NUMERIC_COLUMNS

# Kolmogorov-Smirnov critical-value coefficient at the 5% level.
KS_COEFFICIENT = 1.358
# Jensen-Shannon distance at or above which a label column counts as drifted.
JS_THRESHOLD = 0.1


def _error() -> Column:
    return F.col("error")


def regression_metrics(pairs: DataFrame, keys=IDENTITY) -> DataFrame:
    """Forecast error summary per key: counts, bias, spread, MAE, MSE, RMSE, MAPE, max error and R².

    R² is ``1 - SSE/SST`` with SST the squared deviations of the targets from
    their mean (null when SST is 0). MAPE skips zero targets.
    """
    e = _error()
    sse = F.sum(e * e)
    sst = F.var_pop("target") * F.count(F.lit(1))
    ape = F.when(F.col("target") != 0, F.abs(e) / F.abs(F.col("target")))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(e).alias("mean_error"),
        F.stddev_samp(e).alias("error_std"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(ape) * 100.0).alias("mape"),
        F.max(F.abs(e)).alias("max_abs_error"),
        F.when(sst != 0, 1.0 - F.try_divide(sse, sst)).alias("r2"),
    )


def error_by_month(pairs: DataFrame) -> DataFrame:
    """Error per identity and calendar month of the target date."""
    e = _error()
    return pairs.groupBy(*IDENTITY, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def error_histogram(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Errors per identity in ``bins`` equal-width bins between the smallest and largest error."""
    whole = Window.partitionBy(*IDENTITY)
    lo, hi = F.min("error").over(whole), F.max("error").over(whole)
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.try_divide(F.lit(float(bins)) * (F.col("error") - F.col("lo")), width)) + 1
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    binned = pairs.select(*IDENTITY, "error", lo.alias("lo"), hi.alias("hi")).withColumn("bin", b)
    return binned.groupBy(*IDENTITY, "bin").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.count(F.lit(1)).alias("n")
    ).select(
        *IDENTITY,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
        "n",
    )


def error_extremes_profile(pairs: DataFrame, features=("close", "volume", "rsi", "sma")) -> DataFrame:
    """Mean input features behind the lowest 5%, middle and highest 5% of errors per identity.

    Percentiles interpolate linearly between order statistics. Features are
    those of the row that made the prediction (``prev_<feature>``).
    """
    whole = Window.partitionBy(*IDENTITY)
    p5 = F.percentile("error", 0.05).over(whole)
    p95 = F.percentile("error", 0.95).over(whole)
    group = (
        F.when(F.col("error") <= F.col("p5"), F.lit("low"))
        .when(F.col("error") >= F.col("p95"), F.lit("high"))
        .otherwise(F.lit("middle"))
    )
    tagged = pairs.withColumn("p5", p5).withColumn("p95", p95).withColumn("error_group", group)
    return tagged.groupBy(*IDENTITY, "error_group").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f"prev_{f}").alias(f"mean_{f}") for f in features]
    )


def long_numeric(rows: DataFrame, columns=LOG_NUMERIC_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(identity, column_name, value) rows and the columns in ``keep``; NaN counts as missing."""
    return rows.select(
        *IDENTITY, *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).alias("value")) for c in columns])
        ).alias("x"),
    ).select(*IDENTITY, *keep, "x.column_name", "x.value")


def column_profile(rows: DataFrame, columns=LOG_NUMERIC_COLUMNS) -> DataFrame:
    """Per identity and numeric column: counts, missing, distinct, quartiles, mean and deviation."""
    v = F.col("value")
    # One percentile buffer serves all three quartiles. The distinct values of a log, a few rows per trading day, fit in a
    # set; count_distinct would keep such a buffer for every single value first.
    quartiles = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long_numeric(rows, columns).groupBy(*IDENTITY, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_missing"),
        F.size(F.collect_set(v)).cast("long").alias("n_distinct"),
        F.min(v).alias("min_value"),
        quartiles.alias("q"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
    ).select(
        *IDENTITY, "column_name", "n_rows", "n_missing", "n_distinct", "min_value",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"),
        "max_value", "mean", "std",
    )


CORRELATION_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (*IDENTITY, "col_a", "col_b")]
    + [StructField("n", LongType()), StructField("pearson", DoubleType()), StructField("spearman", DoubleType())]
)


def _centred(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A column's distances from its mean, and their length: 0 if the column has no two different values."""
    if len(x) < 2 or x.min() == x.max():
        return x, 0.0
    d = x - x.mean()
    return d, float(np.sqrt((d * d).sum()))


def _pearson(a: tuple[np.ndarray, float], b: tuple[np.ndarray, float]) -> float | None:
    (dx, sx), (dy, sy) = a, b
    return None if sx == 0 or sy == 0 else float((dx * dy).sum() / (sx * sy))


def correlation_matrix(key: tuple, pdf: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """Pairwise-complete Pearson and Spearman correlations of one log's numeric columns."""
    values = {c: pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in names}
    present = {c: ~np.isnan(v) for c, v in values.items()}
    centred: dict[tuple[str, bytes], tuple] = {}

    def over(rows: np.ndarray, c: str) -> tuple:
        """Values and ranks of a column over some rows. Most pairs share their rows, so each column is ranked once or twice."""
        if (at := (c, rows.tobytes())) not in centred:
            x = values[c][rows]
            centred[at] = _centred(x), _centred(pd.Series(x).rank(method="average").to_numpy())
        return centred[at]

    out = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            rows = present[a] & present[b]
            (x, rx), (y, ry) = over(rows, a), over(rows, b)
            out.append((*key, a, b, int(rows.sum()), _pearson(x, y), _pearson(rx, ry)))
    return pd.DataFrame(out, columns=[f.name for f in CORRELATION_SCHEMA.fields])


def feature_correlations(rows: DataFrame, columns=LOG_NUMERIC_COLUMNS) -> DataFrame:
    """Pearson and Spearman correlation of each column pair per identity.

    Each pair uses the rows where both values are present; Spearman is the
    Pearson correlation of average ranks (ties share the mean rank), ranked
    within those rows. Ranks depend on the pair (its rows), so expressing them
    as windows would sort every row once per column pair; instead each log's
    rows (a bounded group: a few per trading day) meet in one grouped pandas
    pass that produces the log's whole matrix.
    """
    names = sorted(columns)
    clean = rows.select(*IDENTITY, *[nan_to_null(F.col(c)).alias(c) for c in names])
    return clean.groupBy(*IDENTITY).applyInPandas(
        lambda key, pdf: correlation_matrix(key, pdf, names), CORRELATION_SCHEMA
    )


def _halves(rows: DataFrame, order: str = "date") -> DataFrame:
    """Tag each identity's rows: the first ceil(n/2) in ``order`` are the baseline."""
    w = Window.partitionBy(*IDENTITY)
    rn = F.row_number().over(w.orderBy(order))
    n = F.count(F.lit(1)).over(w)
    return rows.withColumn("_n", n).withColumn("baseline", rn <= F.ceil(F.col("_n") / 2)).where(F.col("_n") >= 2)


def _ks(long: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per (identity, column_name) from (baseline, value) rows."""
    counts = long.where(F.col("value").isNotNull()).groupBy(*IDENTITY, "column_name", "value").agg(
        F.count_if(F.col("baseline")).alias("c1"), F.count_if(~F.col("baseline")).alias("c2")
    )
    part = Window.partitionBy(*IDENTITY, "column_name")
    running = part.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cdf = counts.select(
        *IDENTITY,
        "column_name",
        F.sum("c1").over(running).alias("cum1"),
        F.sum("c2").over(running).alias("cum2"),
        F.sum("c1").over(part).alias("n1"),
        F.sum("c2").over(part).alias("n2"),
    )
    gap = F.abs(F.try_divide(F.col("cum1"), F.col("n1")) - F.try_divide(F.col("cum2"), F.col("n2")))
    stats = cdf.groupBy(*IDENTITY, "column_name").agg(
        F.max(gap).alias("statistic"), F.first("n1").alias("n1"), F.first("n2").alias("n2")
    )
    valid = (F.col("n1") > 0) & (F.col("n2") > 0)
    critical = KS_COEFFICIENT * F.sqrt(F.try_divide(F.col("n1") + F.col("n2"), F.col("n1") * F.col("n2")))
    return stats.select(
        *IDENTITY,
        "column_name",
        F.when(valid, F.col("statistic")).alias("statistic"),
        F.coalesce(valid & (F.col("statistic") > critical), F.lit(False)).alias("drifted"),
    )


def _js(long: DataFrame) -> DataFrame:
    """Jensen-Shannon distance (base 2) between the label shares of the two halves."""
    counts = long.where(F.col("value").isNotNull()).groupBy(*IDENTITY, "column_name", "value").agg(
        F.count_if(F.col("baseline")).alias("c1"), F.count_if(~F.col("baseline")).alias("c2")
    )
    part = Window.partitionBy(*IDENTITY, "column_name")
    shares = counts.select(
        *IDENTITY,
        "column_name",
        F.try_divide(F.col("c1"), F.sum("c1").over(part)).alias("p"),
        F.try_divide(F.col("c2"), F.sum("c2").over(part)).alias("q"),
        F.sum("c1").over(part).alias("n1"),
        F.sum("c2").over(part).alias("n2"),
    )
    m = (F.col("p") + F.col("q")) / 2

    def kl_term(x: str) -> Column:
        return F.when(F.col(x) > 0, F.col(x) * F.log2(F.col(x) / m)).otherwise(F.lit(0.0))

    div = shares.groupBy(*IDENTITY, "column_name").agg(
        (0.5 * F.sum(kl_term("p")) + 0.5 * F.sum(kl_term("q"))).alias("div"),
        F.first("n1").alias("n1"),
        F.first("n2").alias("n2"),
    )
    valid = (F.col("n1") > 0) & (F.col("n2") > 0)
    distance = F.sqrt(F.greatest(F.col("div"), F.lit(0.0)))
    return div.select(
        *IDENTITY,
        "column_name",
        F.when(valid, distance).alias("statistic"),
        F.coalesce(valid & (distance >= JS_THRESHOLD), F.lit(False)).alias("drifted"),
    )


def data_drift(rows: DataFrame, numeric=LOG_NUMERIC_COLUMNS, labels=LOG_LABEL_COLUMNS) -> DataFrame:
    """Drift between the earlier and later half of each log.

    Numeric columns use the two-sample Kolmogorov-Smirnov statistic with the
    5% critical value; label columns the Jensen-Shannon distance. Each row
    repeats the identity's share of drifted columns.
    """
    halves = _halves(rows)
    num_long = halves.select(
        *IDENTITY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).alias("value"), F.col("baseline"))
                    for c in numeric
                ]
            )
        ).alias("x"),
    ).select(*IDENTITY, "x.column_name", "x.value", "x.baseline")
    lab_long = halves.select(
        *IDENTITY,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col("baseline")) for c in labels])
        ).alias("x"),
    ).select(*IDENTITY, "x.column_name", "x.value", "x.baseline")
    ks = _ks(num_long)
    # Columns without any value still get a row (null statistic, not drifted).
    all_num = num_long.select(*IDENTITY, "column_name").distinct()
    ks = all_num.join(ks, [*IDENTITY, "column_name"], "left").withColumn(
        "drifted", F.coalesce("drifted", F.lit(False))
    )
    result = ks.unionByName(_js(lab_long))
    share = F.avg(F.col("drifted").cast("double")).over(Window.partitionBy(*IDENTITY))
    return result.withColumn("drift_share", share)


def target_drift(pairs: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov drift of target and prediction between the halves of each aligned log."""
    halves = _halves(pairs)
    long = halves.select(
        *IDENTITY,
        F.explode(
            F.array(
                F.struct(F.lit("target").alias("column_name"), F.col("target").alias("value"), F.col("baseline")),
                F.struct(F.lit("prediction").alias("column_name"), F.col("prediction").alias("value"), F.col("baseline")),
            )
        ).alias("x"),
    ).select(*IDENTITY, "x.column_name", "x.value", "x.baseline")
    all_cols = long.select(*IDENTITY, "column_name").distinct()
    return all_cols.join(_ks(long), [*IDENTITY, "column_name"], "left").withColumn(
        "drifted", F.coalesce("drifted", F.lit(False))
    )


def model_leaderboard(pairs: DataFrame) -> DataFrame:
    """Each team's models ranked by RMSE pooled over all their stocks; ties by model name."""
    e = _error()
    board = pairs.where(F.col("team").isNotNull()).groupBy("team", "model").agg(
        F.count_distinct("stock").alias("n_stocks"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )
    rank = F.row_number().over(Window.partitionBy("team").orderBy("rmse", "model"))
    return board.withColumn("rank_in_team", rank.cast("int"))


def direction_hit_rate(pairs: DataFrame) -> DataFrame:
    """How often the predicted direction relative to the base close matched the outcome."""
    base = F.col("prev_close")
    hit = (F.col("prediction") > base) == (F.col("target") > base)
    return pairs.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(hit).alias("hits")
    ).withColumn("hit_rate", F.col("hits") / F.col("n_pairs"))


def approx_error_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the absolute error per identity."""
    q = F.percentile_approx(F.abs("error"), [0.5, 0.9, 0.99], accuracy)
    return pairs.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("q")).select(
        *IDENTITY, "n_pairs", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def approx_bar_profile(bars: DataFrame, accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Per symbol: exact bar count, approximate distinct closes and approximate close quartiles."""
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy)
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.approx_count_distinct("close", rsd).alias("approx_distinct_close"),
        q.alias("q"),
    ).select(
        "symbol", "n_bars", "approx_distinct_close",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )
