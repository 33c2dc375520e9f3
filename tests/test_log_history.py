"""Monthly profiles against exact quantiles, and refreshes from single months."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators import predictions as pred
from barwise.plans import inputs
from barwise.plans.log_history import log_profile_history

KEYS = ["stock", "model", "team", "column_name", "month"]


def table(df):
    return df.toPandas().sort_values(KEYS, na_position="first").reset_index(drop=True)


def test_ranks_match_all_values(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = table(log_profile_history(spark, data_dir))
    rows = pred.dedup_log(inputs.prediction_log(spark, data_dir)).toPandas()
    rows["month"] = pd.to_datetime(rows["date"]).dt.to_period("M").dt.start_time.dt.date
    assert len(found) == 11 * len(rows[KEYS[:3] + ["month"]].drop_duplicates())
    for r in found.sample(min(300, len(found)), random_state=1).itertuples():
        team = rows["team"].isna() if r.team is None else rows["team"] == r.team
        own = rows[(rows["stock"] == r.stock) & (rows["model"] == r.model) & team]
        values = np.sort(own[own["month"] <= r.month][r.column_name].dropna())
        assert (r.n_new, r.n_total) == (own[own["month"] == r.month][r.column_name].notna().sum(), len(values))
        if not len(values):
            assert np.isnan([r.min_value, r.p25, r.median, r.p75, r.max_value]).all()
            continue
        assert (r.min_value, r.max_value) == (values[0], values[-1])
        for q, value in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            slack = max(1, 0.01 * len(values))
            assert low <= high and low - slack <= q * len(values) <= high + slack


def test_a_refresh_reads_its_months_alone(spark, small_dir, tmp_path):
    log = inputs.prediction_log(spark, small_dir)
    newest = log.agg(F.max("date")).first()[0][:7]
    log.where(~F.col("date").startswith(newest)).write.parquet(f"{tmp_path}/before/prediction_log.parquet")
    store = f"{tmp_path}/store"
    log_profile_history(spark, f"{tmp_path}/before", store).count()
    got = table(log_profile_history(spark, small_dir, store, new_rows=log.where(F.col("date").startswith(newest))))
    pd.testing.assert_frame_equal(got, table(log_profile_history(spark, small_dir)))
    # Nothing new changes nothing.
    pd.testing.assert_frame_equal(got, table(log_profile_history(spark, small_dir, store, new_rows=log.limit(0))))
