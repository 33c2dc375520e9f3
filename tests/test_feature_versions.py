"""The feature table of an earlier moment against today's."""

import datetime as dt

import pandas as pd

from barwise.plans import feature_versions, inputs
from barwise.plans import feature_versions as versions
from barwise.schemas import FEATURES


def test_differences_add_up_and_vanish_after_the_last_delivery(spark, small_dir):
    rows = versions.feature_version_diff(spark, small_dir).collect()
    assert sum(r["n_added"] for r in rows) > 0
    assert all(r["n_new"] == r["n_old"] + r["n_added"] - r["n_removed"] for r in rows)
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    for r in versions.feature_version_diff(spark, small_dir, late).collect():
        assert (r["n_added"], r["n_removed"], r["n_changed"], r["first_change"]) == (0, 0, 0, None)


def test_what_counts_as_a_change(spark):
    day = lambda d: dt.date(2024, 1, d)

    def version(*rows):
        # Made-up rows: (day, close, next_close).
        return spark.createDataFrame(
            [tuple({"symbol": "A", "date": day(d), "close": c, "next_close": n}.get(f.name) for f in FEATURES) for d, c, n in rows], FEATURES
        )

    old = version((1, 1.0, 2.0), (2, 2.0, 3.0), (3, 3.0, 4.0), (4, 4.0, None))
    new = version((1, 1.0, 2.0), (3, 3.5, 4.0), (4, 4.0, 5.0), (5, 5.0, None))
    (r,) = versions.compare_versions(old, new).collect()
    assert tuple(r) == ("A", 4, 4, 1, 1, 1, day(2))


def test_republishing_rewrites_changed_months_alone(spark, data_root, tmp_path):
    data_dir, folder = f"{data_root}/sf0.01", f"{tmp_path}/published"
    old = feature_versions.features_as_of(spark, data_dir, feature_versions.YEAR_END_2023).toPandas()
    new = inputs.published_features(spark, data_dir).toPandas()
    feature_versions.publish_monthly(spark, feature_versions.features_as_of(spark, data_dir, feature_versions.YEAR_END_2023), folder)
    files = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "published/features").rglob("*.parquet")}
    before = files()
    changed = feature_versions.republish_changed_months(spark, data_dir, folder=folder).toPandas()
    # Against rows in memory: one version alone has a date, or a value differs.
    rows = {}
    for side, df in enumerate((old[old["symbol"].isin(new["symbol"])], new)):
        for r in df.astype(object).where(df.notna(), None).itertuples(index=False):
            rows.setdefault((r.symbol, r.date), [None, None])[side] = tuple(r)
    expected = {}
    for (symbol, date), (was, now) in rows.items():
        counts = expected.setdefault((symbol, date.replace(day=1)), [0, 0, 0])
        for i, yes in enumerate((was is not None, now is not None, was != now)):
            counts[i] += yes
    expected = {k: v for k, v in expected.items() if v[2]}
    assert expected
    assert {(r.symbol, r.month): [r.n_old, r.n_new, r.n_changed] for r in changed.itertuples()} == expected
    months = {f"month={m}" for _, m in expected}
    after = files()
    assert {f for f, t in before.items() if after.get(f) == t} == {f for f in before if f.split("/")[-2] not in months}
    published = feature_versions.read_published(spark, folder).drop("month").toPandas()
    gone = old[~old["symbol"].isin(new["symbol"])]
    key = ["symbol", "date"]
    want = pd.concat([new, gone]).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(published[want.columns].sort_values(key).reset_index(drop=True), want, check_dtype=False)
    assert feature_versions.republish_changed_months(spark, data_dir, folder=folder).isEmpty()
