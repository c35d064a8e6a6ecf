import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import effects
from quarry.plans import flights, punctuality
from tests.conftest import data_root


@pytest.mark.parametrize("numeric", [[], ["x"], ["x", "z"]])
def test_effects_equal_a_dense_ridge_fit(spark, numeric):
    rng = np.random.default_rng(2)
    groups, values = rng.integers(0, [9, 4], (300, 2)), rng.normal(size=(300, 2))
    y = groups @ [1.0, -2.0] + values @ [0.5, 3.0] + rng.normal(size=300) + 7
    rows = [(f"a{a}", f"b{b}", float(x), float(z), float(v)) for (a, b), (x, z), v in zip(groups, values, y, strict=True)]
    train = spark.createDataFrame(rows, "a string, b string, x double, z double, y double")
    model = effects.fit_effects(train, ["a", "b"], numeric, "y", penalty=1.5)

    dense = np.hstack([np.ones((300, 1)), np.eye(9)[groups[:, 0]], np.eye(4)[groups[:, 1]], values[:, :len(numeric)]])
    ridge = np.diag([0.0] + [1.5] * (dense.shape[1] - 1))
    want = dense @ np.linalg.solve(dense.T @ dense + ridge, dense.T @ y)
    found = effects.predict_effects(model, train, ["a", "b"], numeric).toPandas()
    assert np.abs(found.set_index("y").prediction.reindex(y).to_numpy() - want).max() < 1e-8
    assert model.where("value IS NULL").count() == 1 + len(numeric)

    new = spark.createDataFrame([("new", None, 0.0, 0.0)], "a string, b string, x double, z double")
    intercept = model.where("feature = 'intercept'").first().effect
    assert effects.predict_effects(model, new, ["a", "b"], numeric).first().prediction == intercept


def test_model_of_all_columns_scores_every_test_flight(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    scored = punctuality.all_columns_delay_regression(spark, root, str(tmp_path)).toPandas()
    assert sorted(scored.row_id) == sorted(r.row_id for r in flights.model_rows(spark, root).where("NOT is_train").collect())
    assert scored.prediction.notna().all()
    metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert metrics.n_test == len(scored) and metrics.mae < (scored.label - scored.label.mean()).abs().mean()
    model = spark.read.parquet(f"{tmp_path}/effects").toPandas()
    assert set(model.feature) == {"intercept", *punctuality.CATEGORIES, *punctuality.NUMERIC}


def test_percentiles_lie_within_their_rank_error(spark, tmp_path):
    few = spark.range(7).select(F.lit("few").alias("flight_no"), (F.col("id") * 3 - 5).alias("delay"))
    many = spark.range(60_000).select(F.lit("many").alias("flight_no"), (F.col("id") * 7919 % 1009).alias("delay"))
    day = F.date_add(F.lit("2020-01-01").cast("date"), F.pmod(F.col("delay"), F.lit(300)).cast("int")).cast("timestamp_ntz")
    none = spark.createDataFrame([("cancelled", None)], "flight_no string, delay long")
    timed = few.union(many).union(none).withColumn("scheduled_at", day)
    summaries = punctuality.monthly_delay_summaries(timed)
    for span in ("month IS NOT NULL", "month < '2020-04-01'"):
        found = {r.flight_no: r for r in punctuality.percentiles_of_summaries(summaries.where(span)).collect()}
        plain = timed.where(f"delay IS NOT NULL AND {span.replace('month', 'scheduled_at')}").toPandas()
        assert set(found) == set(plain.flight_no)
        for name, own in plain.groupby("flight_no").delay:
            assert found[name].n_flights == len(own)
            for q, value in ((0.5, found[name].median_delay), (0.9, found[name].p90_delay)):
                assert value in set(own) and (own < value).mean() <= q + 0.02 and (own <= value).mean() >= q - 0.02


def test_percentiles_of_all_flights(spark):
    root = os.path.join(data_root(), "sf0.01")
    found = punctuality.delay_percentiles(spark, root)
    exact = flights.schedule_times(flights.flights(spark, root)).where("delay IS NOT NULL").groupBy("flight_no").agg(
        F.count("*").alias("n"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median"))
    both = found.join(exact, "flight_no").toPandas()
    assert len(both) == found.count() == exact.count()
    assert (both.n == both.n_flights).all() and (both.median_delay == both["median"]).all()
