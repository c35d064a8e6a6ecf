import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket
from quarry.operators import regression
from quarry.plans.flights import schedule_times


def test_delay_across_midnight(spark):
    f = spark.createDataFrame([
        (1, "UM-1", "05/01/20", "23:29", "06/01/20", "00:13"),
        (1, "UM-1", "05/01/20", "23:29", "06/01/20", "00:13"),
        (2, "UM-1", "05/01/20", "10:00", "05/01/20", "09:50"),
        (3, "UM-2", "31/12/20", "23:50", None, None),
    ], "row_id bigint, flight_no string, date string, time string, actual_date string, actual_time string")
    got = {r.row_id: (r.scheduled_at, r.day_offset, r.delay) for r in schedule_times(f).collect()}
    assert got[1] == (dt.datetime(2020, 1, 5, 23, 29), 1, 44)
    assert got[2][2] == -10
    assert got[3] == (dt.datetime(2020, 12, 31, 23, 50), None, None)


def test_delay_does_not_depend_on_the_session_time_zone(spark):
    # In New York the clocks go forward at 02:00 on 8 March 2020.
    f = spark.createDataFrame([(1, "UM-1", "08/03/20", "01:30", "08/03/20", "02:30")],
                              "row_id bigint, flight_no string, date string, time string, actual_date string, actual_time string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert schedule_times(f).first().delay == 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_md5_bucket_is_stable(spark):
    df = spark.range(0, 200).select(F.col("id").alias("k"))
    b1 = {r.k: r.b for r in df.select("k", md5_bucket(F.col("k")).alias("b")).collect()}
    b2 = {r.k: r.b for r in df.repartition(7).select("k", md5_bucket(F.col("k")).alias("b")).collect()}
    assert b1 == b2 and all(0 <= v < 100 for v in b1.values())
    # 12 -> md5 c20ad4d76fe97759aa27a0c99bff6710 -> 0xc20ad4d7 = 3255489751 -> 51
    assert b1[12] == 51


def test_one_hot_fit_predicts_training_means(spark):
    train = spark.createDataFrame(
        [("A", 1.0), ("A", 3.0), ("B", 10.0), ("C", 5.0), ("C", 6.0), ("C", 7.0)], "cat string, label double")
    model = regression.fit(train, "cat", "label")
    test = spark.createDataFrame([("A", 0.0), ("C", 0.0), ("Z", 0.0)], "cat string, label double")
    preds = {r.cat: r.prediction for r in regression.predict(model, test, "cat").collect()}
    assert set(preds) == {"A", "C"}
    assert abs(preds["A"] - 2.0) < 1e-9 and abs(preds["C"] - 6.0) < 1e-9
    idx = {r.cat: r.i for r in regression.category_index(model, test, "cat", "i").collect()}
    assert idx == {"A": 0, "C": 2, "Z": None}


def test_metrics_example(spark):
    p = spark.createDataFrame([(8.0, 7.0), (8.0, 9.0), (11.0, 11.0)], "label double, prediction double")
    m = regression.metrics(p).first()
    assert m.n_test == 3
    assert round(m.mae, 6) == 0.666667 and round(m.rmse, 6) == 0.816497 and round(m.r2, 6) == 0.666667


def test_coefficients_give_each_flight_its_mean_training_delay(spark):
    import os

    from quarry.plans import flights
    from tests.conftest import data_root

    root = os.path.join(data_root(), "sf0.001")
    rows = flights.model_rows(spark, root).where("is_train").toPandas()
    means = rows.groupby("flight_no")["label"].mean()
    coef = flights.delay_model_coefficients(spark, root).toPandas()
    intercept = coef[coef.flight_no.isna()].coefficient.iloc[0]
    fitted = coef[coef.flight_no.notna()].set_index("flight_no")
    assert sorted(fitted.index) == sorted(means.index)
    assert sorted(fitted.flight_index) == list(range(len(fitted)))
    assert fitted.loc[max(fitted.index)].coefficient == 0.0  # the last flight number is the base level
    for flight, mean in means.items():
        assert abs(intercept + fitted.loc[flight].coefficient - mean) < 1e-6


def test_cancelled_flight_with_a_date_has_no_day_offset(spark):
    f = spark.createDataFrame([(1, "UM-1", "05/01/20", "23:29", "06/01/20", None)],
                              "row_id bigint, flight_no string, date string, time string, actual_date string, actual_time string")
    row = schedule_times(f).first()
    assert (row.actual_at, row.day_offset, row.delay) == (None, None, None)


def test_fit_with_one_and_with_many_categories(spark):
    one = spark.createDataFrame([("A", 1.0), ("A", 4.0)], "cat string, label double")
    assert regression.predict(regression.fit(one, "cat", "label"), one, "cat").first().prediction == 2.5
    assert [tuple(r) for r in regression.coefficients(regression.fit(one, "cat", "label"), "cat").collect()] == [
        (None, None, 2.5), ("A", 0, 0.0)]
    many = spark.range(15000).selectExpr("concat('f', id % 5000) AS cat", "cast(id * 7 % 1009 AS double) AS label")
    got = regression.predict(regression.fit(many, "cat", "label"), many, "cat").toPandas()
    assert (got.groupby("cat").label.mean() - got.groupby("cat").prediction.first()).abs().max() < 1e-9


def test_slopes_equal_dense_least_squares(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    x, group = rng.normal(size=(60, 2)), rng.integers(0, 5, 60)
    y = x @ [2.0, -1.0] + group + rng.normal(size=60)
    rows = [(f"g{g}", float(a), float(b), float(c)) for g, (a, b), c in zip(group, x, y)]
    train = spark.createDataFrame(rows, "cat string, a double, b double, label double")
    dense = np.linalg.lstsq(np.hstack([x, np.eye(5)[group]]), y, rcond=None)[0][:2]
    assert np.allclose(regression.fit_slopes(train, "cat", ["a", "b"], "label"), dense)
