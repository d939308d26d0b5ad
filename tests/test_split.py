"""Invariants of the stratified, seeded holdout split."""

import math

import pytest
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators.split import (
    bucket_prefix, dev_validation_split, holdout_size, quartile_breaks, stratified_draw,
    stratum_of, three_way_split)
from starfit.plans import common


@pytest.fixture(scope="module")
def valid(spark, sf001):
    from starfit.session import materialize
    return materialize(common.valid(spark, sf001))


def test_exact_holdout_sizes_per_stratum(valid):
    breaks = quartile_breaks(valid)
    strat = valid.withColumn("stratum", stratum_of(breaks))
    for prefix in [1, 2, 4]:
        drawn = stratified_draw(strat, 0.1, 1, prefix=prefix)
        got = {r["stratum"]: (r["n"], r["d"]) for r in drawn.groupBy("stratum").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("drawn").cast("int")).alias("d")).collect()}
        for n, d in got.values():
            assert d == math.ceil(n / 10)


def test_draw_does_not_depend_on_bucketing_or_partitioning(valid):
    breaks = quartile_breaks(valid)
    strat = valid.withColumn("stratum", stratum_of(breaks))
    a = stratified_draw(strat, 0.1, 1, prefix=1).where("drawn").select(*IDENTITY)
    b = stratified_draw(strat.repartition(7), 0.1, 1, prefix=3).where("drawn").select(*IDENTITY)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_holdout_size_is_exact_decimal():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(30,), (10,), (31,), (0,)], "n long")
    got = [r[0] for r in df.select(holdout_size("n", 0.1)).collect()]
    assert got == [3, 1, 4, 0]


def test_bucket_prefix_grows_with_input():
    assert bucket_prefix(1) == 1
    assert bucket_prefix(500_000) == 3
    assert bucket_prefix(10 ** 12) == 4


def test_refining_the_boundary_gives_the_same_draw(valid):
    breaks = quartile_breaks(valid)
    strat = valid.withColumn("stratum", stratum_of(breaks))
    plain = stratified_draw(strat, 0.1, 1, prefix=3).where("drawn").select(*IDENTITY)
    refined = stratified_draw(strat, 0.1, 1, prefix=1, max_ranked=5).where("drawn").select(*IDENTITY)
    assert plain.count() == refined.count()
    assert plain.exceptAll(refined).count() == 0


def test_validation_keys_occur_in_dev(valid):
    out = dev_validation_split(valid)
    dev = out.where("split = 'dev'")
    val = out.where("split = 'validation'")
    assert val.join(dev.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    per = out.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(((F.col("split") == "validation") | F.col("returned")).cast("int")).alias("d"))
    for row in per.collect():
        assert row["d"] == math.ceil(row["n"] / 10)


def test_three_way_labels_partition_the_ratings(valid):
    labelled = three_way_split(valid)
    assert labelled.count() == valid.count()
    assert labelled.select(*IDENTITY).distinct().count() == valid.count()
    labels = {r[0] for r in labelled.select("split").distinct().collect()}
    assert labels <= {"train", "test", "validation", "dropped"}
    train = labelled.where("split = 'train'")
    test = labelled.where("split = 'test'")
    assert test.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0


def test_three_way_is_reproducible(valid):
    a = three_way_split(valid)
    b = three_way_split(valid.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_value_gives_one_stratum(spark):
    import datetime as dt
    rows = [(u, m, 4.0, dt.datetime(2001, 1, 1, 0, 0, u)) for u in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    assert quartile_breaks(df) == [4.0]
    out = dev_validation_split(df)
    assert {r[0] for r in out.select("stratum").distinct().collect()} == {1}
    drawn = out.where("split = 'validation' or returned").count()
    assert drawn == math.ceil(25 / 10)


def test_the_split_writes_undrawn_ratings_once(spark, valid, monkeypatch):
    from starfit.operators import split
    written = []

    def counted(df, *args):
        stored = store(df, *args)
        written.append(stored.count())
        return stored

    store = split.materialize
    monkeypatch.setattr(split, "materialize", counted)
    three_way_split(valid)
    # Every rating once, then the drawn ones (a tenth, and a fifth of the rest) with their labels.
    assert sum(written) < 1.4 * valid.count()
