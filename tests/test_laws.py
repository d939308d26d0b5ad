"""Laws the jobs promise, checked on the test tables."""

import pytest
from pyspark.sql import functions as F

from starfit.operators.clean import active_users
from starfit.operators.model import fit_baseline
from starfit.operators.reports import histogram
from starfit.plans import common, ingest, models, summaries


def test_parsed_and_quarantined_lines_partition_the_input(spark, sf001):
    from starfit.sources import tables
    lines = tables.rating_lines(spark, sf001)
    good = ingest.parse_rating_lines(spark, sf001).select("file_name", "line_no")
    bad = ingest.quarantine_rating_lines(spark, sf001).select("file_name", "line_no")
    assert good.count() + bad.count() == lines.count()
    assert good.join(bad, ["file_name", "line_no"]).count() == 0


def test_shrinkage_never_grows_and_keeps_sign(spark, sf001):
    train = common.splits(spark, sf001).train
    plain = fit_baseline(train, 0.0, ("item",)).items.select("movie_id", "s", F.col("b_i").alias("b0"))
    for lam in [1.0, 3.0, 10.0]:
        shrunk = fit_baseline(train, lam, ("item",)).items.select("movie_id", F.col("b_i").alias("b"))
        bad = (plain.join(shrunk, "movie_id")
               .where((F.abs("b") > F.abs("b0") + 1e-12) | (F.signum("b") != F.signum("s"))))
        assert bad.count() == 0


def test_weighted_item_effects_sum_to_zero(spark, sf001):
    effects = models.fit_item_effects(spark, sf001)
    total = effects.agg(F.sum(F.col("n") * F.col("b_i"))).first()[0]
    assert abs(total) < 1e-6


def test_raising_min_ratings_never_adds(spark, sf001):
    valid = common.valid(spark, sf001)
    counts = [active_users(valid, m).count() for m in [1, 10, 50, 100]]
    assert counts == sorted(counts, reverse=True)
    totals = [sum(r["n"] for r in histogram(active_users(valid, m), "mean_rating", 30).collect())
              for m in [10, 50, 100]]
    assert totals == sorted(totals, reverse=True)


def test_latest_rating_rows_equal_distinct_pairs(spark, sf001):
    valid = common.valid(spark, sf001)
    latest = summaries.latest_rating_per_pair(spark, sf001)
    assert latest.count() == valid.select("user_id", "movie_id").distinct().count()
    assert latest.agg(F.sum("times")).first()[0] == valid.count()


def test_clean_copies_sum_to_valid_rows(spark, sf001):
    from starfit.functions.ratings import is_valid
    from starfit.sources import tables
    raw = tables.ratings(spark, sf001)
    clean = ingest.clean_ratings(spark, sf001)
    assert clean.agg(F.sum("copies")).first()[0] == raw.where(is_valid()).count()


@pytest.mark.parametrize("lam", [0.0])
def test_penalized_model_at_zero_is_the_plain_model(spark, sf001, lam):
    plain = {(r["effect"], r["id"]): r["b"] for r in models.fit_item_user_effects_reg(spark, sf001, lam).collect()}
    items = {("item", r["movie_id"]): r["b_i"] for r in models.fit_item_effects(spark, sf001).collect()}
    users = {("user", r["user_id"]): r["b_u"] for r in models.fit_user_effects(spark, sf001).collect()}
    for key, value in {**items, **users}.items():
        assert plain[key] == pytest.approx(value, abs=1e-12)
