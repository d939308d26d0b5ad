"""Sketch-based summaries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from starfit.plans import common, summaries


def test_quantiles_within_rank_error(spark, sf001):
    valid = common.valid(spark, sf001)
    values = sorted(r[0] for r in valid.select("rating").collect())
    n = len(values)
    got = {r["q"]: r["value"] for r in summaries.approx_rating_quantiles(spark, sf001).collect()}
    assert got[0.0] == values[0] and got[1.0] == values[-1]
    for q in [0.25, 0.5, 0.75]:
        target = max(1, math.ceil(q * n))
        ranks = [j + 1 for j, v in enumerate(values) if v == got[q]]
        assert min(abs(j - target) for j in ranks) <= 0.01 * n


def test_distinct_raters_estimate(spark, sf001):
    exact = {r["movie_id"]: r["users"] for r in
             common.valid(spark, sf001).groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("users")).collect()}
    est = {r["movie_id"]: r["users_est"] for r in
           summaries.approx_distinct_raters_per_movie(spark, sf001).collect()}
    assert set(est) == set(exact)
    for movie, users in exact.items():
        if users <= 100:
            assert est[movie] == users
        assert abs(est[movie] - users) <= 0.10 * users


def test_top_movies(spark, sf001):
    counts = sorted((r["n"] for r in common.valid(spark, sf001).groupBy("movie_id")
                     .agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    got = summaries.approx_top_movies_by_count(spark, sf001, k=10).collect()
    assert len(got) == 10
    assert sorted((r["n_est"] for r in got), reverse=True) == counts[:10]
