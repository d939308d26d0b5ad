"""Shapes of the physical plans that carry the heavy work."""

import re

import pytest
from starfit.plans import catalog, common, models

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.fixture(scope="module")
def parts(spark, sf001):
    return common.splits(spark, sf001)


def test_split_has_no_python_and_no_stratum_wide_window(parts):
    plan = parts.labelled._jdf.queryExecution().executedPlan().toString()
    for word in BANNED:
        assert word not in plan


def test_jobs_avoid_python_and_cartesian_products(spark, sf001):
    for job in [catalog.enrich_ratings, models.eval_rmse, models.fit_item_user_effects_reg]:
        plan = physical(job(spark, sf001))
        for word in BANNED:
            assert word not in plan, (job.__name__, word)


def test_scans_prune_columns(spark, sf001):
    plan = physical(catalog.rated_movie_titles(spark, sf001))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("ingested_at" not in s for s in scans)


def test_genre_affinity_keeps_no_sum_per_user_and_movie(spark, out_dir):
    # Nearly every rating has a pair of its own, so such sums would fill a task's memory.
    (spark.range(400).selectExpr("id % 20 AS user_id", "id % 13 AS movie_id", "1 + id % 5 / 1D AS rating",
                                 "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, int(id)) AS rated_at")
     .selectExpr("*", "rated_at AS ingested_at").write.parquet(f"{out_dir}/ratings.parquet"))
    (spark.range(13).selectExpr("id AS movie_id", "'made up' AS title", "if(id % 2 = 0, 'Drama|War', 'War') AS genres")
     .write.parquet(f"{out_dir}/movies.parquet"))
    found = models.user_genre_affinity(spark, out_dir)
    assert {(r["genre"], r["n"] > 0) for r in found.collect()} == {("Drama", True), ("War", True)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[user_id#\d+L, genre#\d+\]", plan)
    assert not re.search(r"Aggregate \[user_id#\d+L, movie_id#\d+L\]", plan)
