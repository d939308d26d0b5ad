"""Jobs stay exact when one movie holds a third of all ratings and one user a tenth.

The tables are made up for the test.
"""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from starfit.plans import reports, splits, tuning
from tests.helpers import duck, same_rows


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rng = np.random.default_rng(17)
    n = 3000
    movie = np.where(rng.random(n) < 1 / 3, 318, rng.integers(1, 60, n))
    user = np.where(rng.random(n) < 0.1, 999999, rng.integers(1, 250, n))
    rating = rng.integers(1, 11, n) / 2.0
    start = dt.datetime(2003, 1, 1)
    rated = [start + dt.timedelta(seconds=int(s)) for s in rng.integers(0, 10 ** 8, n)]
    ratings = pd.DataFrame({"user_id": user.astype("int64"), "movie_id": movie.astype("int64"),
                            "rating": rating, "rated_at": rated,
                            "ingested_at": [t + dt.timedelta(minutes=5) for t in rated]})
    ratings["rated_at"] = ratings["rated_at"].astype("datetime64[us]")
    ratings["ingested_at"] = ratings["ingested_at"].astype("datetime64[us]")
    movies = pd.DataFrame({"movie_id": np.arange(1, 60, dtype="int64").tolist() + [318],
                           "title": [f"Movie {i}" for i in range(1, 60)] + ["Hot Movie"],
                           "genres": ["Drama"] * 60})
    folder = tmp_path_factory.mktemp("skewed")
    ratings.to_parquet(os.path.join(folder, "ratings.parquet"), index=False)
    movies.to_parquet(os.path.join(folder, "movies.parquet"), index=False)
    return str(folder)


@pytest.mark.parametrize("job,sql", [
    (splits.split_three_way, splits.SPLIT_THREE_WAY_SQL),
    (tuning.model_comparison, tuning.MODEL_COMPARISON_SQL),
    (reports.recommend_top_n_per_user, reports.RECOMMEND_TOP_N_PER_USER_SQL),
    (reports.top_items_all_ratings, reports.TOP_ITEMS_ALL_RATINGS_SQL),
], ids=["split", "comparison", "recommend", "top_items"])
def test_skewed_job_matches_sql(spark, skewed_dir, job, sql):
    got = job(spark, skewed_dir).toPandas()
    problem = same_rows(got, duck(sql, skewed_dir))
    assert problem is None, problem
