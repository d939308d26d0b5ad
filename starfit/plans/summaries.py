"""Per-movie and per-user summaries of the valid ratings, exact and sketched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.ratings import IDENTITY, is_valid
from starfit.operators import clean as ops
from starfit.operators import sketches
from starfit.plans import common
from starfit.plans.oracle_sql import VALID_CTE
from starfit.sources import tables


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: valid ratings, distinct raters and mean rating."""
    return ops.movie_rating_counts(common.valid(spark, data_dir))


MOVIE_RATING_COUNTS_SQL = "WITH" + VALID_CTE + """
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM valid GROUP BY movie_id
"""


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: valid ratings, distinct movies and mean rating."""
    return ops.user_mean_ratings(common.valid(spark, data_dir))


USER_MEAN_RATINGS_SQL = "WITH" + VALID_CTE + """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
FROM valid GROUP BY user_id
"""


def active_users(spark: SparkSession, data_dir: str, min_ratings: int = 100) -> DataFrame:
    """Users with at least ``min_ratings`` valid ratings and their raw mean rating."""
    return ops.active_users(common.valid(spark, data_dir), min_ratings)


ACTIVE_USERS_SQL = "WITH" + VALID_CTE + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating
FROM valid GROUP BY user_id HAVING count(*) >= 100
"""


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid rating of each movie, with how often they rated it."""
    return ops.latest_rating_per_pair(common.valid(spark, data_dir))


LATEST_RATING_PER_PAIR_SQL = "WITH" + VALID_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS times
  FROM valid
)
SELECT user_id, movie_id, rating, rated_at, times FROM ranked WHERE rn = 1
"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile breaks of valid ratings from a mergeable quantile sketch
    (rank error at most 1/10000 of the rows); minimum and maximum are exact."""
    return sketches.approx_quartiles(common.valid(spark, data_dir), "rating")


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per movie estimated with HyperLogLog sketches.

    A sketch ignores repeats by itself, so repeated ratings need not be removed first.
    """
    rated = tables.ratings(spark, data_dir, IDENTITY).where(is_valid())
    return sketches.approx_distinct_per_key(rated, "movie_id", "user_id", "users_est")


def approx_top_movies_by_count(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most-rated movies in one aggregation pass."""
    return sketches.top_keys_by_count(common.valid(spark, data_dir), "movie_id", k, "n_est")
