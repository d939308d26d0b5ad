"""Ranking and distribution reports over fitted effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.operators.clean import active_users
from starfit.operators.model import check_lambda, fit_baseline, global_mean, item_effects
from starfit.operators.recommend import top_n_per_user
from starfit.operators.reports import histogram, shrinkage, top_k
from starfit.plans import common
from starfit.plans.oracle_sql import SPLIT_CTES, VALID_CTE, baseline_ctes
from starfit.session import materialize
from starfit.sources import tables


def top_items(ratings_df: DataFrame, movies: DataFrame, lam: float = 3.0, k: int = 10) -> DataFrame:
    """The k movies of highest penalized effect b_i = s / (n + lam), with title and n.

    Ties go to the smaller movie_id; ranks beyond k are cut even when tied.
    """
    lam = check_lambda(lam)
    mu = global_mean(ratings_df)
    effects = item_effects(ratings_df, mu, lam)
    best = top_k(effects, k, [F.desc("b_i"), F.asc("movie_id")])
    # The catalog lookup happens after the cut, on k rows only.
    titles = movies.select("movie_id", "title")
    return (best.join(titles, "movie_id", "left")
            .select("rank", "movie_id", "title", "b_i", F.col("n").cast("bigint").alias("n"))
            .orderBy("rank"))


def top_items_all_ratings(spark: SparkSession, data_dir: str, lam: float = 3.0,
                          k: int = 10) -> DataFrame:
    """Which ten movies rate best once thinly rated ones are discounted (all valid ratings)."""
    valid = materialize(common.valid(spark, data_dir))
    return top_items(valid, tables.movies(spark, data_dir, ["movie_id", "title"]), lam, k)


def _top_items_sql(src: str, lam: str = "3.0", k: int = 10) -> str:
    return f""",
mu AS (SELECT avg(rating) AS mu FROM {src}),
eff AS (
  SELECT movie_id, count(*) AS n,
         (sum(rating) - count(*) * (SELECT mu FROM mu)) / (count(*) + {lam}) AS b_i
  FROM {src} GROUP BY movie_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY b_i DESC, movie_id) AS rank FROM eff)
SELECT CAST(rank AS INTEGER) AS rank, r.movie_id, m.title, b_i, n
FROM ranked r LEFT JOIN movies m USING (movie_id)
WHERE rank <= {k}
ORDER BY rank
"""


TOP_ITEMS_ALL_RATINGS_SQL = "WITH" + VALID_CTE + _top_items_sql("valid")


def top_items_report(spark: SparkSession, data_dir: str, lam: float = 3.0, k: int = 10) -> DataFrame:
    """The ten train movies of highest penalized effect, with title and training count."""
    parts = common.splits(spark, data_dir)
    return top_items(parts.train, tables.movies(spark, data_dir, ["movie_id", "title"]), lam, k)


TOP_ITEMS_REPORT_SQL = SPLIT_CTES + _top_items_sql("train")


def item_effect_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of the unpenalized train movie effects."""
    train = common.splits(spark, data_dir).train
    mu = global_mean(train)
    return histogram(item_effects(train, mu, 0.0), "b_i", bins)


def _histogram_sql(values: str, col: str, bins: int) -> str:
    return f""",
mm AS (SELECT min({col}) AS lo, max({col}) AS hi FROM {values}),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0
              ELSE least(CAST(floor(({col} - lo) / (hi - lo) * {bins}) AS INTEGER), {bins - 1})
         END AS bin
  FROM {values}, mm
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b.i AS INTEGER) AS bin,
       lo + b.i * (hi - lo) / {bins} AS lo,
       lo + (b.i + 1) * (hi - lo) / {bins} AS hi,
       coalesce(n, 0) AS n
FROM range(0, {bins}) b(i) CROSS JOIN mm LEFT JOIN counts c ON c.bin = b.i
WHERE mm.lo IS NOT NULL
"""


ITEM_EFFECT_HISTOGRAM_SQL = SPLIT_CTES + """,
tmu AS (SELECT avg(rating) AS mu FROM train),
eff AS (SELECT movie_id, (sum(rating) - count(*) * (SELECT mu FROM tmu)) / count(*) AS b_i
        FROM train GROUP BY movie_id)""" + _histogram_sql("eff", "b_i", 10)


def user_mean_histogram(spark: SparkSession, data_dir: str, min_ratings: int = 100,
                        bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of the raw mean rating of train users with at least
    ``min_ratings`` train ratings."""
    train = common.splits(spark, data_dir).train
    return histogram(active_users(train, min_ratings), "mean_rating", bins)


USER_MEAN_HISTOGRAM_SQL = SPLIT_CTES + """,
um AS (SELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY user_id
       HAVING count(*) >= 100)""" + _histogram_sql("um", "mean_rating", 30)


def shrinkage_report(spark: SparkSession, data_dir: str, lam: float = 3.0) -> DataFrame:
    """Per train movie: plain and penalized effects, n and sqrt(n)."""
    train = common.splits(spark, data_dir).train
    mu = global_mean(train)
    return shrinkage(item_effects(train, mu, 0.0), lam)


SHRINKAGE_REPORT_SQL = SPLIT_CTES + """,
tmu AS (SELECT avg(rating) AS mu FROM train),
s AS (SELECT movie_id, count(*) AS n, sum(rating) - count(*) * (SELECT mu FROM tmu) AS s
      FROM train GROUP BY movie_id)
SELECT movie_id, s / n AS original, s / (n + 3.0) AS regularized, n, sqrt(n) AS size FROM s
"""


def recommend_top_n_per_user(spark: SparkSession, data_dir: str, lam: float = 5.5,
                             k: int = 10) -> DataFrame:
    """For every user, the k movies they have not rated with the highest prediction
    from the model fitted on all valid ratings."""
    valid = materialize(common.valid(spark, data_dir))
    model = fit_baseline(valid, lam)
    return top_n_per_user(model, valid, k)


RECOMMEND_TOP_N_PER_USER_SQL = "WITH" + VALID_CTE + "," + baseline_ctes("valid", "5.5") + """,
rated AS (SELECT DISTINCT user_id, movie_id FROM valid),
cand AS (
  SELECT u.user_id, b.movie_id, (SELECT mu FROM mu) + b.b_i + u.b_u AS pred
  FROM bu u CROSS JOIN bi b
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.movie_id = b.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, movie_id) AS rank
  FROM cand
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, pred FROM ranked WHERE rank <= 10
"""


def write_recommendations(spark: SparkSession, data_dir: str, out_root: str, lam: float = 5.5,
                          k: int = 10) -> str:
    """Store the top-k recommendations per user as a new committed table version."""
    from starfit.sources import sinks
    return sinks.write_table(recommend_top_n_per_user(spark, data_dir, lam, k), out_root,
                             "recommendations")
