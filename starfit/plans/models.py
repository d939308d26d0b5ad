"""Jobs that fit the baseline predictors and score held-out ratings.

Unless a job says otherwise, models are fitted on the ``train`` part of the
three-way split and scored on ``test``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators.evaluate import rmse
from starfit.operators.factorization import factor_report, factorize_residuals, residual_components
from starfit.operators.joint import JointFit, joint_effects
from starfit.operators.model import BaselineModel, fit_baseline
from starfit.plans import common
from starfit.plans.oracle_sql import SPLIT_CTES, VALID_CTE, baseline_ctes, predictions
from starfit.session import materialize, scratch_path
from starfit.sources import sinks, tables

#: Penalty of the final movie-plus-user model chosen on train and test.
TUNED_LAMBDA = 4.75
#: Penalty of the production model (the final tuned choice).
PRODUCTION_LAMBDA = 5.5


def fit_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the train mean for every test rating: mu, train_rows, test_rows, rmse."""
    parts = common.splits(spark, data_dir)
    stats = parts.train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("rows")).first()
    mu = stats["mu"]
    err = F.col("rating") - F.lit(mu)
    return parts.test.agg(
        F.lit(mu).cast("double").alias("mu"),
        F.lit(int(stats["rows"])).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


FIT_GLOBAL_MEAN_SQL = SPLIT_CTES + """
SELECT (SELECT avg(rating) FROM train) AS mu,
       (SELECT count(*) FROM train) AS train_rows,
       count(*) AS test_rows,
       sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) AS rmse
FROM test
"""


def fit_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized movie effects on train: movie_id, n, b_i."""
    model = fit_baseline(common.splits(spark, data_dir).train, 0.0, ("item",))
    return model.items.select("movie_id", F.col("n").cast("bigint"), "b_i")


FIT_ITEM_EFFECTS_SQL = SPLIT_CTES + "," + baseline_ctes("train", "0.0") + """
SELECT movie_id, n, b_i FROM bi
"""


def fit_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized user effects on train after movie effects: user_id, n, b_u."""
    model = fit_baseline(common.splits(spark, data_dir).train, 0.0)
    return model.users.select("user_id", F.col("n").cast("bigint"), "b_u")


FIT_USER_EFFECTS_SQL = SPLIT_CTES + "," + baseline_ctes("train", "0.0") + """
SELECT user_id, n, b_u FROM bu
"""


def fit_item_effects_reg(spark: SparkSession, data_dir: str, lam: float = 3.0) -> DataFrame:
    """Penalized movie effects on train with their residual sum: movie_id, n, s, b_i."""
    model = fit_baseline(common.splits(spark, data_dir).train, lam, ("item",))
    return model.items.select("movie_id", F.col("n").cast("bigint"), "s", "b_i")


FIT_ITEM_EFFECTS_REG_SQL = SPLIT_CTES + "," + baseline_ctes("train", "3.0") + """
SELECT movie_id, n, s, b_i FROM bi
"""


def fit_item_user_effects_reg(spark: SparkSession, data_dir: str,
                              lam: float = TUNED_LAMBDA) -> DataFrame:
    """Penalized movie then user effects on train, in long form: effect, id, n, b."""
    return fit_baseline(common.splits(spark, data_dir).train, lam).long_form()


FIT_ITEM_USER_EFFECTS_REG_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """
SELECT 'item' AS effect, movie_id AS id, n, b_i AS b FROM bi
UNION ALL
SELECT 'user' AS effect, user_id AS id, n, b_u AS b FROM bu
"""


def predict_ratings(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Test and validation rows with pred from the train model (null for unseen keys)."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    held = parts.labelled.where(F.col("split").isin("test", "validation"))
    return model.predict(held).select(*IDENTITY, "split", "pred")


PREDICT_RATINGS_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
held AS (SELECT * FROM labelled WHERE split IN ('test', 'validation'))
SELECT user_id, movie_id, rating, rated_at, split, pred FROM (""" + predictions("held") + ")"


def eval_rmse(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Test RMSE of the train model with the count of unpredicted rows."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    return rmse(model.predict(parts.test))


EVAL_RMSE_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("test") + """)
SELECT count(*) AS n, count(*) - count(pred) AS n_missing,
       CASE WHEN count(*) = count(pred) THEN sqrt(avg(power(rating - pred, 2))) END AS rmse
FROM p
"""


def per_user_rmse(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Per test user: n, mean error and RMSE of the train model."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    err = F.col("rating") - F.col("pred")
    return (model.predict(parts.test)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_error"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


PER_USER_RMSE_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("test") + """)
SELECT user_id, count(*) AS n, avg(rating - pred) AS mean_error,
       sqrt(avg(power(rating - pred, 2))) AS rmse
FROM p GROUP BY user_id
"""


def rmse_by_rating_value(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Per true test rating value: n, mean prediction, mean error and RMSE."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    err = F.col("rating") - F.col("pred")
    return (model.predict(parts.test)
            .groupBy("rating")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("pred").alias("mean_pred"),
                 F.avg(err).alias("mean_error"), F.sqrt(F.avg(err * err)).alias("rmse")))


RMSE_BY_RATING_VALUE_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("test") + """)
SELECT rating, count(*) AS n, avg(pred) AS mean_pred, avg(rating - pred) AS mean_error,
       sqrt(avg(power(rating - pred, 2))) AS rmse
FROM p GROUP BY rating
"""

#: User activity buckets by train row count: label and lowest count, in order.
ACTIVITY_BUCKETS = [("1-9", 1), ("10-29", 10), ("30-99", 30), ("100-299", 100), ("300+", 300)]


def activity_bucket(count_col: str) -> F.Column:
    """Label of the activity bucket holding a user's train row count."""
    c = F.col(count_col)
    expr = None
    for (label, _), (_, next_low) in zip(ACTIVITY_BUCKETS, ACTIVITY_BUCKETS[1:]):
        expr = F.when(c < next_low, label) if expr is None else expr.when(c < next_low, label)
    return expr.otherwise(ACTIVITY_BUCKETS[-1][0])


def rmse_by_activity_bucket(spark: SparkSession, data_dir: str,
                            lam: float = TUNED_LAMBDA) -> DataFrame:
    """Test RMSE by the user's number of train ratings (1-9, 10-29, 30-99, 100-299, 300+)."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    # One lookup per key: the user table carries both b_u and the bucket.
    users = model.users.select("user_id", "b_u", activity_bucket("n").alias("bucket"))
    pred = F.lit(model.mu) + F.col("b_i") + F.col("b_u")
    scored = (parts.test.join(model.items.select("movie_id", "b_i"), "movie_id", "left")
              .join(users, "user_id", "inner")
              .withColumn("pred", pred))
    err = F.col("rating") - F.col("pred")
    return (scored
            .groupBy("bucket")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


RMSE_BY_ACTIVITY_BUCKET_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("test") + """),
b AS (SELECT user_id, CASE WHEN n < 10 THEN '1-9' WHEN n < 30 THEN '10-29'
                           WHEN n < 100 THEN '30-99' WHEN n < 300 THEN '100-299'
                           ELSE '300+' END AS bucket FROM bu)
SELECT bucket, count(DISTINCT user_id) AS users, count(*) AS n,
       sqrt(avg(power(rating - pred, 2))) AS rmse
FROM p JOIN b USING (user_id) GROUP BY bucket
"""


def genre_group_effects(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Mean train residual of the movie-plus-user model per unsplit genres string."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    resid = model.predict(parts.train).withColumn("residual", F.col("rating") - F.col("pred"))
    # Reduce to one row per movie first, so the catalog join sees each movie once.
    per_movie = (resid.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("residual").alias("r")))
    genres = tables.movies(spark, data_dir, ["movie_id", "genres"])
    return (per_movie.join(genres, "movie_id", "left")
            .groupBy("genres")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("n").alias("n"),
                 (F.sum("r") / F.sum("n")).alias("b_g")))


GENRE_GROUP_EFFECTS_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("train") + """)
SELECT m.genres, count(DISTINCT p.movie_id) AS movies, count(*) AS n,
       avg(rating - pred) AS b_g
FROM p LEFT JOIN movies m USING (movie_id) GROUP BY m.genres
"""


def fit_production_model(spark: SparkSession, data_dir: str,
                         lam: float = PRODUCTION_LAMBDA) -> DataFrame:
    """The final penalized movie-plus-user model on all valid ratings, in long form
    with a 'mean' row."""
    valid = materialize(common.valid(spark, data_dir))
    return fit_baseline(valid, lam).long_form(include_mean=True)


FIT_PRODUCTION_MODEL_SQL = "WITH" + VALID_CTE + "," + baseline_ctes("valid", "5.5") + """
SELECT 'mean' AS effect, CAST(NULL AS BIGINT) AS id, rows AS n, mu AS b FROM mu
UNION ALL
SELECT 'item', movie_id, n, b_i FROM bi
UNION ALL
SELECT 'user', user_id, n, b_u FROM bu
"""


def model_tables(model_long: DataFrame) -> dict[str, DataFrame]:
    """Split a long-form model into tables ``mean``, ``item_effects``, ``user_effects``."""
    return {
        "mean": model_long.where(F.col("effect") == "mean").select(F.col("n").alias("rows"),
                                                                   F.col("b").alias("mu")),
        "item_effects": model_long.where(F.col("effect") == "item").select(
            F.col("id").alias("movie_id"), "n", F.col("b").alias("b_i")),
        "user_effects": model_long.where(F.col("effect") == "user").select(
            F.col("id").alias("user_id"), "n", F.col("b").alias("b_u")),
    }


def save_model(model_long: DataFrame, root: str, name: str = "model") -> str:
    """Store a long-form model as one committed group of three tables, so a new model
    replaces the previous one only when all of its tables are written."""
    return sinks.write_group(model_tables(model_long), root, name)


def load_model(spark: SparkSession, root: str, name: str = "model") -> BaselineModel:
    """Reload a stored model as a :class:`~starfit.operators.model.BaselineModel`."""
    group = sinks.read_group(spark, root, name)
    mean = group["mean"].first()
    return BaselineModel(mu=mean["mu"], rows=int(mean["rows"]), lam=float("nan"),
                         items=group["item_effects"], users=group["user_effects"])


def write_model(spark: SparkSession, data_dir: str, out_root: str, lam: float = PRODUCTION_LAMBDA,
                fit_on: str = "all") -> str:
    """Fit the movie-plus-user model on all valid ratings (``fit_on='all'``) or on a part
    of the split (``'train'`` or ``'dev'``) and store it as group ``model``."""
    if fit_on == "all":
        rows = materialize(common.valid(spark, data_dir))
    else:
        rows = getattr(common.splits(spark, data_dir), fit_on)
    return save_model(fit_baseline(rows, lam).long_form(include_mean=True), out_root)


def score_with_saved_model(spark: SparkSession, data_dir: str, lam: float = PRODUCTION_LAMBDA,
                           model_root: str | None = None) -> DataFrame:
    """Fit on dev, store the model, reload it and score validation without refitting."""
    parts = common.splits(spark, data_dir)
    root = model_root or scratch_path(spark, "model")
    save_model(fit_baseline(parts.dev, lam).long_form(include_mean=True), root)
    reloaded = load_model(spark, root)
    return reloaded.predict(parts.validation).select(*IDENTITY, "pred")


SCORE_WITH_SAVED_MODEL_SQL = SPLIT_CTES + "," + baseline_ctes("dev", "5.5") + """
SELECT user_id, movie_id, rating, rated_at, pred FROM (""" + predictions("validation") + ")"


def joint_effects_fit(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA,
                      tol: float = 1e-9) -> DataFrame:
    """The exact penalized least-squares movie and user effects on train, in long form."""
    fit = joint_effects(common.splits(spark, data_dir).train, lam, tol)
    return joint_long_form(fit)


def joint_long_form(fit: JointFit) -> DataFrame:
    return (fit.items.select(F.lit("item").alias("effect"), F.col("movie_id").alias("id"), "n", "b")
            .unionByName(fit.users.select(F.lit("user").alias("effect"),
                                          F.col("user_id").alias("id"), "n", "b")))


def write_joint_fit(spark: SparkSession, data_dir: str, out_root: str,
                    lam: float = TUNED_LAMBDA, tol: float = 1e-9) -> dict[str, str]:
    """Store the joint fit's movie and user effect tables and a one-row fit log
    (penalty, iterations, bound on the distance to the exact answer)."""
    fit = joint_effects(common.splits(spark, data_dir).train, lam, tol)
    log = spark.createDataFrame([(float(lam), float(fit.mu), fit.iterations, fit.error_bound)],
                                "lam double, mu double, iterations int, error_bound double")
    return {
        "joint_item_effects": sinks.write_table(fit.items, out_root, "joint_item_effects"),
        "joint_user_effects": sinks.write_table(fit.users, out_root, "joint_user_effects"),
        "joint_fit_log": sinks.write_table(log, out_root, "joint_fit_log"),
    }


def matrix_factorization(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA,
                         rank: int = 10, reg: float = 0.1, iterations: int = 10) -> DataFrame:
    """ALS factors fitted to the train residuals of the movie-plus-user model; test RMSE
    of the baseline alone and with the factor term (null without ratings)."""
    parts = common.splits(spark, data_dir)
    baseline = fit_baseline(parts.train, lam)
    if not baseline.rows:
        nothing = [(model, int(rank), float(reg), 0, 0, None) for model in ("baseline", "baseline_plus_factors")]
        return spark.createDataFrame(nothing, "model string, rank int, reg double, n bigint, n_missing bigint, rmse double")
    fit = factorize_residuals(parts.train, baseline, rank, reg, iterations)
    return factor_report(fit, parts.test, rank, reg)


def pca_of_residuals(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA,
                     k: int = 3) -> DataFrame:
    """Leading principal axes of the user-by-movie train residual matrix: per component
    its singular value and every movie's loading (similar movies load alike)."""
    parts = common.splits(spark, data_dir)
    baseline = fit_baseline(parts.train, lam)
    resid = baseline.predict(parts.train).select(
        "user_id", "movie_id", (F.col("rating") - F.col("pred")).alias("residual"))
    loadings, values = residual_components(resid, k)
    singular = spark.createDataFrame([(c + 1, v) for c, v in enumerate(values)],
                                     "component int, singular_value double")
    # k rows: a bound set by the caller.
    return (loadings.join(F.broadcast(singular), "component")
            .select("component", "singular_value", "movie_id", "loading"))


#: Genre strings that name no genre.
NO_GENRE = ["", "(no genres listed)"]


def user_genre_affinity(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Per user and genre, how much the user's train ratings of that genre beat the
    movie-plus-user model: n, mean residual, and the residual sum shrunk by
    (n + lam). This is the "users who like a genre rate it higher" effect."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    resid = model.predict(parts.train).withColumn("residual", F.col("rating") - F.col("pred"))
    genres = (tables.movies(spark, data_dir, ["movie_id", "genres"])
              .where(~F.col("genres").isin(*NO_GENRE))
              .select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
              .where(F.col("genre") != "").distinct())
    # Few users rate a movie twice, so a table of (user, movie) sums would hold nearly every rating in memory.
    return (resid.select("user_id", "movie_id", "residual").join(genres, "movie_id")
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("residual").alias("r"))
            .select("user_id", "genre", "n", (F.col("r") / F.col("n")).alias("mean_residual"),
                    (F.col("r") / (F.col("n") + F.lit(float(lam)))).alias("affinity")))


USER_GENRE_AFFINITY_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("train") + """),
g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movies WHERE genres NOT IN ('', '(no genres listed)')
)
SELECT user_id, genre, count(*) AS n, avg(rating - pred) AS mean_residual,
       sum(rating - pred) / (count(*) + 4.75) AS affinity
FROM p JOIN g USING (movie_id) WHERE genre <> ''
GROUP BY user_id, genre
"""


def rating_time_effects(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Per calendar month of rating: train rows and the mean residual of the
    movie-plus-user model, a time effect the model does not yet include."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    resid = model.predict(parts.train).withColumn("residual", F.col("rating") - F.col("pred"))
    return (resid.groupBy(F.trunc(F.to_date("rated_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("b_t")))


RATING_TIME_EFFECTS_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("train") + """)
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n,
       avg(rating - pred) AS b_t
FROM p GROUP BY 1
"""


def write_effects(spark: SparkSession, data_dir: str, out_root: str, lam: float = 0.0,
                  effects: tuple[str, ...] = ("item", "user")) -> str:
    """Fit on train and store ``mean``, ``item_effects`` (with n and s) and, when
    asked, ``user_effects`` as one committed group ``effects``."""
    model = fit_baseline(common.splits(spark, data_dir).train, lam, effects)
    tables = {"mean": spark.createDataFrame([(int(model.rows), float(model.mu), float(lam))],
                                            "rows bigint, mu double, lam double")}
    if model.items is not None:
        tables["item_effects"] = model.items
    if model.users is not None:
        tables["user_effects"] = model.users
    return sinks.write_group(tables, out_root, "effects")


#: The release year at the end of a title, as in "Name (1995)" (outer spaces allowed).
TITLE_YEAR = r"\((\d{4})\)\s*$"


def movie_year_effects(spark: SparkSession, data_dir: str, lam: float = TUNED_LAMBDA) -> DataFrame:
    """Per release year (from the title's trailing "(yyyy)"; null when absent or the
    movie is not in the catalog): movies, train rows and the mean train residual
    of the movie-plus-user model."""
    parts = common.splits(spark, data_dir)
    model = fit_baseline(parts.train, lam)
    resid = model.predict(parts.train).withColumn("residual", F.col("rating") - F.col("pred"))
    per_movie = (resid.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("residual").alias("r")))
    year = F.regexp_extract("title", TITLE_YEAR, 1)
    years = tables.movies(spark, data_dir, ["movie_id", "title"]).select(
        "movie_id", F.when(year != "", year.cast("int")).alias("year"))
    return (per_movie.join(years, "movie_id", "left")
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("n").alias("n"),
                 (F.sum("r") / F.sum("n")).alias("b_y")))


MOVIE_YEAR_EFFECTS_SQL = SPLIT_CTES + "," + baseline_ctes("train", "4.75") + """,
p AS (""" + predictions("train") + """),
y AS (
  SELECT movie_id,
         CAST(nullif(regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1), '') AS INTEGER) AS year
  FROM movies
)
SELECT y.year, count(DISTINCT p.movie_id) AS movies, count(*) AS n, avg(rating - pred) AS b_y
FROM p LEFT JOIN y USING (movie_id) GROUP BY y.year
"""
