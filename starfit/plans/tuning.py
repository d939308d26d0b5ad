"""Penalty tuning: grid sweeps, best penalty, final holdout and the model table.

Every sweep evaluates the whole grid (0 to 10 by 0.25) in one Spark plan; see
:mod:`starfit.operators.evaluate` for how the per-penalty refits are shared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY, draw_hash
from starfit.operators.evaluate import best_lambda as best_of, lambda_grid, sweep_folds, sweep_item
from starfit.operators.evaluate import sweep_item_user
from starfit.operators.split import breaks_and_count, stratum_of
from starfit.plans import common
from starfit.plans.oracle_sql import SPLIT_CTES, grid_cte
from starfit.session import materialize

#: Penalty of the regularized movie-only row of the model table.
ITEM_REG_LAMBDA = 3.0


def _curve(df: DataFrame, name: str | None = None) -> DataFrame:
    cols = ([F.lit(name).alias("curve")] if name else []) + ["lam", "rmse"]
    return df.select(*cols)


def sweep_item_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the penalized movie-effect model at every grid penalty."""
    parts = common.splits(spark, data_dir)
    return _curve(sweep_item(parts.train, parts.test, lambda_grid()))


ITEM_CURVE_CTES = """,
tmu AS (SELECT avg(rating) AS mu FROM train),
sums AS (SELECT movie_id, count(*) AS n_i, sum(rating) - count(*) * (SELECT mu FROM tmu) AS s
         FROM train GROUP BY movie_id),
item_curve AS (
  SELECT g.lam,
         CASE WHEN count(*) = count(s.s)
              THEN sqrt(avg(power(t.rating - ((SELECT mu FROM tmu) + s.s / (s.n_i + g.lam)), 2)))
         END AS rmse
  FROM test t CROSS JOIN grid g LEFT JOIN sums s USING (movie_id)
  GROUP BY g.lam
)"""

SWEEP_ITEM_SQL_CTES = SPLIT_CTES + ",\n" + grid_cte() + ITEM_CURVE_CTES

SWEEP_ITEM_LAMBDA_SQL = SWEEP_ITEM_SQL_CTES + "\nSELECT lam, rmse FROM item_curve"


def _item_user_curve_sql(fit: str, score: str, name: str) -> str:
    return f""",
{name}_mu AS (SELECT avg(rating) AS mu FROM {fit}),
{name}_bi AS (
  SELECT g.lam, f.movie_id,
         (sum(f.rating) - count(*) * (SELECT mu FROM {name}_mu)) / (count(*) + g.lam) AS b_i
  FROM {fit} f CROSS JOIN grid g GROUP BY g.lam, f.movie_id
),
{name}_bu AS (
  SELECT g.lam, f.user_id,
         sum(f.rating - (SELECT mu FROM {name}_mu) - bi.b_i) / (count(*) + g.lam) AS b_u
  FROM {fit} f CROSS JOIN grid g JOIN {name}_bi bi ON bi.lam = g.lam AND bi.movie_id = f.movie_id
  GROUP BY g.lam, f.user_id
),
{name} AS (
  SELECT g.lam,
         CASE WHEN count(*) = count(bi.b_i + bu.b_u)
              THEN sqrt(avg(power(s.rating - ((SELECT mu FROM {name}_mu) + bi.b_i + bu.b_u), 2)))
         END AS rmse
  FROM {score} s CROSS JOIN grid g
  LEFT JOIN {name}_bi bi ON bi.lam = g.lam AND bi.movie_id = s.movie_id
  LEFT JOIN {name}_bu bu ON bu.lam = g.lam AND bu.user_id = s.user_id
  GROUP BY g.lam
)"""


def sweep_item_user_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the penalized movie-plus-user model at every grid penalty,
    refitting both effects per penalty."""
    parts = common.splits(spark, data_dir)
    return _curve(sweep_item_user(parts.train, parts.test, lambda_grid()))


SWEEP_ITEM_USER_SQL_CTES = SPLIT_CTES + ",\n" + grid_cte() + _item_user_curve_sql(
    "train", "test", "item_user_curve")

SWEEP_ITEM_USER_LAMBDA_SQL = SWEEP_ITEM_USER_SQL_CTES + "\nSELECT lam, rmse FROM item_user_curve"


def _argmin_sql(curve: str) -> str:
    return (f"(SELECT lam, rmse FROM {curve} WHERE rmse IS NOT NULL "
            f"ORDER BY rmse, lam LIMIT 1)")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid penalty of least test RMSE for the movie-only and movie-plus-user models."""
    parts = common.splits(spark, data_dir)
    grid = lambda_grid()
    curves = (_curve(sweep_item(parts.train, parts.test, grid), "item")
              .unionByName(_curve(sweep_item_user(parts.train, parts.test, grid), "item_user")))
    return best_of(curves, ["curve"])


BEST_LAMBDA_SQL = SWEEP_ITEM_SQL_CTES \
    + _item_user_curve_sql("train", "test", "item_user_curve") + f"""
SELECT 'item' AS curve, * FROM {_argmin_sql('item_curve')}
UNION ALL
SELECT 'item_user' AS curve, * FROM {_argmin_sql('item_user_curve')}
"""


def final_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on dev and score validation: 'retuned' picks the penalty on validation
    itself (optimistic), 'frozen' keeps the penalty chosen on train and test."""
    parts = common.splits(spark, data_dir)
    grid = lambda_grid()
    final = materialize(sweep_item_user(parts.dev, parts.validation, grid))
    chosen = best_of(sweep_item_user(parts.train, parts.test, grid)).first()
    retuned = best_of(final).select(F.lit("retuned").alias("mode"), "lam", "rmse")
    frozen_lam = None if chosen is None or chosen["lam"] is None else float(chosen["lam"])
    frozen = final.where(F.col("lam") == F.lit(frozen_lam)).select(
        F.lit("frozen").alias("mode"), "lam", "rmse")
    return retuned.unionByName(frozen)


FINAL_HOLDOUT_EVALUATION_SQL = SPLIT_CTES + ",\n" + grid_cte() \
    + _item_user_curve_sql("train", "test", "item_user_curve") \
    + _item_user_curve_sql("dev", "validation", "final_curve") + f""",
frozen AS {_argmin_sql('item_user_curve')}
SELECT 'retuned' AS mode, * FROM {_argmin_sql('final_curve')}
UNION ALL
SELECT 'frozen' AS mode, f.lam, f.rmse FROM final_curve f JOIN frozen z ON f.lam = z.lam
"""


def comparison_table(parts: common.Splits, item_user: DataFrame | None = None,
                     final: DataFrame | None = None) -> DataFrame:
    """One RMSE per model, from the global mean to the final tuned model (six rows).

    ``item_user`` and ``final`` are the two movie-plus-user curves (lam, rmse) over the
    grid, on test and on validation, if they have been computed before.
    """
    grid = lambda_grid()
    train, test = parts.train, parts.test
    mu = train.agg(F.avg("rating")).first()[0]
    mean_row = test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2))).alias("rmse")).select(
        F.lit("mean").alias("method"), F.lit(None).cast("double").alias("lam"), "rmse")
    items = materialize(sweep_item(train, test, sorted({0.0, ITEM_REG_LAMBDA})))
    item_rows = items.select(
        F.when(F.col("lam") == 0.0, F.lit("item")).otherwise(F.lit("item_reg")).alias("method"),
        "lam", "rmse")
    if item_user is None:
        item_user = materialize(sweep_item_user(train, test, grid))
    if final is None:
        final = sweep_item_user(parts.dev, parts.validation, grid)
    plain = item_user.where(F.col("lam") == 0.0).select(
        F.lit("item_user").alias("method"), "lam", "rmse")
    tuned = best_of(item_user).select(F.lit("item_user_reg").alias("method"), "lam", "rmse")
    last = best_of(final).select(F.lit("final").alias("method"), "lam", "rmse")
    return mean_row.unionByName(item_rows).unionByName(plain).unionByName(tuned).unionByName(last)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: method, lam, rmse for six models, simplest first."""
    return comparison_table(common.splits(spark, data_dir))


MODEL_COMPARISON_SQL = SWEEP_ITEM_SQL_CTES \
    + _item_user_curve_sql("train", "test", "item_user_curve") \
    + _item_user_curve_sql("dev", "validation", "final_curve") + f"""
SELECT 'mean' AS method, CAST(NULL AS DOUBLE) AS lam,
       sqrt(avg(power(rating - (SELECT mu FROM tmu), 2))) AS rmse FROM test
UNION ALL SELECT 'item', lam, rmse FROM item_curve WHERE lam = 0
UNION ALL SELECT 'item_reg', lam, rmse FROM item_curve WHERE lam = 3
UNION ALL SELECT 'item_user', lam, rmse FROM item_user_curve WHERE lam = 0
UNION ALL SELECT 'item_user_reg', * FROM {_argmin_sql('item_user_curve')}
UNION ALL SELECT 'final', * FROM {_argmin_sql('final_curve')}
"""


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE against penalty for the three sweeps: item, item_user and final (123 rows)."""
    parts = common.splits(spark, data_dir)
    grid = lambda_grid()
    return (_curve(sweep_item(parts.train, parts.test, grid), "item")
            .unionByName(_curve(sweep_item_user(parts.train, parts.test, grid), "item_user"))
            .unionByName(_curve(sweep_item_user(parts.dev, parts.validation, grid), "final")))


TUNING_CURVES_SQL = SWEEP_ITEM_SQL_CTES \
    + _item_user_curve_sql("train", "test", "item_user_curve") \
    + _item_user_curve_sql("dev", "validation", "final_curve") + """
SELECT 'item' AS curve, lam, rmse FROM item_curve
UNION ALL SELECT 'item_user', lam, rmse FROM item_user_curve
UNION ALL SELECT 'final', lam, rmse FROM final_curve
"""


#: Rows per hash bucket when dealing folds: each bucket is ranked inside one task.
FOLD_BUCKET_ROWS = 100_000


def deal_folds(dev: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``fold`` (0..k-1): rows dealt round-robin in seeded hash order within
    each rating quartile stratum, so fold sizes in a stratum differ by at most one.

    A row's position in its stratum is its hash bucket's offset plus its rank
    inside the bucket. Buckets are sized to about ``FOLD_BUCKET_ROWS`` rows, so
    no window spans more than one bucket, and the offsets join on the same
    (stratum, bucket) keys as the window, reusing its partitioning. ``dev`` is read
    three times and should be stored.
    """
    base = dev.select(*IDENTITY)
    breaks, n = breaks_and_count(base)
    prefix = max(1, min(8, math.ceil(math.log(max(n / FOLD_BUCKET_ROWS, 1.0), 16)) or 1))
    keyed = (base.withColumn("stratum", stratum_of(breaks))
             .withColumn("_h", draw_hash(seed))
             .withColumn("_bucket", F.substring("_h", 1, prefix)))
    counts = keyed.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("stratum", "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("stratum", "_bucket").orderBy("_h", *IDENTITY)
    ranked = keyed.withColumn("_rank", F.row_number().over(inner))
    return (ranked.join(offsets, ["stratum", "_bucket"])
            .withColumn("_pos", F.col("_offset") + F.col("_rank") - 1)
            .select(*IDENTITY, "stratum", (F.col("_pos") % F.lit(k)).cast("int").alias("fold")))


def kfold_cv(dev: DataFrame, lams: list[float], k: int = 5, seed: int = 3) -> DataFrame:
    """k-fold cross-validated RMSE of the movie-plus-user model per penalty.

    Each fold is scored by a model fitted on the other folds; rows whose movie
    or user is absent from the other folds are not scored. Output: lam,
    folds, scored, mean_rmse (mean of the per-fold RMSE).
    """
    if k < 2:
        raise ValueError("k-fold cross-validation needs k >= 2")
    dealt = materialize(deal_folds(dev, k, seed), "folds")
    per_fold = sweep_folds(dealt, k, lams)
    return (per_fold.groupBy("lam")
            .agg(F.count(F.lit(1)).cast("int").alias("folds"),
                 F.sum(F.col("n") - F.col("n_missing")).alias("scored"),
                 F.avg("rmse_scored").alias("mean_rmse")))


def kfold_lambda_cv(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """Choose the penalty by k-fold cross-validation over the dev set."""
    return kfold_cv(common.splits(spark, data_dir).dev, lambda_grid(), k, seed)


KFOLD_LAMBDA_CV_SQL = SPLIT_CTES + ",\n" + grid_cte() + """,
kb AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS br
       FROM dev),
ks AS (
  SELECT d.*, CAST(greatest(1, len(list_filter(br, lambda b: b < d.rating))) AS INTEGER) AS stratum,
         md5(concat_ws(':', '3', d.user_id, d.movie_id, CAST(d.rating * 2 AS BIGINT),
                       CAST(d.rated_at AS VARCHAR))) AS h
  FROM dev d, kb
),
kf AS (
  SELECT user_id, movie_id, rating,
         CAST((row_number() OVER (PARTITION BY stratum
                                  ORDER BY h, user_id, movie_id, rating, rated_at) - 1) % 5
              AS INTEGER) AS fold
  FROM ks
),
folds AS (SELECT CAST(i AS INTEGER) AS cv FROM range(0, 5) t(i)),
cv_fit AS (SELECT f.cv, k.user_id, k.movie_id, k.rating FROM kf k JOIN folds f ON k.fold <> f.cv),
cv_score AS (SELECT fold AS cv, user_id, movie_id, rating FROM kf),
cv_mu AS (SELECT cv, avg(rating) AS mu FROM cv_fit GROUP BY cv),
cv_bi AS (
  SELECT f.cv, g.lam, f.movie_id,
         (sum(f.rating) - count(*) * any_value(m.mu)) / (count(*) + g.lam) AS b_i
  FROM cv_fit f JOIN cv_mu m USING (cv) CROSS JOIN grid g GROUP BY f.cv, g.lam, f.movie_id
),
cv_bu AS (
  SELECT f.cv, g.lam, f.user_id,
         sum(f.rating - m.mu - bi.b_i) / (count(*) + g.lam) AS b_u
  FROM cv_fit f JOIN cv_mu m USING (cv) CROSS JOIN grid g
  JOIN cv_bi bi ON bi.cv = f.cv AND bi.lam = g.lam AND bi.movie_id = f.movie_id
  GROUP BY f.cv, g.lam, f.user_id
),
per_fold AS (
  SELECT s.cv, g.lam, count(*) AS scored,
         sqrt(avg(power(s.rating - (m.mu + bi.b_i + bu.b_u), 2))) AS rmse
  FROM cv_score s JOIN cv_mu m USING (cv) CROSS JOIN grid g
  JOIN cv_bi bi ON bi.cv = s.cv AND bi.lam = g.lam AND bi.movie_id = s.movie_id
  JOIN cv_bu bu ON bu.cv = s.cv AND bu.lam = g.lam AND bu.user_id = s.user_id
  GROUP BY s.cv, g.lam
)
SELECT lam, CAST(count(*) AS INTEGER) AS folds, sum(scored) AS scored, avg(rmse) AS mean_rmse
FROM per_fold GROUP BY lam
"""
