"""The daily refresh: take in what has been dropped, refit the final model, publish it.

Everything one refresh changes becomes visible with one commit marker: which files have
been taken in, the new ratings, the catalog updates, the model and the published table.
A refresh that is stopped leaves files that no reader looks at, and the next one starts
from the last commit. See :mod:`starfit.plans.intake` for the record and the store of
ratings; beside a batch's ratings lie its bad_rating_lines and bad_catalog_lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.operators import ingest as ops
from starfit.operators.model import check_lambda, fit_baseline
from starfit.plans import intake
from starfit.plans.ingest import LINE_KEY, catalog_fields_sql, catalog_line_quarantine, checked_lines_sql
from starfit.plans.models import PRODUCTION_LAMBDA
from starfit.plans.oracle_sql import VALID_CTE
from starfit.session import materialize, scratch_path
from starfit.sources import sinks, tables

UPDATE = ["movie_id", "title", "genres", "loaded_at", "file_name", "line_no"]


def stored_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All ratings taken in so far, each once."""
    return intake.ratings_of(spark, root, sinks.read_group(spark, root, "refresh"))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """All rejected rating and catalog lines: file_name, line_no, line, reason."""
    batches = [row["batch"] for row in sinks.read_group(spark, root, "refresh")["batches"].collect()]
    return spark.read.parquet(*[f"{root}/batches/{batch}/{name}" for batch in batches
                                for name in ("bad_rating_lines", "bad_catalog_lines")])


def refresh(spark: SparkSession, data_dir: str, root: str, lam: float = PRODUCTION_LAMBDA) -> DataFrame:
    """Take in all new files of ``data_dir`` and publish every movie's effect.

    ``root`` is the store that refreshes share. Returns the published table: movie_id, title,
    genres, n and b_i. Nothing is written if there is nothing new.
    """
    lam, before = check_lambda(lam), intake.last_commit(spark, root, "refresh")
    log, movies = tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    rating_lines, movie_lines = tables.rating_lines(spark, data_dir), tables.movie_lines(spark, data_dir)
    fresh = intake.fresh_files(
        intake.stored_files(log, "ratings").unionByName(intake.stored_files(movies, "movies"))
        .unionByName(intake.dropped_files(rating_lines, "rating_lines"))
        .unionByName(intake.dropped_files(movie_lines, "movie_lines")), before)
    if before and fresh.isEmpty() and before["mean"].first()["lam"] == lam:
        return before["published"]

    parsed = materialize(ops.parse_rating_lines(intake.rows_of(rating_lines, fresh, "rating_lines"), LINE_KEY),
                         "parsed-ratings")
    updates = materialize(ops.parse_catalog_lines(intake.rows_of(movie_lines, fresh, "movie_lines"),
                                                  [*LINE_KEY, "loaded_at"]), "parsed-catalog")
    batch, ratings, batches = intake.add_ratings(spark, root, before, log, ops.valid_lines(parsed, LINE_KEY), fresh)
    ops.rejected_lines(parsed, LINE_KEY).write.parquet(f"{root}/batches/{batch}/bad_rating_lines")
    catalog_line_quarantine(updates).write.parquet(f"{root}/batches/{batch}/bad_catalog_lines")

    updates = updates.where("movie_id is not null").select(*UPDATE)
    if before:
        ratings = intake.ratings_of(spark, root, before).unionByName(ratings)
        updates = before["updates"].unionByName(updates)
    latest = updates.groupBy("movie_id").agg(
        F.max(F.struct("loaded_at", "file_name", "line_no", "title", "genres")).alias("x"))
    updates = materialize(latest.select("movie_id", "x.*").select(*UPDATE), "catalog-updates")
    model = fit_baseline(ratings, lam)
    items = materialize(model.items.select("movie_id", F.col("n").cast("long"), "b_i"), "item-effects")
    model.items = items
    published = (ops.upsert_catalog(movies, updates).join(items, "movie_id", "full_outer")
                 .select("movie_id", "title", "genres", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "b_i"))
    mean = spark.createDataFrame([(model.rows, model.mu, lam)], "rows bigint, mu double, lam double")
    sinks.write_group({"batches": batches, "taken": intake.record(fresh, before), "updates": updates, "mean": mean,
                       "item_effects": items, "user_effects": model.users, "published": published}, root, "refresh")
    return sinks.read_group(spark, root, "refresh")["published"]


def daily_refresh(spark: SparkSession, data_dir: str, lam: float = PRODUCTION_LAMBDA,
                  store_root: str | None = None) -> DataFrame:
    """Take in the dropped rating and catalog files, refit the final model on everything and
    publish each movie's effect under its current title: movie_id, title, genres, n, b_i."""
    return refresh(spark, data_dir, store_root or scratch_path(spark, "refresh"), lam)


DAILY_REFRESH_SQL = "WITH" + VALID_CTE + ", " + checked_lines_sql("rating_lines", "file_name, line_no") + "," \
    + catalog_fields_sql("movie_lines", "file_name, line_no, loaded_at") + """,
latest AS (SELECT * FROM cat_ok QUALIFY row_number() OVER (
             PARTITION BY movie_id ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1),
catalog AS (
  SELECT movie_id, title, genres FROM latest
  UNION ALL SELECT * FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM latest)
),
used AS (SELECT * FROM valid UNION SELECT user_id, movie_id, rating, rated_at FROM good),
items AS (SELECT movie_id, count(*) AS n,
                 (sum(rating) - count(*) * (SELECT avg(rating) FROM used)) / (count(*) + 5.5) AS b_i
          FROM used GROUP BY movie_id)
SELECT movie_id, title, genres, coalesce(n, 0) AS n, b_i FROM catalog FULL OUTER JOIN items USING (movie_id)
"""
