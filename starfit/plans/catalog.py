"""Catalog views: titles for ratings and the gaps between ratings and the catalog.

Titles are never keys: remakes share titles, so every output keeps movie_id.
Lookups join on movie_id after reducing ratings to one row per movie wherever
the output allows, so the heaviest movie is one row on the join's probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.lines import trim_space
from starfit.functions.ratings import IDENTITY
from starfit.plans import common
from starfit.plans.oracle_sql import VALID_CTE
from starfit.sources import tables


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with catalog title and genres (null when the movie is missing)."""
    valid = common.valid(spark, data_dir)
    movies = tables.movies(spark, data_dir)
    return valid.join(movies, "movie_id", "left").select(*IDENTITY, "title", "genres")


ENRICH_RATINGS_SQL = "WITH" + VALID_CTE + """
SELECT v.user_id, v.movie_id, v.rating, v.rated_at, m.title, m.genres
FROM valid v LEFT JOIN movies m USING (movie_id)
"""


def rated_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated movie once with its catalog title (null when missing)."""
    rated = common.valid(spark, data_dir).select("movie_id").distinct()
    return rated.join(tables.movies(spark, data_dir, ["movie_id", "title"]), "movie_id", "left")


RATED_MOVIE_TITLES_SQL = "WITH" + VALID_CTE + """
SELECT r.movie_id, m.title
FROM (SELECT DISTINCT movie_id FROM valid) r LEFT JOIN movies m USING (movie_id)
"""


def catalog_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed titles carried by two or more movie ids, with the ids ascending."""
    movies = tables.movies(spark, data_dir, ["movie_id", "title"])
    return (movies.select(trim_space(F.col("title")).alias("title"), "movie_id")
            .groupBy("title")
            .agg(F.count_distinct("movie_id").alias("ids"),
                 F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
            .where(F.col("ids") >= 2))


CATALOG_DUPLICATE_TITLES_SQL = """
SELECT regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title, count(DISTINCT movie_id) AS ids,
       list_sort(list_distinct(list(movie_id))) AS movie_ids
FROM movies GROUP BY 1 HAVING count(DISTINCT movie_id) >= 2
"""


def catalog_movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies that no valid rating refers to."""
    rated = common.valid(spark, data_dir).select("movie_id").distinct()
    return tables.movies(spark, data_dir).join(rated, "movie_id", "left_anti")


CATALOG_MOVIES_WITHOUT_RATINGS_SQL = "WITH" + VALID_CTE + """
SELECT movie_id, title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM valid)
"""


def unmatched_catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that valid ratings name but the catalog lacks, with their activity."""
    valid = common.valid(spark, data_dir)
    per_pair = (valid.groupBy("movie_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("rated_at").alias("first"),
                     F.max("rated_at").alias("last")))
    per_movie = (per_pair.groupBy("movie_id")
                 .agg(F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("users"),
                      F.min("first").alias("first_rated_at"),
                      F.max("last").alias("last_rated_at")))
    known = tables.movies(spark, data_dir, ["movie_id"])
    return per_movie.join(known, "movie_id", "left_anti")


UNMATCHED_CATALOG_RATINGS_SQL = "WITH" + VALID_CTE + """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""
