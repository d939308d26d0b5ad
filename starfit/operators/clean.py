"""Cleaning the raw rating log and simple per-key summaries.

All grouping here is hash aggregation with a map-side partial step, so copies
of a hot rating, a hot movie or a hot user are combined inside each task
before anything is shuffled: a key holding a third of all rows costs no more
shuffle than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY, is_valid, on_scale, seconds_between

DAY_SECONDS = 86_400


def arrived_late(rated_at: str = "rated_at", ingested_at: str = "ingested_at") -> F.Column:
    """True when the row arrived more than a day after it was made (exact, sub-second safe)."""
    return F.col(ingested_at) > F.col(rated_at) + F.expr(f"INTERVAL {DAY_SECONDS} SECONDS")


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings with exact repeats collapsed.

    One row per distinct (user_id, movie_id, rating, rated_at) among rows on
    the half-star scale with a rating time; ``first_ingested_at`` is the
    earliest arrival of its copies and ``copies`` their number.
    """
    return (ratings.where(is_valid())
            .groupBy(*IDENTITY)
            .agg(F.min("ingested_at").alias("first_ingested_at"),
                 F.count(F.lit(1)).alias("copies")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct valid ratings: the four identity columns, one row per rating."""
    return ratings.where(is_valid()).select(*IDENTITY).distinct()


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of data-quality issues by kind, each kind present even at zero.

    Kinds: ``null_rating``, ``off_scale``, ``null_rated_at``, ``exact_repeat``
    (rows beyond the first among rows equal in all five columns),
    ``late`` (arrived more than a day after it was made), ``re_rating``
    (distinct valid ratings beyond the first per user and movie) and
    ``unknown_movie`` (movie not in the catalog). ``share`` divides by the
    row count of the log.
    """
    cols = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
    total = ratings.count()
    row_level = ratings.select(
        F.col("rating").isNull().cast("long").alias("null_rating"),
        (F.col("rating").isNotNull() & ~on_scale()).cast("long").alias("off_scale"),
        F.col("rated_at").isNull().cast("long").alias("null_rated_at"),
        F.coalesce(arrived_late(), F.lit(False)).cast("long").alias("late"),
    )
    row_kinds = ["null_rating", "off_scale", "null_rated_at", "late"]
    stack = ", ".join(f"'{k}', `{k}`" for k in row_kinds)
    per_row = (row_level.agg(*[F.sum(k).alias(k) for k in row_kinds])
               .selectExpr(f"stack({len(row_kinds)}, {stack}) AS (issue, rows)"))
    # Exact repeats: group on all five columns (grouping treats null as equal).
    repeats = (ratings.groupBy(*cols).count()
               .agg(F.sum(F.col("count") - 1).alias("rows"))
               .select(F.lit("exact_repeat").alias("issue"), "rows"))
    # Re-ratings: distinct valid ratings beyond the first per (user, movie).
    re_rating = (valid_ratings(ratings)
                 .groupBy("user_id", "movie_id").count()
                 .agg(F.sum(F.col("count") - 1).alias("rows"))
                 .select(F.lit("re_rating").alias("issue"), "rows"))
    # Unknown movies: a per-movie count checked against the catalog, so the
    # join sees one row per movie however hot a movie is.
    unknown = (ratings.groupBy("movie_id").count()
               .join(movies.select("movie_id").distinct(), "movie_id", "left_anti")
               .agg(F.sum("count").alias("rows"))
               .select(F.lit("unknown_movie").alias("issue"), "rows"))
    counts = per_row.unionByName(repeats).unionByName(re_rating).unionByName(unknown)
    rows = F.coalesce(F.col("rows").cast("bigint"), F.lit(0).cast("bigint"))
    return counts.select(
        "issue", rows.alias("rows"),
        (rows / F.lit(total) if total else F.lit(None).cast("double")).alias("share"))


def late_arrivals_by_day(ratings: DataFrame) -> DataFrame:
    """Per calendar day of arrival: rows, untimed, late, greatest delay and early rows."""
    delay = seconds_between("rated_at", "ingested_at")
    return (ratings
            .select(F.to_date("ingested_at").alias("day"), "rated_at", delay.alias("delay"),
                    F.coalesce(arrived_late(), F.lit(False)).alias("is_late"),
                    F.coalesce(F.col("rated_at") > F.col("ingested_at"), F.lit(False)).alias("is_early"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("rated_at").isNull()).alias("untimed"),
                 F.count_if("is_late").alias("late"),
                 F.max("delay").alias("max_delay_s"),
                 F.count_if("is_early").alias("early")))


def latest_rating_per_pair(valid: DataFrame) -> DataFrame:
    """Each user's latest valid rating of each movie and how often they rated it.

    The latest is the greatest rated_at, then the greatest rating. ``max`` of
    a (rated_at, rating) struct keeps this a plain aggregate (no window), so
    it is combined map-side like a count.
    """
    latest = F.max(F.struct("rated_at", "rating"))
    return (valid.groupBy("user_id", "movie_id")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("times"))
            .select("user_id", "movie_id", F.col("latest.rating").alias("rating"),
                    F.col("latest.rated_at").alias("rated_at"), "times"))


def movie_rating_counts(valid: DataFrame) -> DataFrame:
    """Per movie: valid ratings, distinct raters and mean rating.

    Distinct raters come from a (movie, user) pre-aggregate rather than a
    distinct-count over the hot movie's rows, so the heaviest movie is
    combined map-side like any other.
    """
    pairs = (valid.groupBy("movie_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")))
    return (pairs.groupBy("movie_id")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"),
                 F.sum("sum_rating").alias("sum_rating"))
            .select("movie_id", "n", "users",
                    (F.col("sum_rating") / F.col("n")).alias("mean_rating")))


def user_mean_ratings(valid: DataFrame) -> DataFrame:
    """Per user: valid ratings, distinct movies and mean rating."""
    pairs = (valid.groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")))
    return (pairs.groupBy("user_id")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("movies"),
                 F.sum("sum_rating").alias("sum_rating"))
            .select("user_id", "n", "movies",
                    (F.col("sum_rating") / F.col("n")).alias("mean_rating")))


def active_users(valid: DataFrame, min_ratings: int = 100) -> DataFrame:
    """Users with at least ``min_ratings`` valid ratings and their raw mean rating."""
    return (valid.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
            .where(F.col("n") >= int(min_ratings)))
