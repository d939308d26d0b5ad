"""Streaming jobs run over the tables in ``data_dir`` until everything present has
arrived; each returns its final result table.

Output, quarantine and checkpoint folders go to ``out_root`` (by default a new
folder under the session's checkpoint folder), so rerunning with the same
``out_root`` resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.plans.ingest import PARSE_RATING_LINES_SQL
from starfit.plans.oracle_sql import SCALE_SQL, VALID_CTE
from starfit.plans.summaries import MOVIE_RATING_COUNTS_SQL
from starfit.session import scratch_path
from starfit.sources import tables
from starfit.streaming import jobs
from starfit.streaming.prequential import prequential_errors


def stream_parse_rating_files(spark: SparkSession, data_dir: str,
                              out_root: str | None = None) -> DataFrame:
    """Parse rating-line files as they land, appending valid ratings exactly once."""
    root = out_root or scratch_path(spark, "stream-parse")
    valid, _ = jobs.run_parse_rating_files(jobs.table_stream(spark, data_dir, "rating_lines"), root)
    return valid.read(spark)


def stream_archive_ingest(spark: SparkSession, data_dir: str,
                          out_root: str | None = None) -> DataFrame:
    """Ingest zip archives as they are uploaded, each turned into typed ratings once."""
    root = out_root or scratch_path(spark, "stream-archives")
    valid, _ = jobs.run_archive_ingest(jobs.table_stream(spark, data_dir, "archives"), root)
    return valid.read(spark)


def stream_dedupe_ratings(spark: SparkSession, data_dir: str,
                          out_root: str | None = None) -> DataFrame:
    """Forward each arriving valid rating once into a clean table."""
    root = out_root or scratch_path(spark, "stream-dedupe")
    clean, _ = jobs.run_dedupe_ratings(jobs.table_stream(spark, data_dir, "ratings"), root)
    return clean.read(spark)


def stream_movie_rating_counts(spark: SparkSession, data_dir: str,
                               out_root: str | None = None) -> DataFrame:
    """Per-movie counts, distinct raters and means kept current as ratings arrive."""
    root = out_root or scratch_path(spark, "stream-counts")
    return jobs.run_movie_rating_counts(jobs.table_stream(spark, data_dir, "ratings"), root)


def stream_daily_movie_counts(spark: SparkSession, data_dir: str, max_delay_days: int = 90,
                              out_root: str | None = None) -> DataFrame:
    """Ratings per movie per day of rating, with late ratings accepted up to a bound."""
    root = out_root or scratch_path(spark, "stream-daily")
    return jobs.run_daily_movie_counts(jobs.table_stream(spark, data_dir, "ratings"), root,
                                       max_delay_days)


def stream_running_item_effects(spark: SparkSession, data_dir: str, lam: float = 3.0,
                                out_root: str | None = None) -> DataFrame:
    """Penalized movie effects maintained as ratings stream in."""
    root = out_root or scratch_path(spark, "stream-effects")
    return jobs.run_running_item_effects(jobs.table_stream(spark, data_dir, "ratings"), root, lam)


def stream_prequential_rmse(spark: SparkSession, data_dir: str, lam: float = 3.0,
                            period: str = "month") -> DataFrame:
    """Test-then-train error over time: each month's arriving ratings scored by the
    online baseline as it stood before the month, with the running RMSE."""
    return prequential_errors(tables.ratings(spark, data_dir), lam, period)


STREAM_PARSE_RATING_FILES_SQL = PARSE_RATING_LINES_SQL

STREAM_DEDUPE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, min(ingested_at) AS first_ingested_at
FROM ratings
WHERE rating IN {SCALE_SQL} AND rated_at IS NOT NULL
GROUP BY user_id, movie_id, rating, rated_at
"""

STREAM_MOVIE_RATING_COUNTS_SQL = MOVIE_RATING_COUNTS_SQL

STREAM_DAILY_MOVIE_COUNTS_SQL = "WITH" + VALID_CTE + """
SELECT movie_id, CAST(rated_at AS DATE) AS day, count(*) AS n, avg(rating) AS mean_rating
FROM valid GROUP BY movie_id, CAST(rated_at AS DATE)
"""

STREAM_RUNNING_ITEM_EFFECTS_SQL = "WITH" + VALID_CTE + """
SELECT movie_id, count(*) AS n,
       (sum(rating) - count(*) * (SELECT avg(rating) FROM valid)) / (count(*) + 3.0) AS b_i
FROM valid GROUP BY movie_id
"""
