"""Parsing dropped text lines and merging them into the stored tables.

Parsing is a projection with JVM-side string functions (no Python), so it is
split across as many tasks as the input has file splits. Merges key on the
rating identity or the movie id and use anti joins and aggregations that
Spark plans as shuffles on those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.lines import parse_catalog_line, parse_rating_line
from starfit.functions.ratings import IDENTITY


def parse_rating_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """Parse ``line`` of every row: ``key`` columns, the typed fields and ``reason``.

    ``reason`` is null for valid lines; every input row gives one output row.
    """
    parsed = lines.select(*key, "line", parse_rating_line("line").alias("p"))
    return parsed.select(*key, "line", "p.user_id", "p.movie_id", "p.rating", "p.rated_at",
                         "p.reason")


def valid_lines(parsed: DataFrame, key: list[str]) -> DataFrame:
    """The valid rows of :func:`parse_rating_lines`, typed."""
    return parsed.where(F.col("reason").isNull()).select(*key, *IDENTITY)


def rejected_lines(parsed: DataFrame, key: list[str]) -> DataFrame:
    """The rejected rows of :func:`parse_rating_lines` with the line and its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*key, "line", "reason")


def parse_catalog_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """Catalog lines split into movie_id, title and genres (``movie_id`` null when invalid)."""
    parsed = lines.select(*key, "line", parse_catalog_line("line").alias("p"))
    return parsed.select(*key, "line", "p.movie_id", "p.title", "p.genres")


def upsert_catalog(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge parsed catalog updates into ``movies``; the latest update wins per movie.

    The winner has the greatest loaded_at, then file_name, then line_no, and
    replaces both title and genres (even with empty strings). Movies without
    an update keep their row. Applying the same updates again changes nothing.
    """
    winner = F.max(F.struct("loaded_at", "file_name", "line_no", "title", "genres"))
    latest = (parsed.where(F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(winner.alias("w"))
              .select("movie_id", F.col("w.title").alias("u_title"),
                      F.col("w.genres").alias("u_genres")))
    return (movies.select("movie_id", "title", "genres")
            .join(latest, "movie_id", "full_outer")
            .select("movie_id",
                    F.when(F.col("u_title").isNotNull(), F.col("u_title"))
                    .otherwise(F.col("title")).alias("title"),
                    F.when(F.col("u_title").isNotNull(), F.col("u_genres"))
                    .otherwise(F.col("genres")).alias("genres")))


def new_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct identities of ``incoming`` that no row of ``existing`` has.

    The stored rows are only searched for those of the batch, so a small batch
    does not make the whole history distinct or move it.
    """
    batch = incoming.select(*IDENTITY).distinct()
    known = existing.select(*IDENTITY).join(batch, IDENTITY, "left_semi")
    return batch.join(known, IDENTITY, "left_anti")


def merge_item_sums(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's per-movie (n, sum_rating) to stored per-movie sums.

    Both inputs are one row per movie; the merge is a full outer join on
    movie_id, so only the movies the batch touches change.
    """
    b = batch.groupBy("movie_id").agg(F.count(F.lit(1)).alias("bn"),
                                      F.sum("rating").alias("bs"))
    return (stored.join(b, "movie_id", "full_outer")
            .select("movie_id",
                    (F.coalesce("n", F.lit(0)) + F.coalesce("bn", F.lit(0))).cast("bigint").alias("n"),
                    (F.coalesce("sum_rating", F.lit(0.0)) + F.coalesce("bs", F.lit(0.0)))
                    .alias("sum_rating")))
