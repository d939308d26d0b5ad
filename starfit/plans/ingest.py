"""Ingest jobs: clean the log, parse dropped files, merge catalog updates, append
new ratings and keep per-movie sums current.

Jobs that change stored tables write immutable versions and commit them with a
marker (see :mod:`starfit.sources.sinks`), so a stop at any point leaves the
last committed state intact and a rerun neither loses nor repeats a batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators import clean as clean_ops
from starfit.operators import ingest as ops
from starfit.operators.model import fit_baseline
from starfit.plans import common, intake
from starfit.plans.oracle_sql import SCALE_SQL, VALID_CTE, baseline_ctes
from starfit.session import materialize, scratch_path
from starfit.sources import sinks, tables

LINE_KEY = ["file_name", "line_no"]


# --------------------------------------------------------------------------- cleaning

def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, exact repeats collapsed, with first arrival and copy count."""
    return clean_ops.clean_ratings(tables.ratings(spark, data_dir))


CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, min(ingested_at) AS first_ingested_at,
       count(*) AS copies
FROM ratings
WHERE rating IN {SCALE_SQL} AND rated_at IS NOT NULL
GROUP BY user_id, movie_id, rating, rated_at
"""


def write_clean_ratings(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Store the cleaned ratings as a new committed version of table ``clean_ratings``."""
    return sinks.write_table(clean_ratings(spark, data_dir), out_root, "clean_ratings")


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of data-quality issues in the ratings log, by kind."""
    return clean_ops.quality_report(tables.ratings(spark, data_dir),
                                    tables.movies(spark, data_dir, ["movie_id"]))


RATING_QUALITY_REPORT_SQL = f"""
WITH total AS (SELECT count(*) AS t FROM ratings),
k AS (
  SELECT 'null_rating' AS issue, count(*) FILTER (WHERE rating IS NULL) AS rows FROM ratings
  UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL
                                                 AND rating NOT IN {SCALE_SQL}) FROM ratings
  UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM ratings
  UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0) FROM (
      SELECT count(*) AS c FROM ratings
      GROUP BY user_id, movie_id, rating, rated_at, ingested_at)
  UNION ALL SELECT 'late', count(*) FILTER (
      WHERE ingested_at > rated_at + INTERVAL 86400 SECOND) FROM ratings
  UNION ALL SELECT 're_rating', coalesce(sum(c - 1), 0) FROM (
      SELECT count(*) AS c FROM (
          SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
          WHERE rating IN {SCALE_SQL} AND rated_at IS NOT NULL)
      GROUP BY user_id, movie_id)
  UNION ALL SELECT 'unknown_movie', count(*) FROM ratings
      WHERE movie_id NOT IN (SELECT movie_id FROM movies)
)
SELECT issue, CAST(rows AS BIGINT) AS rows, rows / (SELECT t FROM total) AS share FROM k
"""


def late_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, untimed, late (over a day), greatest delay, early."""
    return clean_ops.late_arrivals_by_day(
        tables.ratings(spark, data_dir, ["rated_at", "ingested_at"]))


LATE_RATINGS_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE rated_at IS NULL) AS untimed,
       count(*) FILTER (WHERE ingested_at > rated_at + INTERVAL 86400 SECOND) AS late,
       max(date_diff('second', rated_at, ingested_at)) AS max_delay_s,
       count(*) FILTER (WHERE rated_at > ingested_at) AS early
FROM ratings GROUP BY 1
"""


# --------------------------------------------------------------------------- rating lines

def parsed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_rating_lines(tables.rating_lines(spark, data_dir), LINE_KEY)


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dropped rating lines as typed ratings, keyed by file and line number."""
    return ops.valid_lines(parsed_rating_lines(spark, data_dir), LINE_KEY)


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines with the first rule each breaks."""
    return ops.rejected_lines(parsed_rating_lines(spark, data_dir), LINE_KEY)


def write_parsed_rating_lines(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Parse once, then store ``parsed_ratings`` and ``quarantined_lines`` tables."""
    parsed = materialize(parsed_rating_lines(spark, data_dir))
    return {
        "parsed_ratings": sinks.write_table(ops.valid_lines(parsed, LINE_KEY), out_root,
                                            "parsed_ratings"),
        "quarantined_lines": sinks.write_table(ops.rejected_lines(parsed, LINE_KEY), out_root,
                                               "quarantined_lines"),
    }


#: Rating-line checks in SQL, over a relation ``src`` with a ``line`` column.
def checked_lines_sql(src: str, key: str) -> str:
    return f"""
trimmed AS (
  SELECT {key}, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\s+|\\s+$', '', 'g') AS t
  FROM {src}
),
fields AS (SELECT *, string_split(t, '::') AS f FROM trimmed),
checked AS (
  SELECT {key}, line, f,
         CASE
           WHEN t = '' THEN 'blank'
           WHEN len(f) <> 4 THEN 'field_count'
           WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
                     AND regexp_full_match(f[4], '[0-9]+')
                     AND regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?')) THEN 'not_a_number'
           WHEN TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL
                OR length(f[4]) > 10
                OR TRY_CAST(f[3] AS DOUBLE) NOT IN {SCALE_SQL} THEN 'out_of_range'
         END AS reason
  FROM fields
),
good AS (
  SELECT {key}, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
         CAST(f[3] AS DOUBLE) AS rating,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(f[4] AS BIGINT)) AS rated_at
  FROM checked WHERE reason IS NULL
)"""


PARSE_RATING_LINES_SQL = "WITH " + checked_lines_sql("rating_lines", "file_name, line_no") + """
SELECT * FROM good
"""

QUARANTINE_RATING_LINES_SQL = "WITH " + checked_lines_sql("rating_lines", "file_name, line_no") \
    + """
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""


# --------------------------------------------------------------------------- catalog lines

def parsed_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_catalog_lines(tables.movie_lines(spark, data_dir),
                                   ["file_name", "line_no", "loaded_at"])


def parse_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog update lines split into movie_id, title and genres (valid ids only)."""
    return (parsed_catalog_lines(spark, data_dir).where(F.col("movie_id").isNotNull())
            .select("file_name", "line_no", "loaded_at", "movie_id", "title", "genres"))


def catalog_line_quarantine(parsed: DataFrame) -> DataFrame:
    """Catalog lines without a valid movie id."""
    return (parsed.where(F.col("movie_id").isNull())
            .select("file_name", "line_no", "line", F.lit("bad_movie_id").alias("reason")))


def catalog_fields_sql(src: str, key: str) -> str:
    """SQL CTE ``cat`` splitting ``line`` of ``src`` into three catalog fields."""
    return f"""
cat_t AS (
  SELECT {key}, line,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2)
                             ELSE line END, '\\r$', '') AS t
  FROM {src}
),
cat_p AS (SELECT *, instr(t, '::') AS p1 FROM cat_t),
cat_r AS (SELECT *, CASE WHEN p1 = 0 THEN NULL ELSE substr(t, p1 + 2) END AS rest FROM cat_p),
cat_q AS (SELECT *, instr(rest, '::') AS p2 FROM cat_r),
cat AS (
  SELECT {key},
         regexp_replace(CASE WHEN p1 = 0 THEN t ELSE substr(t, 1, p1 - 1) END,
                        '^\\s+|\\s+$', '', 'g') AS f1,
         CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END
           AS title,
         CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
  FROM cat_q
),
cat_ok AS (
  SELECT {key}, TRY_CAST(f1 AS BIGINT) AS movie_id, title, genres
  FROM cat WHERE regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
)"""


PARSE_CATALOG_LINES_SQL = "WITH " + catalog_fields_sql(
    "movie_lines", "file_name, line_no, loaded_at") + """
SELECT file_name, line_no, loaded_at, movie_id, title, genres FROM cat_ok
"""


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalog with parsed update lines merged in, the latest winning."""
    return ops.upsert_catalog(tables.movies(spark, data_dir),
                              parse_catalog_lines(spark, data_dir))


UPSERT_CATALOG_SQL = "WITH " + catalog_fields_sql(
    "movie_lines", "file_name, line_no, loaded_at") + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
  FROM cat_ok
),
latest AS (SELECT movie_id, title, genres FROM ranked WHERE rn = 1)
SELECT coalesce(m.movie_id, l.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres
FROM movies m FULL OUTER JOIN latest l ON m.movie_id = l.movie_id
"""


def write_upserted_catalog(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Store the merged catalog (and the quarantined update lines) as new versions."""
    parsed = materialize(parsed_catalog_lines(spark, data_dir))
    sinks.write_table(catalog_line_quarantine(parsed), out_root, "catalog_quarantine")
    valid = parsed.where(F.col("movie_id").isNotNull())
    return sinks.write_table(ops.upsert_catalog(tables.movies(spark, data_dir), valid),
                             out_root, "movies")


# --------------------------------------------------------------------------- appends

def append_batch(spark: SparkSession, store_root: str, base: DataFrame, batch_lines: DataFrame,
                 batch_id: str) -> tuple[DataFrame, bool]:
    """Append the batch's new valid ratings to a rating store, exactly once.

    The store holds ``base`` plus the committed appends under
    ``<store_root>/appends``. A batch's rows are those valid lines whose
    identity is in neither; they get the run's ingest time, are written to
    their own folder and committed with a marker named after ``batch_id``.
    Rerunning a committed batch finds it committed and appends nothing; a
    batch stopped before its commit is redone from scratch.

    Returns the batch's committed rows and whether this call appended them.
    """
    stored = sinks.current_path(spark, f"{store_root}/appends", batch_id)
    if stored is not None:
        return spark.read.parquet(stored).select(*IDENTITY), False
    earlier = _committed_appends(spark, store_root)
    existing = base.select(*IDENTITY)
    for path in earlier:
        existing = existing.unionByName(spark.read.parquet(path).select(*IDENTITY))
    parsed = ops.parse_rating_lines(batch_lines, LINE_KEY)
    new = ops.new_ratings(existing, ops.valid_lines(parsed, LINE_KEY))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = new.withColumn("ingested_at", F.lit(now).cast("timestamp_ntz"))
    folder = sinks.write_table(rows, f"{store_root}/appends", batch_id)
    return spark.read.parquet(folder).select(*IDENTITY), True


def _committed_appends(spark: SparkSession, store_root: str) -> list[str]:
    fs_root = f"{store_root}/appends"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(fs_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = str(status.getPath().getName())
        current = sinks.current_path(spark, fs_root, name)
        if current is not None:
            out.append(current)
    return out


def batch_name(lines: DataFrame) -> str:
    """A name for a batch of lines that follows from its rows, whatever their order."""
    seen = lines.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64(*lines.columns).cast("decimal(38,0)")).alias("total")).first()
    return f"rating_lines-{seen['n']}-{int(seen['total'] or 0) % 2**64:016x}"


def append_new_ratings(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       batch_id: str | None = None) -> DataFrame:
    """Append the valid dropped lines whose rating is not yet stored; returns the rows
    appended (one per new identity). A second run on the same lines appends nothing."""
    root = store_root or scratch_path(spark, "rating-store")
    base = tables.ratings(spark, data_dir, IDENTITY)
    lines = tables.rating_lines(spark, data_dir)
    rows, fresh = append_batch(spark, root, base, lines, batch_id or batch_name(lines))
    return rows if fresh else rows.limit(0)


APPEND_NEW_RATINGS_SQL = "WITH " + checked_lines_sql("rating_lines", "file_name, line_no") + """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM good
EXCEPT
SELECT user_id, movie_id, rating, rated_at FROM ratings
"""


def incremental_item_sums(spark: SparkSession, data_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Per-movie count and rating sum over the valid ratings and the dropped lines.

    The stored sums, the ratings they cover and the files these came from are committed
    together. A later run reads only files that are new or changed, adds the ratings that
    are not covered yet, and a file applied again (or after a stop) adds nothing twice.
    """
    root = store_root or scratch_path(spark, "item-sums")
    before = intake.last_commit(spark, root, "item_sums")
    log, lines = tables.ratings(spark, data_dir), tables.rating_lines(spark, data_dir)
    fresh = intake.fresh_files(intake.stored_files(log, "ratings").unionByName(
        intake.dropped_files(lines, "rating_lines")), before)
    if before and fresh.isEmpty():
        return before["sums"]
    parsed = ops.parse_rating_lines(intake.rows_of(lines, fresh, "rating_lines"), LINE_KEY)
    _, added, batches = intake.add_ratings(spark, root, before, log, ops.valid_lines(parsed, LINE_KEY), fresh)
    none = spark.createDataFrame([], "movie_id bigint, n bigint, sum_rating double")
    sums = ops.merge_item_sums(before["sums"] if before else none, added)
    sinks.write_group({"batches": batches, "taken": intake.record(fresh, before), "sums": sums}, root, "item_sums")
    return sinks.read_group(spark, root, "item_sums")["sums"]


INCREMENTAL_ITEM_SUMS_SQL = "WITH" + VALID_CTE + ", " + checked_lines_sql(
    "rating_lines", "file_name, line_no") + """,
new AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM good
        EXCEPT SELECT * FROM valid),
alls AS (SELECT movie_id, rating FROM valid UNION ALL SELECT movie_id, rating FROM new)
SELECT movie_id, count(*) AS n, sum(rating) AS sum_rating FROM alls GROUP BY movie_id
"""


# --------------------------------------------------------------------------- scoring

def score_new_ratings(spark: SparkSession, data_dir: str, lam: float = 5.5) -> DataFrame:
    """Score valid dropped lines with the model fitted on all valid stored ratings."""
    valid = materialize(common.valid(spark, data_dir))
    model = fit_baseline(valid, lam)
    lines = parse_rating_lines(spark, data_dir)
    return (model.predict(lines)
            .select("file_name", "line_no", "user_id", "movie_id", "rating", "pred",
                    (F.col("rating") - F.col("pred")).alias("error")))


SCORE_NEW_RATINGS_SQL = "WITH" + VALID_CTE + "," + baseline_ctes("valid", "5.5") + ", " \
    + checked_lines_sql("rating_lines", "file_name, line_no") + """,
p AS (SELECT g.*, (SELECT mu FROM mu) + bi.b_i + bu.b_u AS pred
      FROM good g LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id))
SELECT file_name, line_no, user_id, movie_id, rating, pred, rating - pred AS error FROM p
"""
