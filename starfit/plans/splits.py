"""Jobs that stratify and split the valid ratings.

The splits are reproducible: labels depend only on the seeds and each
rating's identity, never on partitioning or row order, so a rerun or a restart
after a stop gives the very same labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators.split import (
    dev_validation_split, quartile_breaks, strata_summary, train_test_split, with_draw_keys)
from starfit.plans import common, intake
from starfit.plans.oracle_sql import SPLIT_CTES, VALID_CTE
from starfit.session import materialize
from starfit.sources import sinks, tables

SPLIT_LABELS = ["train", "test", "validation", "dropped"]


def rating_strata_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile strata of the valid ratings: stratum, lo (exclusive), hi, rows."""
    valid = materialize(common.valid(spark, data_dir))
    return strata_summary(valid, quartile_breaks(valid))


RATING_STRATA_BREAKS_SQL = "WITH" + VALID_CTE + """,
br AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b
       FROM valid),
st AS (SELECT CAST(greatest(1, len(list_filter(b, lambda x: x < rating))) AS INTEGER) AS stratum
       FROM valid, br)
SELECT stratum,
       CASE WHEN stratum = 1 THEN NULL ELSE (SELECT b[stratum] FROM br) END AS lo,
       (SELECT CASE WHEN len(b) = 1 THEN b[1] ELSE b[stratum + 1] END FROM br) AS hi,
       count(*) AS rows
FROM st GROUP BY stratum
"""


def split_dev_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified tenth as validation; drawn rows with an unseen movie or user
    return to dev. Columns: identity, stratum, split ('dev' or 'validation')."""
    out = dev_validation_split(materialize(with_draw_keys(common.valid(spark, data_dir), common.SEEDS[:1]), "valid"),
                               common.P_VALIDATION, common.SEEDS[0])
    return out.select(*IDENTITY, "stratum", "split")


SPLIT_DEV_VALIDATION_SQL = SPLIT_CTES + """
SELECT user_id, movie_id, rating, rated_at, stratum,
       CASE WHEN drawn AND warm THEN 'validation' ELSE 'dev' END AS split
FROM w1
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows labelled 'train', 'test' (a seeded stratified fifth) or 'dropped'
    (drawn but with a movie or user absent from train)."""
    valid = materialize(with_draw_keys(common.valid(spark, data_dir), common.SEEDS), "valid")
    first = dev_validation_split(valid, common.P_VALIDATION, common.SEEDS[0])
    dev = first.where(F.col("split") == "dev").select(*valid.columns)
    return train_test_split(dev, common.P_TEST, common.SEEDS[1]).select(*IDENTITY, "stratum", "split")


SPLIT_TRAIN_TEST_SQL = SPLIT_CTES + """
SELECT user_id, movie_id, rating, rated_at, stratum,
       CASE WHEN NOT drawn THEN 'train' WHEN warm THEN 'test' ELSE 'dropped' END AS split
FROM w2
"""


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating labelled train, test, validation or dropped."""
    return common.splits(spark, data_dir).labelled


SPLIT_THREE_WAY_SQL = SPLIT_CTES + """
SELECT user_id, movie_id, rating, rated_at, split FROM labelled
"""


def write_three_way_split(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Label the valid ratings and store them as table ``labelled_ratings``
    partitioned by split; a rerun reuses the labels as long as the files of the
    ratings table are the same."""
    files = materialize(intake.stored_files(tables.ratings(spark, data_dir), "ratings"), "rating-files")
    if sinks.current_path(spark, out_root, "labelled_files") is not None:
        known = sinks.read_table(spark, out_root, "labelled_files")
        if known.count() == files.count() and files.join(known, intake.TAKEN, "left_anti").isEmpty():
            return sinks.read_table(spark, out_root, "labelled_ratings")
    sinks.write_table(split_three_way(spark, data_dir), out_root, "labelled_ratings", ["split"])
    # Written last: labels without their list of files are made again.
    sinks.write_table(files, out_root, "labelled_files")
    return sinks.read_table(spark, out_root, "labelled_ratings")


def balance_report(labelled: DataFrame) -> DataFrame:
    """Per split label (all four, even when empty): rows, users, movies, mean rating, share."""
    spark = labelled.sparkSession
    per = (labelled.groupBy("split")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("user_id").alias("users"),
                F.count_distinct("movie_id").alias("movies"),
                F.avg("rating").alias("mean_rating")))
    # Four labels: a fixed, tiny lookup; the share's total is a sum over those
    # four rows, not another pass over the data.
    labels = spark.createDataFrame([(s,) for s in SPLIT_LABELS], "split string")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    total = F.sum(rows).over(Window.partitionBy(F.lit(1)))
    return (labels.join(F.broadcast(per), "split", "left")
            .select("split", rows.alias("rows"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
                    "mean_rating",
                    F.when(total > 0, rows / total).alias("share")))


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, users, movies, mean rating and share of each part of the split."""
    return balance_report(common.splits(spark, data_dir).labelled)


SPLIT_BALANCE_REPORT_SQL = SPLIT_CTES + """,
labels AS (SELECT * FROM (VALUES ('train'), ('test'), ('validation'), ('dropped')) t(split)),
per AS (SELECT split, count(*) AS rows, count(DISTINCT user_id) AS users,
               count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
        FROM labelled GROUP BY split)
SELECT l.split, coalesce(rows, 0) AS rows, coalesce(users, 0) AS users,
       coalesce(movies, 0) AS movies, mean_rating,
       coalesce(rows, 0) / (SELECT count(*) FROM labelled) AS share
FROM labels l LEFT JOIN per USING (split)
"""


def write_dev_validation(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Store ``dev``, ``validation`` and ``returned`` (drawn rows sent back to dev)
    as one committed group; returns rows per table."""
    out = dev_validation_split(materialize(with_draw_keys(common.valid(spark, data_dir), common.SEEDS[:1]), "valid"),
                               common.P_VALIDATION, common.SEEDS[0])
    named = {"dev": out.where(F.col("split") == "dev").select(*IDENTITY, "stratum"),
             "validation": out.where(F.col("split") == "validation").select(*IDENTITY, "stratum"),
             "returned": out.where(F.col("returned")).select(*IDENTITY, "stratum")}
    sinks.write_group(named, out_root, "dev_validation")
    stored = sinks.read_group(spark, out_root, "dev_validation")
    return spark.createDataFrame([(n, stored[n].count()) for n in named], "name string, rows bigint")


def write_train_test(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Store ``train``, ``test`` and ``dropped`` as one committed group; returns rows
    per table (the dropped count among them)."""
    labelled = split_train_test(spark, data_dir)
    named = {name: labelled.where(F.col("split") == name).select(*IDENTITY, "stratum")
             for name in ["train", "test", "dropped"]}
    sinks.write_group(named, out_root, "train_test")
    stored = sinks.read_group(spark, out_root, "train_test")
    return spark.createDataFrame([(n, stored[n].count()) for n in named], "name string, rows bigint")
