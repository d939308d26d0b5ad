"""Jobs over zipped exports, and the whole analysis run from archives to results.

An export archive holds ``ratings.dat`` and usually ``movies.dat`` in the
``::``-delimited layouts. Archives are opened on the executors (one task per
group of archives); their lines are validated by the same JVM-side parsers as
dropped text files. Archives that do not open, or lack a member, are set
aside in a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators import ingest as ops
from starfit.operators.evaluate import best_lambda, lambda_grid, sweep_item, sweep_item_user
from starfit.operators.model import fit_baseline
from starfit.operators.split import three_way_split
from starfit.plans import common
from starfit.plans.reports import top_items
from starfit.plans.tuning import ITEM_REG_LAMBDA, comparison_table
from starfit.session import materialize, scratch_path
from starfit.sources import archives as zips
from starfit.sources import sinks, tables

ARCHIVE_LINE_KEY = ["archive_name", "line_no"]


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every archive with size, line count and integrity flag."""
    return zips.inventory(tables.archives(spark, data_dir, ["archive_name", "content"]))


def rating_members(archives: DataFrame) -> DataFrame:
    """Status rows and lines of each archive's ``ratings.dat`` (materialized: the
    archive bytes are read once for both)."""
    return materialize(zips.member_lines(archives, "ratings.dat"))


def parsed_archive_ratings(members: DataFrame) -> DataFrame:
    """Lines of :func:`rating_members` parsed: key, line, typed fields and reason."""
    return ops.parse_rating_lines(zips.lines_of(members), ARCHIVE_LINE_KEY)


def load_rating_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of every readable archive's ratings.dat as typed ratings."""
    members = rating_members(tables.archives(spark, data_dir, ["archive_name", "content"]))
    return ops.valid_lines(parsed_archive_ratings(members), ARCHIVE_LINE_KEY)


def catalog_rows(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed movies.dat rows with a valid id, archive status rows)."""
    members = materialize(zips.member_lines(archives, "movies.dat"))
    parsed = ops.parse_catalog_lines(zips.lines_of(members), ARCHIVE_LINE_KEY)
    rows = (parsed.where(F.col("movie_id").isNotNull())
            .select("archive_name", "line_no", "movie_id", "title", "genres"))
    return rows, zips.archive_status(members)


def load_archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies.dat lines of every readable archive split into id, title, genres."""
    rows, _ = catalog_rows(tables.archives(spark, data_dir, ["archive_name", "content"]))
    return rows


def ingest_archives(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Read every archive once and store typed ratings, catalog rows and quarantines.

    Tables: ``archive_ratings``, ``archive_catalog``, ``quarantined_archives``
    (archive, member, reason) and ``quarantined_archive_lines`` (key, line, reason).
    """
    ingest_archives_from(tables.archives(spark, data_dir, ["archive_name", "content"]), out_root)
    names = ["archive_ratings", "archive_catalog", "quarantined_archives",
             "quarantined_archive_lines"]
    return {name: sinks.current_path(spark, out_root, name) for name in names}


def latest_catalog(cat: DataFrame, archives: DataFrame) -> DataFrame:
    """One row per movie from archive catalog rows: the row of the latest export
    (exported_at, then archive name, then line number) wins."""
    order = F.max(F.struct("exported_at", "archive_name", "line_no", "title", "genres"))
    return (cat.join(archives.select("archive_name", "exported_at"), "archive_name", "left")
            .groupBy("movie_id").agg(order.alias("w"))
            .select("movie_id", F.col("w.title").alias("title"), F.col("w.genres").alias("genres")))


def run_tables(parts: common.Splits, movies: DataFrame) -> dict[str, DataFrame]:
    """The result tables of one run, built from a labelled split and a catalog."""
    grid = lambda_grid()
    train = parts.train
    item_model = fit_baseline(train, ITEM_REG_LAMBDA, ("item",))
    curve_item = sweep_item(train, parts.test, grid).select(F.lit("item").alias("curve"), "lam", "rmse")
    curve_iu = materialize(sweep_item_user(train, parts.test, grid)).select(
        F.lit("item_user").alias("curve"), "lam", "rmse")
    curve_final = materialize(sweep_item_user(parts.dev, parts.validation, grid)).select(
        F.lit("final").alias("curve"), "lam", "rmse")
    chosen = best_lambda(curve_iu).first()
    # With no scorable test row no penalty can be chosen; user effects are then unpenalized.
    best_lam = float(chosen["lam"]) if chosen is not None and chosen["lam"] is not None else 0.0
    user_model = fit_baseline(train, best_lam)
    spark = train.sparkSession
    return {
        "train": parts.part("train"),
        "test": parts.part("test"),
        "validation": parts.part("validation"),
        "dropped": parts.part("dropped"),
        "mean": spark.createDataFrame([(item_model.rows, item_model.mu)],
                                      "rows bigint, mu double"),
        "item_effects": item_model.items.select("movie_id", F.col("n").cast("bigint"), "s", "b_i"),
        "user_effects": user_model.users.select("user_id", F.col("n").cast("bigint"), "b_u"),
        "tuning_curves": curve_item.unionByName(curve_iu).unionByName(curve_final),
        "top_items": top_items(train, movies, ITEM_REG_LAMBDA, 10),
        "comparison": comparison_table(parts, curve_iu, curve_final),
    }


def save_tables(named: dict[str, DataFrame], out_root: str, group: str = "run") -> DataFrame:
    """Write each table to its own folder inside one committed version of ``group``
    (a new run replaces the previous one as a whole), read each back and report
    name and rows as read back."""
    spark = next(iter(named.values())).sparkSession
    sinks.write_group(named, out_root, group)
    stored = sinks.read_group(spark, out_root, group)
    counts = [(name, stored[name].count()) for name in named]
    return spark.createDataFrame(counts, "name string, rows bigint")


def save_run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the splits, model and result tables of a run; returns name and rows per table."""
    root = out_root or scratch_path(spark, "run")
    parts = common.splits(spark, data_dir)
    return save_tables(run_tables(parts, tables.movies(spark, data_dir, ["movie_id", "title"])),
                       root)


def rating_analysis_run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole run from exported archives: read, clean, split, fit, tune, evaluate,
    store every table, and return the comparison of models.

    A restart with the same ``out_root`` reuses the stored ratings and split labels as long
    as the archives are the same. Each set of archives has its own folder of such steps,
    which lists them in ``sources``.
    """
    root = out_root or scratch_path(spark, "analysis")
    arch = tables.archives(spark, data_dir, ["archive_name", "exported_at", "content"])
    sources = materialize(arch.select("archive_name", "exported_at", F.xxhash64("content").alias("digest")), "sources")
    seen = sources.agg(F.count("*"), F.bit_xor(F.xxhash64("archive_name", "exported_at", "digest"))).first()
    steps = f"{root}/steps/{seen[0]}-{(seen[1] or 0) % 2**64:016x}"
    sinks.write_once(lambda: sources, steps, "sources", spark)
    if sinks.current_path(spark, steps, "archive_ratings") is None:
        ingest_archives_from(arch, steps)
    ratings = sinks.read_table(spark, steps, "archive_ratings")
    valid = ratings.select(*IDENTITY).distinct()
    labelled = sinks.write_once(lambda: three_way_split(valid), steps, "labelled_ratings", spark,
                                partition_by=["split"])
    parts = common.Splits(labelled.select(*IDENTITY, "split"))
    movies = latest_catalog(sinks.read_table(spark, steps, "archive_catalog"), arch)
    results = run_tables(parts, movies.select("movie_id", "title"))
    names = ["mean", "item_effects", "user_effects", "tuning_curves", "top_items", "comparison"]
    sinks.write_group({name: results[name] for name in names}, root, "results")
    return sinks.read_group(spark, root, "results")["comparison"]


def ingest_archives_from(arch: DataFrame, out_root: str) -> None:
    """:func:`ingest_archives` over an archives frame already read."""
    members = rating_members(arch.select("archive_name", "content"))
    parsed = materialize(parsed_archive_ratings(members))
    cat, cat_status = catalog_rows(arch.select("archive_name", "content"))
    bad = (zips.archive_status(members).withColumn("member", F.lit("ratings.dat"))
           .unionByName(cat_status.withColumn("member", F.lit("movies.dat")))
           .where(F.col("status") != "ok")
           .select("archive_name", "member", F.col("status").alias("reason")))
    sinks.write_table(bad, out_root, "quarantined_archives")
    sinks.write_table(ops.rejected_lines(parsed, ARCHIVE_LINE_KEY), out_root,
                      "quarantined_archive_lines")
    sinks.write_table(cat, out_root, "archive_catalog")
    # Written last: its commit marks the whole ingest step as done.
    sinks.write_table(ops.valid_lines(parsed, ARCHIVE_LINE_KEY), out_root, "archive_ratings")
