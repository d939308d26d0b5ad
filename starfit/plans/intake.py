"""Taking in source files once: the record of what has been read, and a store of ratings.

A store keeps each rating once, in a folder for every intake, and lists in its committed
group which folders count (``batches``) and which source files they cover (``taken``):

    <root>/batches/<batch>/ratings
    <root>/<group>/v=<version>/batches, taken, ...

A file counts as taken in if its name, its number of rows and a hash of its content are on
record (for files of the large rating log, a hash of size and time). So only new and
changed files are read in full, and what they repeat is left out by the rating's identity.
Folders of an intake that was stopped are listed nowhere, and no reader looks at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators.clean import valid_ratings
from starfit.session import materialize
from starfit.sources import sinks

TAKEN = ["kind", "file_name", "rows", "digest"]


def last_commit(spark: SparkSession, root: str, group: str) -> dict[str, DataFrame] | None:
    """The tables of the newest complete version of a store, or None before the first."""
    return sinks.read_group(spark, root, group) if sinks.current_path(spark, root, group) else None


def stored_files(table: DataFrame, kind: str) -> DataFrame:
    """The files a table is stored in, by name, size and time; no column is read."""
    meta = F.col("_metadata")
    return (table.groupBy(F.lit(kind).alias("kind"), meta["file_path"].alias("file_name"),
                          F.xxhash64(meta["file_size"], meta["file_modification_time"]).alias("digest"))
            .agg(F.count("*").alias("rows")).select(*TAKEN))


def dropped_files(lines: DataFrame, kind: str) -> DataFrame:
    """The dropped text files of a table of lines, by name and content."""
    return (lines.groupBy(F.lit(kind).alias("kind"), "file_name")
            .agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"))
            .select(*TAKEN))


def fresh_files(seen: DataFrame, before: dict[str, DataFrame] | None) -> DataFrame:
    """The files of ``seen`` that are not on record as they are now."""
    return materialize(seen.join(before["taken"], TAKEN, "left_anti") if before else seen, "fresh-files")


def record(fresh: DataFrame, before: dict[str, DataFrame] | None) -> DataFrame:
    """The record after this intake; a changed file replaces its older entry."""
    if before is None:
        return fresh
    return fresh.unionByName(before["taken"].join(fresh, ["kind", "file_name"], "left_anti"))


def rows_of(table: DataFrame, fresh: DataFrame, kind: str) -> DataFrame:
    """The rows of ``table`` (with ``file_name``) that come from fresh files."""
    return table.join(fresh.where(F.col("kind") == kind).select("file_name"), "file_name", "left_semi")


def ratings_of(spark: SparkSession, root: str, group: dict[str, DataFrame]) -> DataFrame:
    """All ratings that a committed group covers, each once."""
    batches = [row["batch"] for row in group["batches"].collect()]  # one row per intake
    return spark.read.parquet(*[f"{root}/batches/{batch}/ratings" for batch in batches]).select(*IDENTITY)


def add_ratings(spark: SparkSession, root: str, before: dict[str, DataFrame] | None, log: DataFrame,
                lines: DataFrame, fresh: DataFrame) -> tuple[str, DataFrame, DataFrame]:
    """Store the ratings of fresh log files and of ``lines`` that the store does not have yet.

    Returns the batch's name, its ratings, and the list of batches to commit.
    """
    logged = rows_of(log.select(*IDENTITY, F.col("_metadata.file_path").alias("file_name")), fresh, "ratings")
    incoming = valid_ratings(logged.select(*IDENTITY).unionByName(lines.select(*IDENTITY)))
    if before:
        # The stored history is only searched for rows of this batch, not made distinct again.
        incoming = materialize(incoming, "incoming")
        known = ratings_of(spark, root, before).join(incoming, IDENTITY, "left_semi")
        incoming = incoming.join(known, IDENTITY, "left_anti")
    batch = uuid.uuid4().hex
    incoming.write.parquet(f"{root}/batches/{batch}/ratings")
    batches = spark.createDataFrame([(batch,)], "batch string")
    return (batch, spark.read.schema(incoming.schema).parquet(f"{root}/batches/{batch}/ratings"),
            (before["batches"].unionByName(batches) if before else batches).coalesce(1))
