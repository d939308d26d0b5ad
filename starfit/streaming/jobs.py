"""Structured Streaming jobs over arriving rating data.

Every job reads a file stream (new Parquet files in a folder), keeps its
progress and state in a checkpoint folder, and writes through exactly-once
sinks, so it can be stopped and restarted at any point. Each ``run_*``
function processes what is available now and returns when done
(``trigger(availableNow=True)``); the same query runs continuously with a
processing-time trigger.

Stateful pieces use Spark's state store (deduplication, per-key
aggregation); configure the RocksDB provider for state larger than memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starfit.functions.lines import EPOCH
from starfit.functions.ratings import IDENTITY, is_valid
from starfit.operators import ingest as ops
from starfit.session import materialize
from starfit.sources import archives as zips
from starfit.sources.tables import SCHEMAS
from starfit.streaming.sinks import BatchSink, VersionedTable

RATING_ROWS = ("file_name string, line_no bigint, user_id bigint, movie_id bigint, "
               "rating double, rated_at timestamp_ntz")
ARCHIVE_ROWS = ("archive_name string, line_no bigint, user_id bigint, movie_id bigint, "
                "rating double, rated_at timestamp_ntz")
LINE_QUARANTINE = "file_name string, line_no bigint, line string, reason string"
ARCHIVE_QUARANTINE = "archive_name string, line_no bigint, line string, reason string"
CLEAN_ROWS = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
              "first_ingested_at timestamp_ntz")
RAW_RATINGS = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
               "ingested_at timestamp_ntz")


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the Parquet files of ``table`` landing in ``folder``.

    ``<table>.parquet`` and later ``<table>*.parquet`` drops may each be one file or
    a folder of part files; every file is picked up in arrival order, at most once.
    """
    reader: DataStreamReader = (spark.readStream.schema(SCHEMAS[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def event_time(ntz_col: str) -> F.Column:
    """The instant of a zone-less UTC wall time, for watermarks (independent of the
    session time zone)."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", F.expr(EPOCH), F.col(ntz_col)))


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --------------------------------------------------------------------------- parsing

def run_parse_rating_files(stream: DataFrame, out_root: str) -> tuple[BatchSink, BatchSink]:
    """Parse arriving rating-line files; valid rows go to ``ratings``, rejected
    lines with their reason to ``quarantine``. Returns both sinks."""
    valid_sink = BatchSink(f"{out_root}/ratings", RATING_ROWS)
    bad_sink = BatchSink(f"{out_root}/quarantine", LINE_QUARANTINE)
    key = ["file_name", "line_no"]

    def process(batch: DataFrame, batch_id: int) -> None:
        if valid_sink.committed(batch.sparkSession, batch_id):
            return
        parsed = ops.parse_rating_lines(batch, key)
        bad_sink.write(ops.rejected_lines(parsed, key), batch_id)
        # Committed last: a replay of this batch id is then skipped as a whole.
        valid_sink.write(ops.valid_lines(parsed, key), batch_id)

    _run(stream.writeStream.foreachBatch(process), f"{out_root}/_checkpoint")
    return valid_sink, bad_sink


def run_archive_ingest(stream: DataFrame, out_root: str) -> tuple[BatchSink, BatchSink]:
    """Turn each arriving zip archive into typed ratings exactly once.

    An archive delivered again under the same name is dropped by a streaming
    deduplication on ``archive_name`` (its state lives in the checkpoint).
    Unreadable archives and invalid lines go to ``quarantine``.
    """
    valid_sink = BatchSink(f"{out_root}/ratings", ARCHIVE_ROWS)
    bad_sink = BatchSink(f"{out_root}/quarantine", ARCHIVE_QUARANTINE)
    key = ["archive_name", "line_no"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if valid_sink.committed(spark, batch_id):
            return
        members = materialize(zips.member_lines(batch, "ratings.dat"), "stream-members")
        parsed = ops.parse_rating_lines(zips.lines_of(members), key)
        bad_archives = (zips.archive_status(members).where(F.col("status") != "ok")
                        .select("archive_name", F.lit(None).cast("bigint").alias("line_no"),
                                F.lit(None).cast("string").alias("line"),
                                F.col("status").alias("reason")))
        bad_sink.write(ops.rejected_lines(parsed, key).unionByName(bad_archives), batch_id)
        valid_sink.write(ops.valid_lines(parsed, key), batch_id)

    deduped = stream.select("archive_name", "content").dropDuplicates(["archive_name"])
    _run(deduped.writeStream.foreachBatch(process), f"{out_root}/_checkpoint")
    return valid_sink, bad_sink


# --------------------------------------------------------------------------- ratings stream

def run_dedupe_ratings(stream: DataFrame, out_root: str) -> tuple[BatchSink, BatchSink]:
    """Forward each valid rating once into ``clean``; invalid rows to ``quarantine``.

    A streaming aggregation keyed by the rating identity keeps, in the state
    store, the earliest arrival of the identity and the micro-batch time in
    which it was first seen (``current_timestamp()`` is fixed per micro-batch
    and restored when a batch is replayed). Each batch's update output holds
    the identities that received rows; those first seen in this very batch
    are forwarded, with the least ``ingested_at`` among their copies. Work per
    batch is proportional to the batch, not to everything seen before.
    """
    clean = BatchSink(f"{out_root}/clean", CLEAN_ROWS)
    bad = BatchSink(f"{out_root}/quarantine", RAW_RATINGS)
    seen = (stream.where(is_valid()).withColumn("_batch", F.current_timestamp())
            .groupBy(*IDENTITY)
            .agg(F.min("ingested_at").alias("first_ingested_at"),
                 F.min("_batch").alias("_first_batch"),
                 F.max("_batch").alias("_this_batch")))

    def forward(batch: DataFrame, batch_id: int) -> None:
        clean.write(batch.where(F.col("_first_batch") == F.col("_this_batch"))
                    .select(*IDENTITY, "first_ingested_at"), batch_id)

    def route(batch: DataFrame, batch_id: int) -> None:
        bad.write(batch, batch_id)

    invalid = stream.where(~F.coalesce(is_valid(), F.lit(False)))
    _run(seen.writeStream.outputMode("update").foreachBatch(forward), f"{out_root}/_checkpoint")
    _run(invalid.writeStream.foreachBatch(route), f"{out_root}/_checkpoint_quarantine")
    return clean, bad


def _complete_table(stream_df: DataFrame, table: VersionedTable, checkpoint: str,
                    transform=None) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        table.write(transform(batch) if transform else batch, batch_id)

    _run(stream_df.writeStream.outputMode("complete").foreachBatch(process), checkpoint)


MOVIE_SUMS = "movie_id bigint, n bigint, sum_rating double"
MOVIE_USERS = "movie_id bigint, users bigint"


def run_movie_rating_counts(stream: DataFrame, out_root: str) -> DataFrame:
    """Running per-movie counts, distinct raters and mean rating of valid ratings.

    Two stateful queries: identities deduplicated then summed per movie, and
    (movie, user) pairs deduplicated then counted per movie. Each publishes
    its complete per-movie table after every micro-batch.
    """
    valid = stream.where(is_valid())
    sums = (valid.dropDuplicates(IDENTITY).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")))
    users = (valid.select("movie_id", "user_id").dropDuplicates(["movie_id", "user_id"])
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("users")))
    sums_table = VersionedTable(out_root, "movie_sums")
    users_table = VersionedTable(out_root, "movie_users")
    _complete_table(sums, sums_table, f"{out_root}/_checkpoint_sums")
    _complete_table(users, users_table, f"{out_root}/_checkpoint_users")
    spark = stream.sparkSession
    return (sums_table.read(spark, MOVIE_SUMS)
            .join(users_table.read(spark, MOVIE_USERS), "movie_id", "left")
            .select("movie_id", "n", "users", (F.col("sum_rating") / F.col("n")).alias("mean_rating")))


DAILY_ROWS = "movie_id bigint, day date, n bigint, sum_rating double, batch_id bigint"


def run_daily_movie_counts(stream: DataFrame, out_root: str, max_delay_days: int = 90) -> DataFrame:
    """Ratings per movie per day of rating, accepting ratings up to ``max_delay_days`` late.

    The watermark trails the greatest rating time seen by ``max_delay_days`` and
    a second, so that a rating exactly that late still counts (times are whole seconds);
    state for older ratings is dropped, and rows older than the watermark are
    ignored. State is kept for seen ratings only: each one passes once, so the
    counts of a batch are appended, and a group's count is the sum over batches.
    """
    valid = (stream.where(is_valid())
             .withColumn("event_ts", event_time("rated_at"))
             .withWatermark("event_ts", f"{int(max_delay_days)} days 1 second")
             .dropDuplicates([*IDENTITY, "event_ts"]))
    sink = BatchSink(f"{out_root}/updates", DAILY_ROWS)

    def process(batch: DataFrame, batch_id: int) -> None:
        daily = (batch.groupBy("movie_id", F.window("event_ts", "1 day"), F.to_date("rated_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")))
        sink.write(daily.select("movie_id", "day", "n", "sum_rating",
                                F.lit(batch_id).cast("bigint").alias("batch_id")), batch_id)

    _run(valid.writeStream.foreachBatch(process), f"{out_root}/_checkpoint")
    return (sink.read(stream.sparkSession).groupBy("movie_id", "day")
            .agg(F.sum("n").alias("n"), F.sum("sum_rating").alias("sum_rating"))
            .select("movie_id", "day", "n", (F.col("sum_rating") / F.col("n")).alias("mean_rating")))


ITEM_EFFECTS = "movie_id bigint, n bigint, b_i double"


def run_running_item_effects(stream: DataFrame, out_root: str, lam: float = 3.0) -> DataFrame:
    """Penalized movie effects kept current as ratings arrive.

    State: per-movie rating count and sum over deduplicated valid ratings.
    After each batch the complete per-movie table gives the global mean and
    b_i = (sum - n * mu) / (n + lam), published as a new table version.
    """
    lam = float(lam)
    sums = (stream.where(is_valid()).dropDuplicates(IDENTITY).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")))
    table = VersionedTable(out_root, "item_effects")

    def effects(batch: DataFrame) -> DataFrame:
        total = batch.agg(F.sum("sum_rating").alias("s"), F.sum("n").alias("n")).first()
        mu = (total["s"] / total["n"]) if total and total["n"] else 0.0
        return batch.select("movie_id", "n",
                            ((F.col("sum_rating") - F.col("n") * F.lit(mu))
                             / (F.col("n") + F.lit(lam))).alias("b_i"))

    _complete_table(sums, table, f"{out_root}/_checkpoint", effects)
    return table.read(stream.sparkSession, ITEM_EFFECTS)
