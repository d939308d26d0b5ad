"""Data that arrives after the first run, and tables stored as folders."""

from starfit.plans import ingest, splits
from starfit.session import scratch_path
from starfit.streaming.jobs import table_stream


def _store(spark, lines):
    """A made-up data folder with one stored rating and the given lines."""
    folder = scratch_path(spark, "test-data")
    spark.sql("SELECT 1L user_id, 2L movie_id, 4.0D rating, TIMESTAMP_NTZ'2005-01-01 00:00:00' rated_at, "
              "TIMESTAMP_NTZ'2005-01-01 00:00:01' ingested_at").write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)],
                          "file_name string, line_no long, line string").write.parquet(
        f"{folder}/rating_lines.parquet")
    return folder


def test_second_batch_is_added_once(spark):
    first = _store(spark, ["5::2::3.0::1104537600"])
    second = _store(spark, ["6::2::5.0::1104537600", "5::2::3.0::1104537600", "7\r::2::5.0::1104537600"])
    store, sums = scratch_path(spark, "test-store"), scratch_path(spark, "test-sums")
    assert [ingest.append_new_ratings(spark, d, store).count() for d in (first, second, second)] == [1, 1, 0]
    totals = [ingest.incremental_item_sums(spark, d, sums).first() for d in (first, second, second)]
    assert [(r["n"], r["sum_rating"]) for r in totals] == [(2, 7.0), (3, 12.0), (3, 12.0)]


def test_stream_reads_tables_stored_as_folders(spark):
    folder = _store(spark, [])
    out, state = scratch_path(spark, "test-out"), scratch_path(spark, "test-state")
    for expected in (1, 2):
        (table_stream(spark, folder, "ratings").writeStream.option("checkpointLocation", state)
         .trigger(availableNow=True).start(out, format="parquet").awaitTermination())
        assert spark.read.parquet(out).count() == expected
        spark.read.parquet(f"{folder}/ratings.parquet").write.mode("ignore").parquet(f"{folder}/ratings-2.parquet")
