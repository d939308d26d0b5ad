"""Streaming jobs end in the same state as their batch counterparts, also after a rerun."""

import pytest
from pyspark.sql import functions as F

from starfit.operators.model import fit_baseline
from starfit.plans import archives, common, ingest, streams, summaries
from tests.helpers import same_rows


def test_parse_rating_files_stream(spark, sf0001, out_dir):
    got = streams.stream_parse_rating_files(spark, sf0001, out_root=out_dir)
    want = ingest.parse_rating_lines(spark, sf0001)
    assert same_rows(got.toPandas(), want.toPandas()) is None
    again = streams.stream_parse_rating_files(spark, sf0001, out_root=out_dir)
    assert again.count() == want.count()


def test_archive_ingest_stream(spark, sf0001, out_dir):
    got = streams.stream_archive_ingest(spark, sf0001, out_root=out_dir)
    want = archives.load_rating_archives(spark, sf0001)
    assert same_rows(got.toPandas(), want.toPandas()) is None


def test_dedupe_stream(spark, sf0001, out_dir):
    got = streams.stream_dedupe_ratings(spark, sf0001, out_root=out_dir)
    want = ingest.clean_ratings(spark, sf0001).drop("copies")
    assert same_rows(got.toPandas(), want.toPandas()) is None
    again = streams.stream_dedupe_ratings(spark, sf0001, out_root=out_dir)
    assert again.count() == want.count()


def test_dedupe_stream_over_several_batches(spark, out_dir):
    import datetime as dt
    import os
    from starfit.streaming.jobs import run_dedupe_ratings, table_stream
    schema = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
              "ingested_at timestamp_ntz")
    t0 = dt.datetime(2007, 5, 1)
    # Made-up arrivals: a rating, its replay in the same batch and in a later
    # batch, a second rating, and an off-scale row.
    batches = [
        [(1, 10, 4.0, t0, t0 + dt.timedelta(minutes=5)), (1, 10, 4.0, t0, t0 + dt.timedelta(minutes=1)),
         (2, 10, 9.0, t0, t0)],
        [(1, 10, 4.0, t0, t0 + dt.timedelta(days=3)), (3, 11, 2.5, t0, t0 + dt.timedelta(days=3))],
    ]
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        folder = os.path.join(out_dir, f"stage-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"ratings-{i}.parquet")
        os.link(os.path.join(folder, src), target)
        os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))
    clean, bad = run_dedupe_ratings(table_stream(spark, landing, "ratings", 1), os.path.join(out_dir, "run"))
    got = sorted((r["user_id"], r["movie_id"], r["first_ingested_at"]) for r in clean.read(spark).collect())
    assert got == [(1, 10, t0 + dt.timedelta(minutes=1)), (3, 11, t0 + dt.timedelta(days=3))]
    assert bad.read(spark).count() == 1


def test_movie_counts_stream(spark, sf0001, out_dir):
    got = streams.stream_movie_rating_counts(spark, sf0001, out_root=out_dir)
    want = summaries.movie_rating_counts(spark, sf0001)
    assert same_rows(got.toPandas(), want.toPandas()) is None


def test_daily_counts_stream(spark, sf0001, out_dir):
    got = streams.stream_daily_movie_counts(spark, sf0001, out_root=out_dir)
    valid = common.valid(spark, sf0001)
    want = valid.groupBy("movie_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    assert same_rows(got.toPandas(), want.toPandas()) is None


@pytest.mark.parametrize("lam", [3.0])
def test_running_item_effects_stream(spark, sf0001, out_dir, lam):
    got = streams.stream_running_item_effects(spark, sf0001, lam, out_root=out_dir)
    model = fit_baseline(common.valid(spark, sf0001), lam, ("item",))
    want = model.items.select("movie_id", "n", "b_i")
    assert same_rows(got.toPandas(), want.toPandas()) is None


def test_daily_counts_with_a_late_batch(spark, out_dir):
    import datetime as dt
    import os
    from starfit.streaming.jobs import run_daily_movie_counts, table_stream
    schema = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
              "ingested_at timestamp_ntz")
    day = dt.datetime(2006, 1, 1, 12)
    # Made-up arrivals: two days of ratings, then a batch far in the future,
    # then a rating for the first day that is now far behind the watermark,
    # one for a day still within the bound, and one that is exactly 90 days behind.
    batches = [
        [(1, 5, 4.0, day, day), (2, 5, 3.0, day, day), (3, 6, 5.0, day + dt.timedelta(days=1), day)],
        [(4, 6, 2.0, day + dt.timedelta(days=200), day + dt.timedelta(days=200))],
        [(5, 5, 1.0, day, day + dt.timedelta(days=201)),
         (6, 6, 4.0, day + dt.timedelta(days=150), day + dt.timedelta(days=201)),
         (7, 7, 3.0, day + dt.timedelta(days=110), day + dt.timedelta(days=201))],
    ]
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        folder = os.path.join(out_dir, f"stage-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"ratings-{i}.parquet")
        os.link(os.path.join(folder, src), target)
        os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))
    got = {(r["movie_id"], str(r["day"])): r["n"] for r in
           run_daily_movie_counts(table_stream(spark, landing, "ratings", 1),
                                  os.path.join(out_dir, "run"), 90).collect()}
    # Groups with no too-late row equal the batch count.
    assert got[(6, "2006-01-02")] == 1
    assert got[(6, "2006-07-20")] == 1
    assert got[(6, "2006-05-31")] == 1
    assert got[(7, "2006-04-21")] == 1
    # The group with a too-late row may fall short by that row, never more.
    assert got[(5, "2006-01-01")] in (2, 3)


def test_daily_counts_keep_state_for_seen_ratings_only(spark, out_dir):
    import datetime as dt
    import os
    from starfit.streaming.jobs import run_daily_movie_counts, table_stream
    day = dt.datetime(2006, 1, 1, 12)
    schema = "user_id long, movie_id long, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz"
    landing = os.path.join(out_dir, "landing")
    # Made-up arrivals: the second file repeats a rating of the first and adds one for the same day.
    for name, rows in (("ratings-1", [(1, 5, 4.0, day, day), (2, 5, 3.0, day, day)]),
                       ("ratings-2", [(2, 5, 3.0, day, day), (3, 5, 0.5, day, day)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}.parquet")
        got = run_daily_movie_counts(table_stream(spark, landing, "ratings"), f"{out_dir}/run").collect()
    assert [tuple(row) for row in got] == [(5, day.date(), 3, 2.5)]
    assert os.listdir(f"{out_dir}/run/_checkpoint/state") == ["0"]
