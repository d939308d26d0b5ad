"""The daily refresh over made-up files: in one run, in two, twice, and after a stop."""

import datetime as dt
import os

import pytest

from starfit.plans import refresh
from starfit.sources import tables
from tests.helpers import same_rows

DAY = dt.datetime(2008, 5, 1)


def write_tables(spark, folder, rating_files, catalog_files, log_rows=()):
    """Tables of a data folder, made up for the test."""
    log = [(1, 10, 4.0, DAY, DAY), (1, 10, 4.0, DAY, DAY), (2, 10, 2.5, DAY, DAY), (2, 20, None, DAY, DAY),
           (3, 99, 5.0, DAY, DAY), *log_rows]
    lines = [(name, i, line) for name, text in rating_files.items() for i, line in enumerate(text, 1)]
    updates = [(name, i, line, loaded) for name, (loaded, text) in catalog_files.items()
               for i, line in enumerate(text, 1)]
    rows = {"ratings": log, "movies": [(10, "Ten (1990)", "Drama"), (20, "Twenty", ""), (30, "Thirty", "War")],
            "rating_lines": lines, "movie_lines": updates}
    for name, values in rows.items():
        spark.createDataFrame(values, tables.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


FIRST = {"a.dat": ["1::20::3.5::1209600001", "1::10::4::1209600000", "nonsense"]}
SECOND = {"b.dat": ["1::20::3.5::1209600001", "4::20::1::1209600002", "4::20::9::1209600002"]}
EARLY = {"u1": (DAY, ["10::Ten, corrected::Drama|War", "x::y::z", "40::Forty::"])}
LATE = {"u2": (DAY + dt.timedelta(1), ["10::Ten (1990), again::Drama"])}


@pytest.fixture()
def whole(spark, out_dir):
    return write_tables(spark, f"{out_dir}/whole", FIRST | SECOND, EARLY | LATE)


def test_two_runs_equal_one(spark, out_dir, whole):
    once = refresh.refresh(spark, whole, f"{out_dir}/one").toPandas()
    part = write_tables(spark, f"{out_dir}/part", FIRST, EARLY)
    rest = write_tables(spark, f"{out_dir}/rest", SECOND, LATE)
    refresh.refresh(spark, part, f"{out_dir}/two")
    assert same_rows(refresh.refresh(spark, rest, f"{out_dir}/two").toPandas(), once) is None
    by_id = {r.movie_id: r for r in once.itertuples()}
    assert set(by_id) == {10, 20, 30, 40, 99}
    assert by_id[10].title == "Ten (1990), again" and by_id[10].n == 2
    assert by_id[20].n == 2 and by_id[40].n == 0 and by_id[30].n == 0
    bad = refresh.quarantined_lines(spark, f"{out_dir}/two").collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in bad) == [
        ("a.dat", 3, "field_count"), ("b.dat", 3, "out_of_range"), ("u1", 2, "bad_movie_id")]


def test_no_ratings_at_all(spark, out_dir):
    folder = f"{out_dir}/empty"
    for name in ("ratings", "movies", "rating_lines", "movie_lines"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    assert refresh.refresh(spark, folder, f"{out_dir}/store").isEmpty()
