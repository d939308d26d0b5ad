"""Empty and constant inputs: jobs return empty or well-defined results, never fail."""

import datetime as dt

import pytest
from starfit.operators.reports import histogram, top_k
from starfit.operators.split import quartile_breaks, three_way_split

SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def constant(spark):
    # Made-up ratings: every rating is 3.5.
    rows = [(u, m, 3.5, dt.datetime(2004, 1, 1, 0, u, m)) for u in range(1, 9) for m in range(1, 9)]
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_split(empty):
    assert quartile_breaks(empty) == []
    assert three_way_split(empty).count() == 0


def test_empty_histogram_and_top_k(spark, empty):
    assert histogram(empty, "rating", 10).count() == 0
    assert top_k(empty, 10, ["rating"]).count() == 0
