"""Group effects, stored factors, hit rates and similar movies on made-up ratings."""

import datetime as dt
import re

import numpy as np
import pytest
from starfit.operators.group_effects import group_effect_curves

RATING = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"
START = dt.datetime(2001, 1, 5)


def rating_rows(rng, users, movies, share, hot=()):
    """Ratings of half-star values; ``hot`` users rate every movie."""
    return [(u, m, float(rng.integers(1, 11)) / 2, START + dt.timedelta(days=int(rng.integers(0, 200))))
            for u in range(users) for m in range(movies) if u in hot or rng.random() < share]


def test_divided_users_get_the_same_group_effects(spark):
    rng = np.random.default_rng(1)
    rows = rating_rows(rng, 20, 60, 0.3, hot=(3, 4))
    train, test = rows[::2] + rows[1::4], rows[3::4]
    movies = [(m, None, rng.choice(["A|B", "A", "B|C|B", "", "(none)", "C|"])) for m in range(0, 60, 2)]
    movies = spark.createDataFrame(movies, "movie_id long, title string, genres string")
    frames = [spark.createDataFrame(part, RATING) for part in (train, test)]
    curves = [sorted(map(tuple, group_effect_curves(*frames, movies, [0.0, 2.5], part_rows=size).collect()))
              for size in (1_000_000, 15)]
    assert len(curves[0]) == 8
    for one, other in zip(*curves):
        assert one[:2] == other[:2] and one[2] == pytest.approx(other[2], abs=1e-9)
