"""Column expressions for rating rows.

A rating row is *valid* when its stars lie on the half-star scale and it has a
rating time. Its *identity* is (user_id, movie_id, rating, rated_at): rows
equal in all four are copies of one rating, while the same user and movie at a
different time is a re-rating and stays a separate rating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The half-star scale: 0.5, 1.0, ..., 5.0 stars.
HALF_STAR_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

#: Columns that identify one rating.
IDENTITY = ["user_id", "movie_id", "rating", "rated_at"]

#: Columns the modelling jobs read.
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def on_scale(rating: Column | str = "rating") -> Column:
    """True when the rating is one of the half-star values."""
    col = F.col(rating) if isinstance(rating, str) else rating
    return col.isin(*HALF_STAR_SCALE)


def is_valid(rating: Column | str = "rating", rated_at: Column | str = "rated_at") -> Column:
    """True for a rating on the half-star scale with a rating time."""
    ts = F.col(rated_at) if isinstance(rated_at, str) else rated_at
    return on_scale(rating) & ts.isNotNull()


def identity_text(seed: int) -> Column:
    """Text of a seed and a rating's identity, the input of the draw hash.

    Stars are written as whole half-star counts and the time as
    ``yyyy-MM-dd HH:mm:ss`` so that the text is the same in any SQL engine.
    The identity is an expression of its own, so that several seeds share it.
    """
    identity = F.concat_ws(
        ":",
        F.col("user_id").cast("string"),
        F.col("movie_id").cast("string"),
        (F.col("rating") * 2).cast("bigint").cast("string"),
        F.col("rated_at").cast("string"),
    )
    return F.concat_ws(":", F.lit(str(int(seed))), identity)


def draw_hash(seed: int) -> Column:
    """Pseudo-random, reproducible sort key of a rating: md5 of seed and identity."""
    return F.md5(identity_text(seed))


#: Leading hex digits of the draw hash that a draw key holds: enough to tell nearly all ratings apart.
KEY_DIGITS = 10


def draw_key(seed: int) -> Column:
    """The first ``KEY_DIGITS`` hex digits of the draw hash as bytes, in the same order."""
    return F.unhex(F.substring(draw_hash(seed), 1, KEY_DIGITS))


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from column ``start`` to column ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))
