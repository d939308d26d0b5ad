"""Column expressions that parse ``::``-delimited rating and catalog lines.

Rating lines hold ``user::movie::rating::epoch_seconds``. A line is valid when,
after removing one trailing carriage return and then outer white space, it has
exactly four fields: unsigned decimal ids below 2^63, a plain decimal rating
on the half-star scale, and an unsigned epoch-seconds time of at most ten
digits. A rejected line carries the first rule it breaks:

* ``blank``        - nothing is left after trimming;
* ``field_count``  - not exactly four fields;
* ``not_a_number`` - an id or the time is not an unsigned integer, or the rating
  is not an optional minus sign, digits and an optional point with digits;
* ``out_of_range`` - well formed, but the rating is off the scale, an id reaches
  2^63, or the time has more than ten digits.

Catalog lines hold ``movie_id::title::genres``. One leading byte-order mark and
one trailing carriage return are removed, the line is split into exactly three
fields (the third keeps any further ``::``, missing fields are empty), and the
trimmed first field must be an unsigned id below 2^63.

Everything here is a JVM-side expression, so parsing runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starfit.functions.ratings import on_scale

UNSIGNED = r"\A[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of the text."""
    return F.regexp_replace(line, "\r\\z", "")


def strip_bom(line: Column) -> Column:
    """Remove one byte-order mark at the very start of the text."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def trim_space(text: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks, form feeds)."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """UTC wall time of an epoch-seconds count, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH))


def parse_rating_line(line: Column | str = "line") -> Column:
    """Parse a rating line into a struct of typed fields and a reject reason.

    The struct has ``user_id``, ``movie_id``, ``rating``, ``rated_at`` (null
    unless the line is valid) and ``reason`` (null for a valid line).
    """
    raw = F.col(line) if isinstance(line, str) else line
    text = trim_space(strip_trailing_cr(raw))
    parts = F.split(text, "::")
    f_user, f_movie, f_rating, f_time = (F.get(parts, i) for i in range(4))
    user = f_user.try_cast("bigint")
    movie = f_movie.try_cast("bigint")
    rating = f_rating.try_cast("double")
    malformed = (
        ~f_user.rlike(UNSIGNED) | ~f_movie.rlike(UNSIGNED)
        | ~f_time.rlike(UNSIGNED) | ~f_rating.rlike(DECIMAL)
    )
    out_of_range = (
        user.isNull() | movie.isNull() | (F.length(f_time) > 10)
        | rating.isNull() | ~on_scale(rating)
    )
    reason = (
        F.when(F.length(text) == 0, F.lit("blank"))
        .when(F.size(parts) != 4, F.lit("field_count"))
        .when(malformed, F.lit("not_a_number"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, user).alias("user_id"),
        F.when(ok, movie).alias("movie_id"),
        F.when(ok, rating).alias("rating"),
        F.when(ok, epoch_seconds_to_ntz(f_time.try_cast("bigint"))).alias("rated_at"),
        reason.alias("reason"),
    )


def parse_catalog_line(line: Column | str = "line") -> Column:
    """Split a catalog line into a struct of ``movie_id``, ``title``, ``genres``.

    ``movie_id`` is null when the first field is not an unsigned id below 2^63;
    such lines (blank ones included) are not catalog rows.
    """
    raw = F.col(line) if isinstance(line, str) else line
    text = strip_trailing_cr(strip_bom(raw))
    parts = F.split(text, "::", 3)
    first = trim_space(F.coalesce(F.get(parts, 0), F.lit("")))
    movie_id = F.when(first.rlike(UNSIGNED), first.try_cast("bigint"))
    return F.struct(
        movie_id.alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )
