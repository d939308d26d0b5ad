"""Rating-stratified, seeded holdout splits that scale.

Strata
    The distinct 0, 25, 50, 75 and 100 percent points of the rating (linear
    interpolation) are breaks b0 < ... < bk; stratum j holds ratings in
    (b(j-1), bj], and stratum 1 also holds b0. The exact percentile aggregate
    keeps one counter per distinct value, which is cheap on a rating scale.

Draw
    Each stratum of n rows gives up exactly ceil(p*n) rows: those first in the
    order of ``md5(seed:identity)`` (ties broken by the identity). The order
    depends only on the seed and the row, so labels do not change with
    partitioning, executor count or reruns.

    A window over a whole stratum would put a quarter of the data in one task.
    Instead rows are counted by a hash prefix (about sqrt(n) buckets, at most
    16^4), which shows the one bucket per stratum where its share ends. While
    that bucket is large it is counted again by further hash digits; then its
    rows are ranked to find the last drawn one. A row is drawn if it does not
    come after that one, so no table of drawn and undrawn rows is written: the
    leading hash digits are stored with the ratings, and each reader compares them.

Warm holdout
    A drawn row stays held out only if its movie and its user both occur among
    the undrawn rows. The check joins drawn rows to distinct-key tables
    (one row per movie or user), never row to row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY, KEY_DIGITS, draw_hash, draw_key
from starfit.session import materialize

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
MAX_PREFIX = 4


def bucket_prefix(n: int) -> int:
    """Hex digits of the first-level hash prefix: about sqrt(n) buckets, at most 16^4.

    That balances the two small pieces of the draw: the (stratum, bucket)
    count table, and the boundary bucket per stratum that is refined or ranked
    row by row.
    """
    if n <= 1:
        return 1
    return max(1, min(MAX_PREFIX, math.ceil(math.log(n, 16) / 2)))


def quartile_breaks(df: DataFrame, col: str = "rating") -> list[float]:
    """Distinct quartile breaks of ``col`` (at most five numbers)."""
    return breaks_and_count(df, col)[0]


def breaks_and_count(df: DataFrame, col: str = "rating") -> tuple[list[float], int]:
    """Distinct quartile breaks of ``col`` and the row count, from the count of each value."""
    row = (df.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
           .agg(F.percentile(col, QUARTILES, F.col("_cnt")).alias("q"), F.sum("_cnt").alias("n")).first())
    if row is None or row["q"] is None:
        return [], 0 if row is None else int(row["n"] or 0)
    return sorted({float(v) for v in row["q"]}), int(row["n"])


def stratum_of(breaks: list[float], col: str = "rating") -> Column:
    """Stratum number (1-based) of a value given the sorted breaks."""
    if len(breaks) <= 1:
        return F.lit(1)
    below = sum((F.col(col) > F.lit(float(b))).cast("int") for b in breaks)
    return F.greatest(F.lit(1), below).cast("int")


def strata_summary(df: DataFrame, breaks: list[float], col: str = "rating") -> DataFrame:
    """One row per stratum: stratum, lo (exclusive, null for the first), hi, rows."""
    counts = df.groupBy(stratum_of(breaks, col).alias("stratum")).agg(
        F.count(F.lit(1)).alias("rows"))
    if len(breaks) <= 1:
        hi = F.lit(breaks[0] if breaks else None).cast("double")
        return counts.select("stratum", F.lit(None).cast("double").alias("lo"), hi.alias("hi"), "rows")
    bounds = F.array(*[F.lit(float(b)) for b in breaks])
    return counts.select(
        "stratum",
        F.when(F.col("stratum") == 1, F.lit(None).cast("double"))
        .otherwise(F.get(bounds, F.col("stratum") - 1)).alias("lo"),
        F.get(bounds, F.col("stratum")).alias("hi"),
        "rows")


def holdout_size(n: str, p: float) -> Column:
    """ceil(p * n) for integer column ``n`` in exact integer arithmetic.

    ``p`` is read as the decimal fraction it prints as (0.1 is 1/10), so
    ceil(0.1 * 30) is 3, not the 4 that binary floating point would give.
    """
    frac = Fraction(str(p))
    if not 0 <= frac <= 1:
        raise ValueError(f"holdout share must lie in [0, 1], got {p}")
    return F.expr(f"(`{n}` * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")


def _key_name(seed: int) -> str:
    return f"_draw{int(seed)}"


def with_draw_keys(df: DataFrame, seeds: tuple[int, ...]) -> DataFrame:
    """Add the draw key of each seed, so that splits of the stored result need not hash again."""
    return df.withColumns({_key_name(seed): draw_key(seed) for seed in seeds})


def _by_stratum(stratum: str, values: dict[int, Column]) -> Column:
    """The value of the row's stratum; null for a stratum without one."""
    return F.get(F.array(*[values.get(i, F.lit(None)) for i in range(max(values) + 1)]), F.col(stratum))


def stratified_draw(df: DataFrame, p: float, seed: int, stratum: str = "stratum",
                    prefix: int = 4, max_ranked: int = 1_000_000) -> DataFrame:
    """Add boolean ``drawn``: exactly ceil(p*n) rows of each stratum, by seeded hash order.

    ``df`` must hold the identity columns and ``stratum``, a small whole number; it is
    read two or three times, so pass a stored frame, best with its draw keys
    (:func:`with_draw_keys`). Rows are first counted by ``prefix`` hex digits of the
    hash. The bucket where a stratum's share ends is counted again by one more digit
    while it holds more than ``max_ranked`` rows, and then ranked row by row. Only
    one row per stratum reaches the driver each time.
    """
    name = _key_name(seed)
    keyed = df if name in df.columns else df.withColumn(name, draw_key(seed))
    key = F.col(name)
    before = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    width = max(1, min(int(prefix), 4))
    inside, need = keyed, None
    while True:
        bucket = F.substring(F.hex(key), 1, width)
        counts = inside.groupBy(stratum, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_cnt"))
        if need is None:
            counts = counts.withColumn("_n", F.sum("_cnt").over(Window.partitionBy(stratum)))
            need = holdout_size("_n", p)
        ends = (counts.withColumn("_need", need - F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
                .where("_need > 0 AND _need <= _cnt").select(stratum, "_bucket", "_cnt", "_need").collect())
        if not ends:
            return df.withColumn("drawn", F.lit(False))
        inside = keyed.where(bucket == _by_stratum(stratum, {r[stratum]: F.lit(r["_bucket"]) for r in ends}))
        need = _by_stratum(stratum, {r[stratum]: F.lit(r["_need"]) for r in ends})
        if width == KEY_DIGITS or max(r["_cnt"] for r in ends) <= max_ranked:
            break
        width += 1
    order = Window.partitionBy(stratum).orderBy("_h", *IDENTITY)
    # The few rows at the end are moved before they are hashed, which keeps the pass that finds them short.
    last = (inside.repartition(stratum).withColumn("_h", draw_hash(seed)).withColumn("_rank", F.row_number().over(order))
            .withColumn("_tied", F.coalesce(F.lead(name).over(order) == key, F.lit(False)))
            .where(F.col("_rank") == need)
            .select(stratum, name, "_tied", "_h", *[F.col(c).cast("string").alias(c) for c in IDENTITY]).collect())
    drawn = key <= _by_stratum(stratum, {r[stratum]: F.lit(r[name]) for r in last})
    if any(r["_tied"] for r in last):
        # An undrawn row has the last drawn row's key: the whole hash and the identity decide.
        end = _by_stratum(stratum, {r[stratum]: F.struct(F.lit(r["_h"]).alias("_h"), *[
            F.lit(r[c]).cast(df.schema[c].dataType).alias(c) for c in IDENTITY]) for r in last})
        drawn = drawn & (F.struct(draw_hash(seed).alias("_h"), *IDENTITY) <= end)
    return keyed.withColumn("drawn", F.coalesce(drawn, F.lit(False))).select(*df.columns, "drawn")


def warm_rows(drawn_df: DataFrame) -> DataFrame:
    """The drawn rows with boolean ``warm``: movie and user both occur among undrawn rows.

    Per-key distinct tables keep the join at one row per movie or user on the
    lookup side; adaptive execution broadcasts them when small and splits a
    hot key's partition otherwise.
    """
    kept = drawn_df.where(~F.col("drawn"))
    movies = kept.select("movie_id").distinct().withColumn("_m", F.lit(True))
    users = kept.select("user_id").distinct().withColumn("_u", F.lit(True))
    return (drawn_df.where(F.col("drawn"))
            .join(movies, "movie_id", "left")
            .join(users, "user_id", "left")
            .withColumn("warm", F.coalesce(F.col("_m") & F.col("_u"), F.lit(False)))
            .drop("_m", "_u"))


def holdout_split(df: DataFrame, p: float, seed: int, held_label: str, kept_label: str,
                  cold_label: str) -> DataFrame:
    """Stratify, draw and label one split of distinct ratings.

    ``df`` is read several times (quartiles, bucket counts, draw, key
    lookups), so it should be a stored table, best with its draw keys. Only the
    drawn rows are written, with their labels. The result reads undrawn rows
    where they already lie.

    Output: the columns of ``df``, ``stratum``, ``split`` (``held_label`` for warm
    drawn rows, ``cold_label`` for drawn rows with an unseen movie or user,
    ``kept_label`` for undrawn rows).
    """
    breaks, n = breaks_and_count(df)
    drawn = stratified_draw(df.withColumn("stratum", stratum_of(breaks)), p, seed, prefix=bucket_prefix(n))
    label = F.when(F.col("warm"), F.lit(held_label)).otherwise(F.lit(cold_label))
    held = materialize(warm_rows(drawn).select(*df.columns, "stratum", label.alias("split")), "held")
    kept = drawn.where(~F.col("drawn")).select(*df.columns, "stratum", F.lit(kept_label).alias("split"))
    return kept.unionByName(held)


def dev_validation_split(valid: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Hold out a stratified share as ``validation``; rows with an unseen movie or user
    return to ``dev``. Output: the columns of ``valid``, stratum, split ('dev' or
    'validation'), returned (drawn but sent back to dev)."""
    out = holdout_split(valid, p, seed, "validation", "dev", "returned")
    return out.select(*valid.columns, "stratum",
                      F.when(F.col("split") == "returned", F.lit("dev"))
                      .otherwise(F.col("split")).alias("split"),
                      (F.col("split") == "returned").alias("returned"))


def train_test_split(dev: DataFrame, p: float = 0.2, seed: int = 2) -> DataFrame:
    """Split dev rows into ``train``, ``test`` and ``dropped`` (drawn but cold).

    Strata are computed over ``dev`` alone.
    """
    return holdout_split(dev, p, seed, "test", "train", "dropped")


def three_way_split(valid: DataFrame, p_validation: float = 0.1, p_test: float = 0.2,
                    seeds: tuple[int, int] = (1, 2)) -> DataFrame:
    """Label every distinct valid rating ``train``, ``test``, ``validation`` or ``dropped``.

    The first split holds out validation (cold rows return to dev); the second
    splits dev into train and test (cold test rows are dropped). Output:
    identity columns and ``split``. All ratings are written once, and the drawn ones
    again with their labels. A filter on ``split`` reaches these tables.
    """
    stored = materialize(with_draw_keys(valid.select(*IDENTITY), seeds), "valid")
    first = dev_validation_split(stored, p_validation, seeds[0])
    dev = first.where(F.col("split") == "dev").select(*stored.columns)
    second = train_test_split(dev, p_test, seeds[1])
    validation = first.where(F.col("split") == "validation").select(*IDENTITY, "split")
    return second.select(*IDENTITY, "split").unionByName(validation)
