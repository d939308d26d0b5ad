"""Report tables: rankings, histograms and shrinkage.

Each report is the table behind a plot: rankings, histograms, shrinkage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; ties are cut.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own best k and only those are merged, so no full sort or shuffle happens.
    """
    best = df.orderBy(*order).limit(int(k))
    # At most k rows remain; numbering them needs no partitioning.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` over [min, max]: bin, lo, hi, n.

    Bin of x is floor((x - lo) / (hi - lo) * bins), with the maximum in the
    last bin and everything in bin 0 when min equals max. Every bin from 0 to
    bins - 1 is present, empty ones with n = 0. No rows when ``values`` is
    empty.
    """
    bins = int(bins)
    if bins < 1:
        raise ValueError("bins must be at least 1")
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if stats is None or stats["lo"] is None:
        spark = values.sparkSession
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = hi - lo
    if width > 0:
        raw = F.floor((F.col(col) - F.lit(lo)) / F.lit(width) * F.lit(bins))
        bin_of = F.least(raw, F.lit(bins - 1)).cast("int")
    else:
        bin_of = F.lit(0)
    counts = (values.where(F.col(col).isNotNull())
              .groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    spark = values.sparkSession
    # The bin list has exactly ``bins`` rows, a bound set by the caller.
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))

    def edge(b):
        return F.lit(lo) + b * F.lit(width) / F.lit(bins)

    # ``counts`` has at most ``bins`` rows.
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def shrinkage(items: DataFrame, lam: float) -> DataFrame:
    """Per movie: plain effect s/n, penalized s/(n + lam), n and sqrt(n)."""
    return items.select(
        "movie_id",
        (F.col("s") / F.col("n")).alias("original"),
        (F.col("s") / (F.col("n") + F.lit(float(lam)))).alias("regularized"),
        F.col("n").cast("bigint").alias("n"),
        F.sqrt("n").alias("size"))
