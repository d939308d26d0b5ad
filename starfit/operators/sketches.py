"""Approximate summaries with bounded memory per group, for very large inputs.

* Quantiles use Spark's mergeable Greenwald-Khanna summary
  (``percentile_approx``); with accuracy A the rank error is at most n / A.
* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches). With lgConfigK = 14 the relative standard error is about
  0.8%; small groups stay in the sketch's exact list mode.
* Heavy hitters are found with one partially aggregated count per key and a
  bounded top-k merge (TakeOrderedAndProject), which is exact.

Each sketch is combined map-side and merged after the shuffle, so a hot key
holds one sketch, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
QUANTILE_ACCURACY = 10_000
HLL_LG_K = 14


def approx_quartiles(df: DataFrame, col: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q in 0, 0.25, 0.5, 0.75, 1: q and value (exact at 0 and 1)."""
    inner = [q for q in QUARTILES if 0.0 < q < 1.0]
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                 F.percentile_approx(col, inner, accuracy).alias("mid"))
    entries = [F.struct(F.lit(0.0).alias("q"), F.col("lo").cast("double").alias("value"))]
    entries += [F.struct(F.lit(q).alias("q"), F.get(F.col("mid"), i).cast("double").alias("value"))
                for i, q in enumerate(inner)]
    entries.append(F.struct(F.lit(1.0).alias("q"), F.col("hi").cast("double").alias("value")))
    return (row.where(F.col("lo").isNotNull())
            .select(F.explode(F.array(*entries)).alias("e")).select("e.q", "e.value"))


def approx_distinct_per_key(df: DataFrame, key: str, col: str, out: str,
                            lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``key``: estimated number of distinct ``col`` values."""
    return (df.groupBy(key)
            .agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))
            .select(key, F.hll_sketch_estimate("sketch").cast("double").alias(out)))


def top_keys_by_count(df: DataFrame, key: str, k: int, out: str) -> DataFrame:
    """The ``k`` keys with the most rows and their counts (ties at the cut in key order)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.desc(out), F.asc(key)).limit(int(k))
