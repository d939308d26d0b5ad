"""Top-N recommendations per user from the baseline model.

With pred = mu + b_i + b_u, b_u is the same for all of a user's candidates,
so every user's list is the global movie order (b_i descending, then
movie_id) with the movies they rated skipped. No user-by-movie pair is ever
formed:

1. Movies get a dense global rank in that order.
2. Each user's rated movies are replaced by their global ranks r, and each
   gets its position t among the user's rated ranks (block offsets, so a user
   with a third of all rows is still split across tasks). ``gap = r - t`` is
   the number of unrated movies ranked above it.
3. The user's j-th unrated movie has global rank ``j + #{rated with gap < j}``.
   Only rated movies with gap < k matter, and they are summarized as at most
   k (gap, count) pairs per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.operators.model import BaselineModel
from starfit.operators.rank import global_rank, rank_within


def top_n_per_user(model: BaselineModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """Per user with effects, the k unrated movies of highest prediction.

    ``rated`` holds (user_id, movie_id) of everything each user rated. Output:
    user_id, rank (1..k, fewer when candidates run out), movie_id, pred;
    ordered by pred descending, then movie_id.
    """
    k = int(k)
    if k < 1:
        raise ValueError("k must be at least 1")
    movies = global_rank(model.items.select("movie_id", "b_i"),
                         [F.desc("b_i"), F.asc("movie_id")], "g")
    total = movies.count()
    pairs = rated.select("user_id", "movie_id").distinct()
    positioned = rank_within(pairs.join(movies.select("movie_id", "g"), "movie_id"),
                             "user_id", "g", "t")
    gaps = (positioned.select("user_id", (F.col("g") - F.col("t")).alias("gap"))
            .where(F.col("gap") < k)
            .groupBy("user_id", "gap").agg(F.count(F.lit(1)).alias("cnt"))
            # At most k (gap, count) pairs per user: bounded by k.
            .groupBy("user_id").agg(F.collect_list(F.struct("gap", "cnt")).alias("gaps")))
    users = model.users.select("user_id", "b_u").join(gaps, "user_id", "left")
    slots = users.select("user_id", "b_u", "gaps",
                         F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    skipped = F.aggregate(
        F.filter(F.coalesce(F.col("gaps"), F.array().cast("array<struct<gap:bigint,cnt:bigint>>")),
                 lambda x: x["gap"] < F.col("rank")),
        F.lit(0).cast("bigint"), lambda acc, x: acc + x["cnt"])
    wanted = (slots.withColumn("g", F.col("rank") + skipped)
              .where(F.col("g") <= F.lit(total)))
    return (wanted.join(movies, "g")
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id",
                    (F.lit(model.mu) + F.col("b_i") + F.col("b_u")).alias("pred")))
