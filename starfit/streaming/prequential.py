"""Prequential (test-then-train) error of an online baseline model.

Ratings arrive over time. Each distinct valid rating arrives with its first
copy; in each arrival period (a day by default) every arriving rating is
scored by the model as it stood at the end of the previous period, then
added to the model. The online model is the movie-plus-user baseline, updated from
running sums:

    mu    = mean of all earlier ratings
    b_i   = (sum of the movie's earlier ratings - n_i * mu) / (n_i + lam)
    e     = rating - mu - b_i         (the residual when the rating arrived)
    b_u   = (sum of the user's earlier arrival residuals) / (n_u + lam)
    pred  = mu + b_i + b_u            (only when movie and user were seen)

``prequential_errors`` computes this for a whole log in one plan: the state
at each period is a running sum over per-(key, period) aggregates, so a
window only ever spans one key's periods (bounded by the number of periods,
never by the key's row count). ``run_prequential_rmse`` does the same on a
live stream, one micro-batch per arrival, keeping the sums in committed
state tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY, is_valid
from starfit.streaming.sinks import BatchSink, VersionedTable

PERIOD_ROWS = ("period timestamp_ntz, arrived bigint, scored bigint, sse double, "
               "rmse double, cumulative_scored bigint, cumulative_rmse double")


def _prior(per_period: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Running totals of ``cols`` per key over earlier periods only."""
    before = Window.partitionBy(*key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    return per_period.select(*key, "period",
                             *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"prev_{c}")
                               for c in cols])


def prequential_errors(ratings: DataFrame, lam: float = 3.0, period: str = "day") -> DataFrame:
    """Per arrival period: arrived, scored, sse, rmse and the running (cumulative) rmse."""
    lam = float(lam)
    arrivals = (ratings.where(is_valid()).groupBy(*IDENTITY)
                .agg(F.min("ingested_at").alias("arrived_at"))
                .withColumn("period", F.date_trunc(period, "arrived_at")))
    totals = arrivals.groupBy("period").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("rating").alias("s"))
    # One row per period: the global state is a running sum over a small table.
    glob = _prior(totals.withColumn("_all", F.lit(0)), ["_all"], ["n", "s"]).drop("_all")
    movie_periods = arrivals.groupBy("movie_id", "period").agg(F.count(F.lit(1)).alias("n"),
                                                               F.sum("rating").alias("s"))
    movie_prior = _prior(movie_periods, ["movie_id"], ["n", "s"])
    mu = F.when(F.col("prev_n") > 0, F.col("prev_s") / F.col("prev_n"))
    # ``glob`` has one row per period (about 4,800 days over the data's span).
    scored = (arrivals
              .join(F.broadcast(glob.select("period", mu.alias("mu"))), "period")
              .join(movie_prior.select("movie_id", "period", F.col("prev_n").alias("n_i"),
                                       F.col("prev_s").alias("s_i")), ["movie_id", "period"]))
    b_i = F.when(F.col("n_i") > 0, (F.col("s_i") - F.col("n_i") * F.col("mu"))
                 / (F.col("n_i") + F.lit(lam)))
    with_item = scored.withColumn("b_i", b_i).withColumn(
        "e", F.col("rating") - F.col("mu") - F.coalesce(F.col("b_i"), F.lit(0.0)))
    user_periods = (with_item.where(F.col("mu").isNotNull())
                    .groupBy("user_id", "period").agg(F.count(F.lit(1)).alias("n"),
                                                      F.sum("e").alias("s")))
    user_prior = _prior(user_periods, ["user_id"], ["n", "s"])
    full = (with_item.join(user_prior.select("user_id", "period", F.col("prev_n").alias("n_u"),
                                             F.col("prev_s").alias("s_u")),
                           ["user_id", "period"], "left")
            .withColumn("pred", F.when((F.col("n_i") > 0) & (F.col("n_u") > 0),
                                       F.col("mu") + F.col("b_i")
                                       + F.col("s_u") / (F.col("n_u") + F.lit(lam)))))
    err = F.col("rating") - F.col("pred")
    per = (full.groupBy("period")
           .agg(F.count(F.lit(1)).alias("arrived"), F.count("pred").alias("scored"),
                F.coalesce(F.sum(err * err), F.lit(0.0)).alias("sse")))
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    # One row per period: a bound set by the period length and the time span.
    return (per.withColumn("cumulative_scored", F.sum("scored").over(running))
            .withColumn("cumulative_sse", F.sum("sse").over(running))
            .select("period", "arrived", "scored", "sse",
                    F.when(F.col("scored") > 0, F.sqrt(F.col("sse") / F.col("scored"))).alias("rmse"),
                    "cumulative_scored",
                    F.when(F.col("cumulative_scored") > 0,
                           F.sqrt(F.col("cumulative_sse") / F.col("cumulative_scored")))
                    .alias("cumulative_rmse")))


MOVIE_STATE = "movie_id bigint, n bigint, s double"
USER_STATE = "user_id bigint, n bigint, s double"


def run_prequential_rmse(stream: DataFrame, out_root: str, lam: float = 3.0) -> DataFrame:
    """Score each micro-batch of arriving ratings with the state before it, then update.

    Identities are tracked in the state store: a streaming aggregation keyed
    by the rating identity records its earliest arrival and the micro-batch
    in which it was first seen, so each rating enters the model once, at its
    first arrival. Model state (movie sums, user residual sums) is a committed
    table version per batch and the report an exactly-once sink, so a
    replayed batch is skipped and a restart continues from the last commit.
    Returns one row per micro-batch (``period`` is the batch's first arrival).
    """
    lam = float(lam)
    movies = VersionedTable(out_root, "movie_state")
    users = VersionedTable(out_root, "user_state")
    report = BatchSink(f"{out_root}/report", PERIOD_ROWS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if report.committed(spark, batch_id):
            return
        new = (batch.where(F.col("_first_batch") == F.col("_this_batch"))
               .select(*IDENTITY, "arrived_at"))
        m_state = movies.read(spark, MOVIE_STATE)
        u_state = users.read(spark, USER_STATE)
        g = m_state.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
        mu = (g["s"] / g["n"]) if g["n"] else None
        mu_col = F.lit(mu).cast("double")
        rows = (new.join(m_state.withColumnRenamed("n", "n_i").withColumnRenamed("s", "s_i"),
                         "movie_id", "left")
                .join(u_state.withColumnRenamed("n", "n_u").withColumnRenamed("s", "s_u"),
                      "user_id", "left"))
        b_i = F.when(F.col("n_i") > 0, (F.col("s_i") - F.col("n_i") * mu_col)
                     / (F.col("n_i") + F.lit(lam)))
        rows = rows.withColumn("b_i", b_i).withColumn(
            "pred", F.when((F.col("n_i") > 0) & (F.col("n_u") > 0),
                           mu_col + F.col("b_i") + F.col("s_u") / (F.col("n_u") + F.lit(lam))))
        rows = rows.withColumn("e", F.col("rating") - mu_col - F.coalesce("b_i", F.lit(0.0)))
        err = F.col("rating") - F.col("pred")
        stats = rows.agg(F.min("arrived_at").alias("period"), F.count(F.lit(1)).alias("arrived"),
                         F.count("pred").alias("scored"),
                         F.coalesce(F.sum(err * err), F.lit(0.0)).alias("sse")).first()
        earlier = report.read(spark).agg(F.sum("scored").alias("c"), F.sum("sse").alias("e")).first()
        cum_n = int(earlier["c"] or 0) + int(stats["scored"])
        cum_sse = float(earlier["e"] or 0.0) + float(stats["sse"])
        movies.write(m_state.unionByName(new.select("movie_id", F.lit(1).cast("bigint").alias("n"),
                                                    F.col("rating").alias("s")))
                     .groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), batch_id)
        u_new = rows.where(mu_col.isNotNull()).select(
            "user_id", F.lit(1).cast("bigint").alias("n"), F.col("e").alias("s"))
        users.write(u_state.unionByName(u_new).groupBy("user_id")
                    .agg(F.sum("n").alias("n"), F.sum("s").alias("s")), batch_id)
        scored_n = int(stats["scored"])
        out = [(stats["period"], int(stats["arrived"]), scored_n, float(stats["sse"]),
                (float(stats["sse"]) / scored_n) ** 0.5 if scored_n else None,
                cum_n, (cum_sse / cum_n) ** 0.5 if cum_n else None)]
        report.write(spark.createDataFrame(out, PERIOD_ROWS), batch_id)

    arrivals = (stream.where(is_valid()).withColumn("_batch", F.current_timestamp())
                .groupBy(*IDENTITY)
                .agg(F.min("ingested_at").alias("arrived_at"),
                     F.min("_batch").alias("_first_batch"),
                     F.max("_batch").alias("_this_batch")))
    query = (arrivals.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", f"{out_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return report.read(stream.sparkSession)
