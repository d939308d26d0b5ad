"""Additive baseline predictors: global mean, movie effect, user effect.

    mu   = mean(rating)
    b_i  = sum over a movie's rows of (rating - mu)       / (n_i + lam)
    b_u  = sum over a user's rows of (rating - mu - b_i)  / (n_u + lam)
    pred = mu + b_i + b_u

Movie effects are fitted first and held fixed while user effects are fitted;
mu is not penalized. This one-pass form is the model every report here uses,
and it is not the joint least-squares answer (see ``joint.py``).

A movie's residual sum is computed as ``sum(rating) - n * mu``. Sums of
half-star ratings are exact in floating point, so two movies with the same
ratings get bit-identical effects and tie exactly in rankings.

Fitting is two aggregations (by movie, then by user) with one join in between.
Both aggregations combine map-side, and the join looks up one row per movie,
so a movie or user holding a large share of all rows does not create a hot
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_lambda(lam: float) -> float:
    lam = float(lam)
    if not lam >= 0:
        raise ValueError(f"the penalty must be >= 0, got {lam}")
    return lam


def global_mean(train: DataFrame) -> float | None:
    """Mean rating of ``train`` as a Python float (a single scalar)."""
    row = train.agg(F.avg("rating").alias("mu")).first()
    return None if row is None else row["mu"]


def item_sums(train: DataFrame, mu: float) -> DataFrame:
    """Per movie: n, sum of ratings and residual sum s = sum(rating) - n * mu."""
    return (train.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating"))
            .withColumn("s", F.col("sum_rating") - F.col("n") * F.lit(mu)))


def item_effects(train: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """Per movie: n, s and b_i = s / (n + lam)."""
    lam = check_lambda(lam)
    return (item_sums(train, mu)
            .select("movie_id", "n", "s", (F.col("s") / (F.col("n") + F.lit(lam))).alias("b_i")))


def user_effects(train: DataFrame, items: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """Per user: n and b_u = sum(rating - mu - b_i) / (n + lam), with b_i held fixed."""
    lam = check_lambda(lam)
    joined = train.select("user_id", "movie_id", "rating").join(
        items.select("movie_id", "b_i"), "movie_id", "left")
    return (joined.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("rating") - F.lit(mu) - F.col("b_i")).alias("r"))
            .select("user_id", "n", (F.col("r") / (F.col("n") + F.lit(lam))).alias("b_u")))


@dataclass
class BaselineModel:
    """A fitted baseline: the mean, and optionally movie and user effect tables."""

    mu: float
    rows: int
    lam: float
    items: DataFrame | None = None
    users: DataFrame | None = None

    def predict(self, df: DataFrame, col: str = "pred") -> DataFrame:
        """Add ``pred`` = mu [+ b_i [+ b_u]]; null when a used effect is missing."""
        out = df
        pred = F.lit(self.mu)
        if self.items is not None:
            out = out.join(self.items.select("movie_id", "b_i"), "movie_id", "left")
            pred = pred + F.col("b_i")
        if self.users is not None:
            out = out.join(self.users.select("user_id", "b_u"), "user_id", "left")
            pred = pred + F.col("b_u")
        keep = [c for c in df.columns]
        return out.select(*keep, pred.alias(col))

    def long_form(self, include_mean: bool = False) -> DataFrame:
        """Effects in long form: effect ('mean', 'item', 'user'), id, n, b."""
        parts = []
        if self.items is not None:
            parts.append(self.items.select(F.lit("item").alias("effect"),
                                           F.col("movie_id").alias("id"),
                                           F.col("n").cast("bigint").alias("n"),
                                           F.col("b_i").alias("b")))
        if self.users is not None:
            parts.append(self.users.select(F.lit("user").alias("effect"),
                                           F.col("user_id").alias("id"),
                                           F.col("n").cast("bigint").alias("n"),
                                           F.col("b_u").alias("b")))
        if include_mean or not parts:
            if not parts:
                raise ValueError("a mean-only model has no effect tables to take a session from")
            spark = parts[0].sparkSession
            parts.insert(0, spark.createDataFrame(
                [("mean", None, int(self.rows), None if self.mu is None else float(self.mu))],
                "effect string, id bigint, n bigint, b double"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def fit_baseline(train: DataFrame, lam: float = 0.0, effects: tuple[str, ...] = ("item", "user"),
                 mu: float | None = None) -> BaselineModel:
    """Fit mu, then movie effects, then user effects (as requested) on ``train``."""
    lam = check_lambda(lam)
    stats = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("rows")).first()
    mu = stats["mu"] if mu is None else mu
    items = item_effects(train, mu, lam) if "item" in effects else None
    users = None
    if "user" in effects:
        if items is None:
            raise ValueError("user effects are fitted on top of movie effects")
        users = user_effects(train, items, mu, lam)
    return BaselineModel(mu=mu, rows=int(stats["rows"]), lam=lam, items=items, users=users)


def residuals(df: DataFrame, model: BaselineModel) -> DataFrame:
    """Add ``pred`` and ``residual`` = rating - pred."""
    return model.predict(df).withColumn("residual", F.col("rating") - F.col("pred"))
