"""Effects over groups on top of the movie-plus-user model, tuned over a grid of penalties.

Two further effects explain part of what the model leaves over:

genre   how much a user likes each genre. A movie has several genres, so one rating
        belongs to several groups; it gets the mean of their effects.
time    the month of the rating.

Each effect is sum(residual) / (n + lam) over its group's fit rows, where residual is
the rating minus the mean and all effects fitted before. All penalties are tried in one
pass: ratings are narrowed to what the fit needs, moved once so that a user's ratings
lie together, and the grid is unrolled inside the tasks. What leaves the tasks are sums
by month and penalty, from which the errors of all four models follow.

A user with more ratings than one task should hold is divided over several. The sums of
such users are computed beforehand and handed to each of their parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.session import materialize

#: Ratings that one task holds at a time; users above it are divided.
PART_ROWS = 200_000
SUMS = ["n", "r", "q", "scored", "missing", "r1", "r2", "q1", "q2"]


def narrow_rows(fit: DataFrame, score: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit and score rows with what the effects need of them.

    ``e`` is the rating minus the fit mean; ``n_i`` and ``s_i`` are the movie's fit count
    and sum of ``e`` (null without fit rows), from which b_i follows for any penalty.
    """
    mu = fit.agg(F.avg("rating")).first()[0]
    sums = fit.groupBy("movie_id").agg(F.count("*").alias("n_i"),
                                       (F.sum("rating") - F.count("*") * F.lit(mu)).alias("s_i"))
    known = sums.join(movies.select("movie_id", "genres"), "movie_id", "left")
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    rows = (fit.select(*columns, F.lit(False).alias("scored"))
            .unionByName(score.select(*columns, F.lit(True).alias("scored"))))
    return rows.join(known, "movie_id", "left").select(
        "user_id", "scored", (F.col("rating") - F.lit(mu)).alias("e"), "n_i", "s_i", "genres",
        (F.year("rated_at") * 12 + F.month("rated_at")).alias("month"),
        F.xxhash64("movie_id", "rating", "rated_at").alias("deal"))


class UserPart:
    """Ratings of some users as numpy arrays, with the groups each belongs to."""

    def __init__(self, rows: pa.Table):
        def column(name: str) -> np.ndarray:
            return rows.column(name).to_numpy()

        self.users, self.user = np.unique(column("user_id"), return_inverse=True)
        self.e, self.s_i = column("e"), np.nan_to_num(column("s_i").astype(float))
        self.n_i, self.fit = column("n_i").astype(float), ~column("scored").astype(bool)
        self.months, self.month = np.unique(column("month"), return_inverse=True)
        self.n_u = np.bincount(self.user, self.fit, len(self.users))
        # The genres of a movie are split once for each different text.
        texts = pc.fill_null(rows.column("genres").combine_chunks().dictionary_encode().indices, -1).to_numpy()
        spelled = rows.column("genres").combine_chunks().dictionary_encode().dictionary.to_pylist()
        parts = [sorted(set(text.split("|"))) for text in spelled] + [[]]
        self.names = sorted({name for names in parts for name in names})
        number = {name: i for i, name in enumerate(self.names)}
        sizes = np.array([len(names) for names in parts])
        flat = np.array([number[name] for names in parts for name in names], dtype=np.int64)
        self.n_genres = sizes[texts]
        self.row = np.repeat(np.arange(len(texts)), self.n_genres)
        place = np.arange(len(self.row)) - (np.cumsum(self.n_genres) - self.n_genres)[self.row]
        genre = flat[(np.cumsum(sizes) - sizes)[texts][self.row] + place]
        self.groups, self.group = np.unique(self.user[self.row] * max(len(self.names), 1) + genre, return_inverse=True)
        self.n_g = np.bincount(self.group, self.fit[self.row], len(self.groups))

    def sums(self, lam: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(e - b_i of each row, its fit sum by user, and by user and genre)."""
        with np.errstate(invalid="ignore", divide="ignore"):
            x = self.e - np.where(self.n_i > 0, self.s_i / (self.n_i + lam), 0.0)
        return (x, np.bincount(self.user, x * self.fit, len(self.users)),
                np.bincount(self.group, (x * self.fit)[self.row], len(self.groups)))


def shrunk(total: np.ndarray, n: np.ndarray, lam: float) -> np.ndarray:
    """total / (n + lam), and 0 for groups without fit rows."""
    return np.divide(total, n + lam, out=np.zeros(len(n)), where=n > 0)


def user_sums(rows: pa.Table, lams: list[float]) -> pa.Table:
    """Fit counts and sums of e - b_i, a number for each penalty: by user, and by user and genre."""
    part = UserPart(rows)
    by_user, by_group = zip(*[part.sums(lam)[1:] for lam in lams])
    user, genre = np.divmod(part.groups, max(len(part.names), 1))
    names = [None] * len(part.users) + [part.names[g] for g in genre]
    totals = np.concatenate([np.array(by_user).T, np.array(by_group).T.reshape(-1, len(lams))])
    return pa.table({"user_id": np.concatenate([part.users, part.users[user]]), "genre": pa.array(names, pa.string()),
                     "n": np.concatenate([part.n_u, part.n_g]), "sums": pa.array(list(totals), pa.list_(pa.float64()))})


def month_sums(rows: pa.Table, known: pa.Table, lams: list[float]) -> pa.Table:
    """By month and penalty: what is left over without (r) and with (q) genre effects.

    ``known`` has the sums of users that are divided over several parts.
    """
    part = UserPart(rows)
    whole = {name: ([], [], []) for name in ("user", "group")}
    number = {name: i for i, name in enumerate(part.names)}
    place = {user: i for i, user in enumerate(part.users.tolist())} if len(known) else {}
    for row in known.to_pylist():
        user, genre = place.get(row["user_id"]), number.get(row["genre"])
        if user is None or (row["genre"] is not None and genre is None):
            continue
        kind, at = ("user", user) if row["genre"] is None else ("group", np.searchsorted(
            part.groups, user * len(part.names) + genre))
        if kind == "group" and (at == len(part.groups) or part.groups[at] != user * len(part.names) + genre):
            continue
        for held, value in zip(whole[kind], (at, row["n"], row["sums"])):
            held.append(value)
    for kind, n in (("user", part.n_u), ("group", part.n_g)):
        n[np.array(whole[kind][0], dtype=np.int64)] = whole[kind][1]
    given = {kind: (np.array(at, dtype=np.int64), np.array(sums).reshape(-1, len(lams)))
             for kind, (at, _, sums) in whole.items()}

    missing = ~part.fit & ~((part.n_i > 0) & (part.n_u[part.user] > 0))
    scored = ~part.fit & ~missing
    out = []
    for i, lam in enumerate(lams):
        x, by_user, by_group = part.sums(lam)
        by_user[given["user"][0]] = given["user"][1][:, i]
        by_group[given["group"][0]] = given["group"][1][:, i]
        b_u = shrunk(by_user, part.n_u, lam)
        r = x - b_u[part.user]
        group_user = part.groups // max(len(part.names), 1)
        taste = shrunk(by_group - part.n_g * b_u[group_user], part.n_g, lam)
        q = r - np.bincount(part.row, taste[part.group], len(r)) / np.maximum(part.n_genres, 1)
        columns = [part.fit, part.fit * r, part.fit * q, scored, missing,
                   scored * r, scored * r * r, scored * q, scored * q * q]
        out.append(pa.table({"month": part.months, "lam": np.full(len(part.months), lam),
                             **{name: np.bincount(part.month, c, len(part.months)) for name, c in zip(SUMS, columns)}}))
    return pa.concat_tables(out)


def group_effect_curves(fit: DataFrame, score: DataFrame, movies: DataFrame, lams: list[float],
                        part_rows: int = PART_ROWS) -> DataFrame:
    """Score-set RMSE of four models at every penalty: model, lam, rmse.

    ``model`` is base (movie and user effects), genre, time or genre_time. The error is
    null if a score row's movie or user has no fit rows; unseen groups have no effect.
    """
    rows = materialize(narrow_rows(fit, score, movies), "group-rows")
    total = rows.count()
    parts = math.ceil(total / part_rows) or 1
    # At most one user for each part_rows ratings, so the table stays tiny beside its input.
    large = F.broadcast(rows.groupBy("user_id").agg(F.count("*").alias("rated")).where(F.col("rated") > part_rows))
    share = F.when(F.col("rated").isNotNull(), F.pmod("deal", F.ceil(F.col("rated") / part_rows))).otherwise(F.lit(0))
    dealt = rows.join(large, "user_id", "left").withColumn("share", share).withColumn(
        "part", F.pmod(F.hash("user_id", "share"), F.lit(parts)))
    heavy = dealt.where("rated is not null")
    summed = (heavy.groupBy("part").applyInArrow(lambda t: user_sums(t, lams),
                                                 "user_id long, genre string, n double, sums array<double>")
              .groupBy("user_id", "genre").agg(
                  F.sum("n").alias("n"),
                  F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(len(lams))]).alias("sums")))
    known = materialize(summed.join(heavy.select("user_id", "part").distinct(), "user_id"), "group-known")
    schema = "month int, lam double, " + ", ".join(f"{name} double" for name in SUMS)
    by_month = (dealt.groupBy("part").cogroup(known.groupBy("part"))
                .applyInArrow(lambda left, right: month_sums(left, right, lams), schema)
                .groupBy("month", "lam").agg(*[F.sum(name).alias(name) for name in SUMS]))

    def squares(left: str, first: str, second: str, timed: bool) -> F.Column:
        effect = F.when(F.col("n") > 0, F.col(left) / (F.col("n") + F.col("lam"))).otherwise(F.lit(0.0))
        return F.col(second) - 2 * effect * F.col(first) + F.col("scored") * effect * effect if timed else F.col(second)

    models = {"base": squares("r", "r1", "r2", False), "genre": squares("q", "q1", "q2", False),
              "time": squares("r", "r1", "r2", True), "genre_time": squares("q", "q1", "q2", True)}
    errors = F.array(*[F.struct(F.lit(name).alias("model"), sse.alias("sse")) for name, sse in models.items()])
    return (by_month.select("lam", "scored", "missing", F.explode(errors).alias("x"))
            .groupBy("x.model", "lam").agg(F.sum("x.sse").alias("sse"), F.sum("scored").alias("scored"),
                                           F.sum("missing").alias("missing"))
            .select("model", "lam", F.when((F.col("missing") == 0) & (F.col("scored") > 0),
                                           F.sqrt(F.greatest("sse", F.lit(0.0)) / F.col("scored"))).alias("rmse")))
