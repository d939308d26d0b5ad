"""Prequential error: the one-plan version equals the live stream fed one period per
micro-batch, and both equal a plain Python replay of the arrivals."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from starfit.streaming.jobs import table_stream
from starfit.streaming.prequential import prequential_errors, run_prequential_rmse

RAW = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz"


def made_up_log():
    """A small made-up log over five days, with a replayed copy and an off-scale row."""
    day = dt.datetime(2005, 3, 1)
    rows = []
    for d in range(5):
        for u in range(1, 5):
            for m in range(1, 4):
                if (u + m + d) % 3 == 0:
                    rating = 0.5 + ((u * 7 + m * 3 + d) % 10) * 0.5
                    t = day + dt.timedelta(days=d, hours=u, minutes=m)
                    rows.append((u, m, rating, t - dt.timedelta(hours=1), t))
    rows.append(rows[3])                       # replayed delivery
    rows.append((9, 1, 7.0, day, day))         # off the scale
    return rows


def replay(rows, lam):
    seen, movie, user = set(), {}, {}
    out = []
    by_day = {}
    for u, m, r, at, ing in sorted(rows, key=lambda x: x[4]):
        if r not in [x / 2 for x in range(1, 11)] or at is None or (u, m, r, at) in seen:
            continue
        seen.add((u, m, r, at))
        by_day.setdefault(ing.date(), []).append((u, m, r))
    for day in sorted(by_day):
        n_all = sum(n for n, _ in movie.values())
        mu = sum(s for _, s in movie.values()) / n_all if n_all else None
        sse, scored, updates = 0.0, 0, []
        for u, m, r in by_day[day]:
            n_i, s_i = movie.get(m, (0, 0.0))
            b_i = (s_i - n_i * mu) / (n_i + lam) if n_i else None
            n_u, s_u = user.get(u, (0, 0.0))
            if n_i and n_u:
                pred = mu + b_i + s_u / (n_u + lam)
                sse += (r - pred) ** 2
                scored += 1
            updates.append((u, m, r, None if mu is None else r - mu - (b_i or 0.0)))
        for u, m, r, e in updates:
            n_i, s_i = movie.get(m, (0, 0.0))
            movie[m] = (n_i + 1, s_i + r)
            if e is not None:
                n_u, s_u = user.get(u, (0, 0.0))
                user[u] = (n_u + 1, s_u + e)
        out.append((len(by_day[day]), scored, sse))
    return out


def test_one_plan_matches_replay(spark):
    rows = made_up_log()
    got = prequential_errors(spark.createDataFrame(rows, RAW), 3.0, "day").orderBy("period").collect()
    want = replay(rows, 3.0)
    assert [(r["arrived"], r["scored"]) for r in got] == [(a, s) for a, s, _ in want]
    for r, (_, _, sse) in zip(got, want):
        assert r["sse"] == pytest.approx(sse, abs=1e-9)


def test_stream_matches_one_plan(spark, out_dir):
    rows = made_up_log()
    df = spark.createDataFrame(rows, RAW)
    landing = os.path.join(out_dir, "landing")
    days = sorted({r[4].date() for r in rows})
    for i, day in enumerate(days):
        part = df.where(F.to_date("ingested_at") == F.lit(day))
        folder = os.path.join(out_dir, f"stage-{i}")
        part.coalesce(1).write.parquet(folder)
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        target = os.path.join(landing, f"ratings-{i:03d}.parquet")
        os.link(os.path.join(folder, src), target)
        os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))
    stream = table_stream(spark, landing, "ratings", max_files_per_trigger=1)
    got = run_prequential_rmse(stream, os.path.join(out_dir, "run"), 3.0).orderBy("period").collect()
    want = prequential_errors(df, 3.0, "day").orderBy("period").collect()
    assert [(r["arrived"], r["scored"]) for r in got] == [(r["arrived"], r["scored"]) for r in want]
    for a, b in zip(got, want):
        assert a["sse"] == pytest.approx(b["sse"], abs=1e-9)
        if b["cumulative_rmse"] is not None:
            assert math.isclose(a["cumulative_rmse"], b["cumulative_rmse"], rel_tol=1e-9)
