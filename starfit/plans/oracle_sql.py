"""SQL that states what the rating jobs return, for checking them in DuckDB.

Each constant is a complete query over views named after the tables
(``ratings``, ``movies``, ...). They share the CTEs below: the valid ratings
and the labelled three-way split, written with the same hash order
(md5 of seed and identity) and the same exact ceil(p * n) as the Spark jobs,
so that both engines label the same rows.
"""

from __future__ import annotations

#: The half-star scale, as SQL.
SCALE_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

#: Distinct valid ratings.
VALID_CTE = f"""
valid AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at
  FROM ratings
  WHERE rating IN {SCALE_SQL} AND rated_at IS NOT NULL
)"""


def _draw_ctes(src: str, tag: str, seed: int, num: int, den: int) -> str:
    """CTEs stratifying ``src``, drawing ceil(num/den * n) per stratum and checking warmth."""
    return f"""
b{tag} AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS br
  FROM {src}
),
s{tag} AS (
  SELECT v.user_id, v.movie_id, v.rating, v.rated_at,
         CAST(greatest(1, len(list_filter(br, lambda b: b < v.rating))) AS INTEGER) AS stratum,
         md5(concat_ws(':', '{seed}', v.user_id, v.movie_id, CAST(v.rating * 2 AS BIGINT),
                       CAST(v.rated_at AS VARCHAR))) AS h
  FROM {src} v, b{tag}
),
r{tag} AS (
  SELECT *,
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id, rating, rated_at) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM s{tag}
),
d{tag} AS (
  SELECT user_id, movie_id, rating, rated_at, stratum,
         rn <= (n * {num} + {den - 1}) // {den} AS drawn
  FROM r{tag}
),
km{tag} AS (SELECT DISTINCT movie_id FROM d{tag} WHERE NOT drawn),
ku{tag} AS (SELECT DISTINCT user_id FROM d{tag} WHERE NOT drawn),
w{tag} AS (
  SELECT d.*,
         drawn AND movie_id IN (SELECT movie_id FROM km{tag})
               AND user_id IN (SELECT user_id FROM ku{tag}) AS warm
  FROM d{tag} d
)"""


#: valid -> first split (validation, seed 1, 1/10) -> dev -> second split
#: (test, seed 2, 1/5). ``labelled`` has identity and split.
SPLIT_CTES = (
    "WITH" + VALID_CTE + ","
    + _draw_ctes("valid", "1", 1, 1, 10) + ","
    + """
dev_rows AS (
  SELECT user_id, movie_id, rating, rated_at FROM w1 WHERE NOT (drawn AND warm)
),"""
    + _draw_ctes("dev_rows", "2", 2, 1, 5) + ","
    + """
labelled AS (
  SELECT user_id, movie_id, rating, rated_at,
         CASE WHEN NOT drawn THEN 'train' WHEN warm THEN 'test' ELSE 'dropped' END AS split
  FROM w2
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 'validation' AS split
  FROM w1 WHERE drawn AND warm
),
train AS (SELECT user_id, movie_id, rating, rated_at FROM labelled WHERE split = 'train'),
test AS (SELECT user_id, movie_id, rating, rated_at FROM labelled WHERE split = 'test'),
validation AS (SELECT user_id, movie_id, rating, rated_at FROM labelled WHERE split = 'validation'),
dev AS (SELECT user_id, movie_id, rating, rated_at FROM labelled WHERE split <> 'validation')""")


def baseline_ctes(fit: str, lam: str, tag: str = "") -> str:
    """CTEs fitting mu, b_i and b_u on table ``fit`` with penalty expression ``lam``."""
    return f"""
mu{tag} AS (SELECT avg(rating) AS mu, count(*) AS rows FROM {fit}),
bi{tag} AS (
  SELECT movie_id, count(*) AS n, sum(rating) - count(*) * (SELECT mu FROM mu{tag}) AS s,
         (sum(rating) - count(*) * (SELECT mu FROM mu{tag})) / (count(*) + {lam}) AS b_i
  FROM {fit} GROUP BY movie_id
),
bu{tag} AS (
  SELECT f.user_id, count(*) AS n,
         sum(f.rating - (SELECT mu FROM mu{tag}) - bi{tag}.b_i) / (count(*) + {lam}) AS b_u
  FROM {fit} f LEFT JOIN bi{tag} USING (movie_id) GROUP BY f.user_id
)"""


def predictions(score: str, tag: str = "") -> str:
    """SELECT of ``score`` rows with pred from the CTEs of :func:`baseline_ctes`."""
    return f"""
  SELECT s.*, (SELECT mu FROM mu{tag}) + bi{tag}.b_i + bu{tag}.b_u AS pred
  FROM {score} s LEFT JOIN bi{tag} USING (movie_id) LEFT JOIN bu{tag} USING (user_id)"""


def grid_cte(name: str = "grid") -> str:
    """The penalty grid 0, 0.25, ..., 10 as doubles."""
    return f"{name} AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(0, 41) t(i))"
