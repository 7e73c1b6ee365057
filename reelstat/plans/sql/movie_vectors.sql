WITH cells AS (
WITH ranked AS (
    SELECT r.movie_id, r.user_id, r.rating,
           row_number() OVER (PARTITION BY r.movie_id, r.user_id ORDER BY r.ts DESC, r.rating DESC) AS rk
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)
)
SELECT movie_id, user_id, CAST(trunc(rating) AS DOUBLE) AS value FROM ranked WHERE rk = 1
),
u AS (SELECT count(DISTINCT user_id) AS n FROM cells)
SELECT movie_id, avg(value) AS fill_value, count(*)::BIGINT AS n_observed,
       ((SELECT n FROM u) - count(*))::BIGINT AS n_imputed,
       sum(value * value) + ((SELECT n FROM u) - count(*)) * avg(value) * avg(value) AS sq_norm
FROM cells GROUP BY movie_id
