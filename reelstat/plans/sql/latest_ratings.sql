WITH ranked AS (
    SELECT user_id, movie_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rk
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT user_id, movie_id, count(*) AS n_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1, 2
)
SELECT r.user_id, r.movie_id, r.rating, r.ts, c.n_rows::BIGINT AS n_rows
FROM ranked r JOIN counts c ON r.user_id = c.user_id AND r.movie_id = c.movie_id
WHERE r.rk = 1
