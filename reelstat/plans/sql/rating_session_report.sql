WITH used AS (
    SELECT DISTINCT user_id, movie_id, rating, ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > 1800, true) AS starts, avg(rating) OVER (PARTITION BY movie_id) AS usual
    FROM used
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id, rating)
),
sat AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating ROWS UNBOUNDED PRECEDING) AS sitting
    FROM marked
),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id, sitting ORDER BY ts, movie_id, rating) AS position FROM sat)
SELECT position, count(*) AS n_ratings, avg(rating) AS avg_rating, avg(usual) AS avg_usual
FROM placed
GROUP BY 1
