WITH c AS (
SELECT * FROM (
WITH stats AS (
    SELECT movie_id, count(rating) AS n_nonnull, avg(rating) AS final_avg
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
),
ranked AS (
    SELECT movie_id, rating, row_number() OVER (
        PARTITION BY movie_id ORDER BY ts ASC NULLS FIRST, user_id, rating ASC NULLS FIRST) AS rank
    FROM ratings WHERE movie_id IS NOT NULL
),
early AS (
    SELECT movie_id, avg(rating) AS early_avg, count(rating) AS n_early
    FROM ranked WHERE rank <= 20 GROUP BY movie_id
)
SELECT e.movie_id, e.early_avg, e.n_early::BIGINT AS n_early,
       CASE WHEN e.early_avg >= 3.5 THEN 'high' WHEN e.early_avg < 3.5 THEN 'low' END AS cohort,
       s.final_avg
FROM early e JOIN stats s ON e.movie_id = s.movie_id
WHERE s.n_nonnull >= 10
)
)
SELECT count(*) FILTER (WHERE cohort = 'high')::BIGINT AS n_high,
       count(*) FILTER (WHERE cohort = 'high' AND final_avg >= 3.5)::BIGINT AS n_still_high,
       CASE WHEN count(*) FILTER (WHERE cohort = 'high') > 0
            THEN count(*) FILTER (WHERE cohort = 'high' AND final_avg >= 3.5)::DOUBLE
                 / count(*) FILTER (WHERE cohort = 'high') END AS ratio
FROM c
