WITH d AS (
    SELECT movie_id, stddev_samp(rating) AS stddev, count(rating) AS n_ratings
    FROM ratings GROUP BY movie_id
)
SELECT CASE WHEN var_pop(stddev) FILTER (WHERE stddev IS NOT NULL) > 0
             AND var_pop(n_ratings) FILTER (WHERE stddev IS NOT NULL) > 0
            THEN corr(n_ratings, stddev) END AS pearson,
       count(stddev)::BIGINT AS n_pairs
FROM d
