WITH numbered AS (
    SELECT movie_id, rating,
           row_number() OVER (PARTITION BY movie_id ORDER BY ts NULLS FIRST, user_id, rating NULLS FIRST, ingested_at) AS n
    FROM ratings WHERE movie_id IS NOT NULL
),
finals AS (
    SELECT movie_id, avg(rating) AS final FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1 HAVING count(rating) >= 10
),
blocks AS (
    SELECT movie_id, CASE WHEN n <= 20 THEN 0 ELSE ceil(log2(n / 20.0))::INTEGER END AS block,
           avg(rating) AS mean, count(rating) AS n_ratings
    FROM numbered GROUP BY 1, 2 HAVING count(rating) > 0
)
SELECT block, count(*) AS n_movies, sum(n_ratings)::BIGINT AS n_ratings, avg(mean) AS avg_block, avg(final) AS avg_final
FROM blocks JOIN finals USING (movie_id) GROUP BY block
