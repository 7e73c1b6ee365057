WITH eligible AS (
    SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL
    GROUP BY movie_id HAVING count(rating) >= 10
),
ranked AS (
    SELECT r.*, row_number() OVER (
        PARTITION BY r.movie_id
        ORDER BY r.ts ASC NULLS FIRST, r.user_id, r.rating ASC NULLS FIRST, r.ingested_at) AS rank
    FROM ratings r JOIN eligible e ON r.movie_id = e.movie_id
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, user_id, rating, ts, ingested_at
FROM ranked WHERE rank <= 20
