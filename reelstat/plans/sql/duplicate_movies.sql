WITH spaced AS (
    SELECT DISTINCT movie_id, trim(regexp_replace(lower(title), '[ \t]+', ' ', 'g'), ' ') AS title FROM movies
),
titles AS (
    SELECT movie_id, regexp_replace(title, '^(.*), (the|a|an|la|le|les|die|der|el|il)( ?\([0-9]{4}\))?$', '\2 \1\3') AS title
    FROM spaced
    WHERE title <> ''
),
grouped AS (SELECT movie_id, min(movie_id) OVER (PARTITION BY title) AS main_id, count(*) OVER (PARTITION BY title) AS n FROM titles),
same AS (SELECT movie_id, main_id FROM grouped WHERE n > 1),
latest AS (
    SELECT movie_id, main_id, user_id, max({'ts': ts, 'rating': rating}) AS r
    FROM ratings JOIN same USING (movie_id)
    WHERE rating IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2, 3
),
own AS (SELECT movie_id, count(*) AS n_ratings, avg(r.rating) AS avg_rating FROM latest GROUP BY 1),
last AS (SELECT main_id, user_id, max(r) AS r FROM latest GROUP BY 1, 2),
pooled AS (SELECT main_id, count(*) AS n_pooled, avg(r.rating) AS avg_pooled FROM last GROUP BY 1)
SELECT movie_id, main_id, coalesce(n_ratings, 0) AS n_ratings, avg_rating, coalesce(n_pooled, 0) AS n_pooled, avg_pooled
FROM same LEFT JOIN own USING (movie_id) LEFT JOIN pooled USING (main_id)
