WITH latest AS (
    SELECT user_id, movie_id, max({'ts': ts, 'rating': rating}).rating AS rating
    FROM ratings
    WHERE rating IS NOT NULL AND ts IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
    GROUP BY 1, 2
),
apart AS (SELECT *, rating - avg(rating) OVER (PARTITION BY movie_id) AS d FROM latest),
surplus AS (SELECT *, d - avg(d) OVER (PARTITION BY user_id) AS s FROM apart),
named AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ' || chr(9))) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
),
tastes AS (
    SELECT user_id, genre, count(*) AS n_movies, round(sum(s) / (count(*) + 5), 9) AS taste
    FROM surplus JOIN named USING (movie_id)
    WHERE genre <> ''
    GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY taste DESC, genre) AS INTEGER) AS rank
FROM tastes
