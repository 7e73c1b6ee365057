WITH named AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ' || chr(9))) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
)
SELECT n.genre, CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS year,
       avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN named n ON r.movie_id = n.movie_id
WHERE n.genre <> ''
GROUP BY 1, 2
