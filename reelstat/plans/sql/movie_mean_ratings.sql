SELECT movie_id, avg(rating) AS avg_rating, count(rating)::BIGINT AS n_ratings
FROM ratings
GROUP BY movie_id
