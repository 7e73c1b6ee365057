SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*)::BIGINT AS n_ratings,
       avg(rating) AS avg_rating
FROM ratings
WHERE ts IS NOT NULL AND epoch_us(ingested_at) - ts * 1000000 <= 2592000000000
GROUP BY 1
ORDER BY 1
