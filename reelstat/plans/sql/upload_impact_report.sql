WITH trimmed AS (
    SELECT regexp_replace(user_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS u,
           regexp_replace(movie_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS m,
           regexp_replace(rating, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS r,
           regexp_replace(ts, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
    FROM rating_uploads
),
uploaded AS (
    SELECT TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id, TRY_CAST(r AS DOUBLE) AS rating, TRY_CAST(t AS BIGINT) AS ts
    FROM trimmed
    WHERE regexp_full_match(u, '[0-9]{1,18}') AND TRY_CAST(u AS BIGINT) > 0
      AND regexp_full_match(m, '[0-9]{1,18}') AND TRY_CAST(m AS BIGINT) > 0
      AND regexp_full_match(r, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(r AS DOUBLE) BETWEEN 0.5 AND 5.0
      AND regexp_full_match(t, '[0-9]{1,10}')
),
before AS (
    SELECT user_id, movie_id, rating, ts FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
newest AS (
    SELECT * FROM uploaded
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
pairs AS (
    SELECT coalesce(b.movie_id, n.movie_id) AS movie_id, b.rating AS old,
           n.ts IS NOT NULL AND (b.ts IS NULL OR n.ts > b.ts OR (n.ts = b.ts AND n.rating > b.rating)) AS changed,
           n.rating AS new
    FROM before b FULL JOIN newest n ON b.user_id = n.user_id AND b.movie_id = n.movie_id
)
SELECT movie_id,
       count(*) FILTER (WHERE changed AND old IS NULL) AS n_added,
       count(*) FILTER (WHERE changed AND old IS NOT NULL) AS n_revised,
       count(old) AS n_before, count(*) AS n_after,
       avg(old) AS avg_before, avg(CASE WHEN changed THEN new ELSE old END) AS avg_after
FROM pairs GROUP BY 1 HAVING count(*) FILTER (WHERE changed) > 0
