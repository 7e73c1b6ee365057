WITH d AS (
    SELECT movie_id,
           CASE WHEN count(rating) >= 2 THEN
               sqrt(greatest(count(rating) * sum(rating * rating) - sum(rating) * sum(rating), 0)
                    / (count(rating) * (count(rating) - 1.0))) END AS x,
           count(rating) AS y,
           row_number() OVER () AS rid
    FROM ratings GROUP BY movie_id
),
v AS (SELECT * FROM d WHERE x IS NOT NULL),
p AS (
    SELECT sign(a.x - b.x) * sign(a.y - b.y) AS s, (a.x = b.x) AS tx, (a.y = b.y) AS ty
    FROM v a JOIN v b ON a.rid < b.rid
),
t AS (
    SELECT count(*) FILTER (WHERE s > 0) AS c,
           count(*) FILTER (WHERE s < 0) AS dd,
           count(*) AS pairs,
           count(*) FILTER (WHERE tx) AS ntx,
           count(*) FILTER (WHERE ty) AS nty
    FROM p
)
SELECT CASE WHEN (pairs - ntx) * (pairs - nty) > 0
            THEN (c - dd) / sqrt((pairs - ntx)::DOUBLE * (pairs - nty)::DOUBLE) END AS tau,
       c::BIGINT AS concordant, dd::BIGINT AS discordant,
       (SELECT count(*) FROM v)::BIGINT AS n_pairs
FROM t
