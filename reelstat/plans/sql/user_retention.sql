WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
    FROM ratings WHERE ts IS NOT NULL
),
started AS (
    SELECT user_id, min(month) AS cohort_month FROM active GROUP BY 1
),
sizes AS (
    SELECT cohort_month, count(*) AS size FROM started GROUP BY 1
)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS n_users, count(*) / any_value(z.size) AS share
FROM active a JOIN started s ON a.user_id = s.user_id JOIN sizes z ON s.cohort_month = z.cohort_month
GROUP BY 1, 2
