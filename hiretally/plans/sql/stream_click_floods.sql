WITH clicked AS (SELECT * FROM funnel WHERE is_click = 1 AND visitor_id IS NOT NULL AND job_id != 0)
SELECT visitor_id, job_id, time_bucket(INTERVAL 10 MINUTE, written) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS clicks, sum(cost) AS spend
FROM clicked
GROUP BY visitor_id, job_id, window_start
HAVING clicks >= 10
