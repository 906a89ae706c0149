WITH clicked AS (
    SELECT visitor_id, job_id, second, min(publisher_id) AS publisher_id FROM funnel WHERE is_click = 1 GROUP BY ALL
),
credited AS (
    SELECT a.job_id, a.dates, a.publisher_id AS own, if(a.second - c.second <= 604800, a.second - c.second, NULL) AS lag_seconds,
           if(lag_seconds IS NULL, NULL, c.publisher_id) AS credited_publisher_id
    FROM (SELECT * FROM funnel WHERE is_conversion = 1) a
    ASOF LEFT JOIN clicked c ON a.visitor_id = c.visitor_id AND a.job_id = c.job_id AND a.second >= c.second
)
SELECT job_id, dates, credited_publisher_id, count(*) AS conversions,
       count(*) FILTER (credited_publisher_id != own) AS reassigned, avg(lag_seconds) AS mean_lag_seconds
FROM credited
GROUP BY ALL
