WITH gaps AS (
    SELECT *, second - lag(second) OVER (PARTITION BY visitor_id ORDER BY second) AS gap FROM timed WHERE visitor_id IS NOT NULL
),
visits AS (
    SELECT *, max(if(gap <= 1800, NULL, moment)) OVER (PARTITION BY visitor_id ORDER BY second) AS session_start FROM gaps
)
SELECT visitor_id, session_start, max(moment) AS session_end, count(*) AS event_count, sum(is_click)::BIGINT AS clicks,
       sum(is_conversion)::BIGINT AS conversions, count(DISTINCT nullif(job_id, 0)) AS jobs, coalesce(sum(cost), 0) AS spend,
       min(coalesce(publisher_id, 0)) FILTER (moment = session_start) AS entry_publisher_id
FROM visits
GROUP BY visitor_id, session_start
