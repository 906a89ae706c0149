WITH judged AS (
    SELECT *, coalesce(visitor_id IS NOT NULL
                       AND second - lag(second) OVER (PARTITION BY visitor_id, job_id ORDER BY second, cost DESC) <= 30, false) AS repeated
    FROM funnel WHERE is_click = 1
)
SELECT job_id, dates, count(*) AS clicks, count(*) FILTER (repeated) AS repeat_clicks,
       coalesce(sum(cost) FILTER (NOT repeated), 0) AS billable_spend, coalesce(sum(cost) FILTER (repeated), 0) AS refund
FROM judged
GROUP BY ALL
