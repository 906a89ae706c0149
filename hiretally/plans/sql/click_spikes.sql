WITH by_publisher AS (
    SELECT job_id, date_trunc('hour', moment) AS hour_start, publisher_id, count(*) AS n, sum(cost) AS paid
    FROM funnel WHERE is_click = 1 GROUP BY ALL
),
by_hour AS (
    SELECT job_id, hour_start, sum(n)::BIGINT AS clicks, sum(paid) AS spend,
           first(publisher_id ORDER BY n DESC, publisher_id) AS top_publisher_id, max(n) AS top_publisher_clicks
    FROM by_publisher GROUP BY ALL
)
SELECT job_id, hour_start, clicks,
       coalesce(sum(clicks) OVER (PARTITION BY job_id ORDER BY hour_start
                                  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS previous_clicks,
       spend, top_publisher_id, top_publisher_clicks
FROM by_hour
QUALIFY clicks >= 10 AND 24 * clicks >= 10 * previous_clicks
