SELECT visitor_id, count(*) AS estimated_clicks, (sum(count(*)) OVER ())::BIGINT AS total_clicks
FROM funnel
WHERE is_click = 1 AND visitor_id IS NOT NULL
GROUP BY visitor_id
QUALIFY 1000 * estimated_clicks >= total_clicks
