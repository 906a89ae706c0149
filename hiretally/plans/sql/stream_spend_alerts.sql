WITH running AS (
    SELECT campaign_id, dates, moment,
           sum(cost) OVER (PARTITION BY campaign_id, dates ORDER BY moment) AS spend_at_alert,
           count(*) OVER (PARTITION BY campaign_id, dates) - count(*) OVER (PARTITION BY campaign_id, dates ORDER BY moment) AS clicks_after,
           sum(cost) OVER (PARTITION BY campaign_id, dates) AS day_spend
    FROM funnel WHERE is_click = 1
)
SELECT * RENAME (moment AS reached_at) FROM running
WHERE round(spend_at_alert, 2) >= 20 AND NOT isnan(spend_at_alert)
QUALIFY row_number() OVER (PARTITION BY campaign_id, dates ORDER BY moment) = 1
