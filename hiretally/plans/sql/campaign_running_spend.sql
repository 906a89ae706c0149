WITH calendar AS (
    SELECT campaign_id, unnest(generate_series(min(dates), max(dates), INTERVAL 1 DAY))::DATE AS dates
    FROM stored_totals GROUP BY campaign_id
),
days AS (
    SELECT campaign_id, dates, coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend), 0) AS spend
    FROM calendar LEFT JOIN stored_totals USING (campaign_id, dates) GROUP BY ALL
)
SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY dates) AS running_spend,
       (sum(clicks) OVER week)::BIGINT AS clicks_7d, sum(spend) OVER week AS spend_7d,
       if(clicks_7d > 0, spend_7d / clicks_7d, NULL) AS mean_bid_7d
FROM days
WINDOW week AS (PARTITION BY campaign_id ORDER BY dates ROWS 6 PRECEDING)
