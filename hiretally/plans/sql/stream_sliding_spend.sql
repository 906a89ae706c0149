SELECT campaign_id, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(back) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, moment) + to_minutes(60 - back) AS window_end,
       sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions, coalesce(sum(cost), 0) AS spend
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM funnel WHERE is_click + is_conversion = 1)
GROUP BY ALL
