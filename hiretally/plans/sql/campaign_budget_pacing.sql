WITH days AS (
    SELECT campaign_id, date_trunc('week', dates)::DATE AS week_start, dates, sum(cost) AS day_spend,
           sum(day_spend) OVER (PARTITION BY campaign_id, week_start ORDER BY dates) AS so_far
    FROM funnel WHERE is_click = 1 GROUP BY campaign_id, dates
)
SELECT campaign_id, week_start, weekly_budget, sum(day_spend) AS spend,
       min(dates) FILTER (round(so_far, 2) >= weekly_budget AND NOT isnan(so_far)) AS used_up_on,
       if(weekly_budget > 0, spend / weekly_budget, NULL) AS used_share,
       if(weekly_budget IS NULL, NULL, greatest(spend - weekly_budget, 0)) AS overspend
FROM days LEFT JOIN (FROM campaign_budget WHERE weekly_budget >= 0 AND isfinite(weekly_budget)) USING (campaign_id)
GROUP BY campaign_id, week_start, weekly_budget
