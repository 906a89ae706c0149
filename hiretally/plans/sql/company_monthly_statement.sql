WITH months AS (
    SELECT company_id, date_trunc('month', dates)::DATE AS month_start, count(DISTINCT nullif(job_id, 0)) AS jobs,
           count(DISTINCT dates) AS active_days, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
           sum(qualified)::BIGINT AS qualified, sum(spend) AS spend
    FROM stored_totals GROUP BY ALL
)
SELECT *, if(clicks > 0, spend / clicks, NULL) AS mean_bid,
       if(sum(spend) OVER market > 0, spend / sum(spend) OVER market, NULL) AS spend_share,
       sum(spend) OVER (PARTITION BY company_id ORDER BY month_start) AS spend_to_date
FROM months
WINDOW market AS (PARTITION BY month_start)
