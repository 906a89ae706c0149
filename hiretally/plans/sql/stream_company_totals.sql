SELECT company_id, dates, count(DISTINCT nullif(job_id, 0)) AS jobs, sum(is_click)::BIGINT AS clicks,
       sum(is_conversion)::BIGINT AS conversions, sum(is_qualified)::BIGINT AS qualified,
       sum(is_unqualified)::BIGINT AS unqualified, coalesce(sum(cost), 0) AS spend
FROM funnel LEFT JOIN final_jobs ON final_jobs.id = funnel.job_id
GROUP BY ALL
