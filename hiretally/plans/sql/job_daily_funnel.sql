WITH days AS (
    SELECT job_id, dates, company_id, sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions,
           sum(is_qualified)::BIGINT AS qualified, sum(is_unqualified)::BIGINT AS unqualified, coalesce(sum(cost), 0) AS spend
    FROM funnel LEFT JOIN job ON job.id = funnel.job_id GROUP BY ALL
)
SELECT *, conversions / nullif(clicks, 0) AS conversion_rate,
       qualified / nullif(qualified + unqualified, 0) AS qualified_share,
       spend / nullif(conversions, 0) AS cost_per_conversion
FROM days
