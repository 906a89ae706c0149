WITH l AS (
    SELECT job_id, dates, sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions,
           sum(is_qualified)::BIGINT AS qualified, sum(is_unqualified)::BIGINT AS unqualified, coalesce(sum(cost), 0) AS spend
    FROM funnel GROUP BY ALL
),
s AS (
    SELECT job_id, dates, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
           sum(qualified)::BIGINT AS qualified, sum(disqualified)::BIGINT AS unqualified, sum(spend) AS spend
    FROM stored_totals GROUP BY ALL
)
SELECT job_id, dates,
       coalesce(l.clicks, 0) AS log_clicks, coalesce(s.clicks, 0) AS stored_clicks,
       coalesce(l.conversions, 0) AS log_conversions, coalesce(s.conversions, 0) AS stored_conversions,
       coalesce(l.qualified, 0) AS log_qualified, coalesce(s.qualified, 0) AS stored_qualified,
       coalesce(l.unqualified, 0) AS log_unqualified, coalesce(s.unqualified, 0) AS stored_unqualified,
       coalesce(l.spend, 0) AS log_spend, coalesce(s.spend, 0) AS stored_spend,
       CASE WHEN s.job_id IS NULL THEN 'log_only'
            WHEN l.job_id IS NULL THEN 'warehouse_only'
            WHEN l.clicks = s.clicks AND l.conversions = s.conversions AND l.qualified = s.qualified
                 AND l.unqualified = s.unqualified AND abs(l.spend - s.spend) < 0.005 THEN 'match'
            ELSE 'differs'
       END AS status
FROM l FULL JOIN s USING (job_id, dates)
WHERE dates BETWEEN (SELECT min(dates) FROM funnel) AND (SELECT max(dates) FROM warehouse_facts)
