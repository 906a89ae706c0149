WITH owners AS (
    SELECT id, company_id, coalesce(changed_at, TIMESTAMP '0001-01-01') AS since FROM job_states
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
)
SELECT company_id, dates, sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions,
       coalesce(sum(cost), 0) AS spend
FROM funnel ASOF LEFT JOIN owners ON owners.id = funnel.job_id AND funnel.moment >= owners.since
WHERE is_click + is_conversion = 1
GROUP BY ALL
