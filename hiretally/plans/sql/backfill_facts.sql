SELECT dates, count(*) AS fact_rows, count(*) - count(company_id) AS rows_without_company,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversion), 0)::BIGINT AS conversions,
       coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
       coalesce(sum(disqualified_application), 0)::BIGINT AS unqualified, coalesce(sum(spend_hour), 0) AS spend
FROM all_facts
GROUP BY dates
