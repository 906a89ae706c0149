WITH parts AS (
    SELECT * FROM warehouse_facts
    UNION ALL BY NAME
    SELECT * FROM event_facts WHERE ts > (SELECT mark FROM warehouse_mark)
)
SELECT job_id, dates, hours, publisher_id, job.company_id, parts.campaign_id, parts.group_id,
       sum(disqualified_application)::BIGINT AS disqualified_application,
       sum(qualified_application)::BIGINT AS qualified_application, sum(conversion)::BIGINT AS conversion,
       sum(clicks)::BIGINT AS clicks, sum(spend_hour) / nullif(sum(clicks), 0) AS bid_set,
       sum(spend_hour) AS spend_hour, 'Cassandra' AS sources
FROM parts LEFT JOIN job ON job.id = parts.job_id
GROUP BY ALL
