SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       sum(disqualified_application)::BIGINT AS disqualified_application,
       sum(qualified_application)::BIGINT AS qualified_application, sum(conversion)::BIGINT AS conversion,
       sum(clicks)::BIGINT AS clicks, avg(spend_hour) AS bid_set, sum(spend_hour) AS spend_hour, 'Cassandra' AS sources
FROM event_facts
WHERE ts >= '1998-01-01 23:59:59'
GROUP BY ALL
