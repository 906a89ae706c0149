WITH judged AS (SELECT *, written <= moment + INTERVAL 2 HOUR AS on_time FROM event_facts)
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       (sum(disqualified_application) FILTER (on_time))::BIGINT AS disqualified_application,
       (sum(qualified_application) FILTER (on_time))::BIGINT AS qualified_application,
       (sum(conversion) FILTER (on_time))::BIGINT AS conversion, (sum(clicks) FILTER (on_time))::BIGINT AS clicks,
       avg(spend_hour) FILTER (on_time) AS bid_set, sum(spend_hour) FILTER (on_time) AS spend_hour,
       'Cassandra' AS sources, count(*) FILTER (NOT on_time) AS late_events
FROM judged
GROUP BY ALL
