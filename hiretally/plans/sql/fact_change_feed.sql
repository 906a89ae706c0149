SELECT DISTINCT written::DATE AS load_date,
       if(rank() OVER so_far = 1, 'insert', 'update') AS op,
       job_id, dates, hours, publisher_id, campaign_id, group_id,
       (sum(disqualified_application) OVER so_far)::BIGINT AS disqualified_application,
       (sum(qualified_application) OVER so_far)::BIGINT AS qualified_application,
       (sum(conversion) OVER so_far)::BIGINT AS conversion,
       (sum(clicks) OVER so_far)::BIGINT AS clicks,
       sum(spend_hour) OVER so_far AS spend_hour
FROM event_facts
WINDOW so_far AS (PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id ORDER BY written::DATE)
