SELECT job_id, dates, sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions,
       sum(is_qualified)::BIGINT AS qualified, sum(is_unqualified)::BIGINT AS unqualified
FROM (SELECT DISTINCT lower(create_time), job_id, dates, is_click, is_conversion, is_qualified, is_unqualified FROM funnel)
GROUP BY ALL
