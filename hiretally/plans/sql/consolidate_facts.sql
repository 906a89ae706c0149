SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       (sum(disqualified_application) OVER same)::BIGINT AS disqualified_application,
       (sum(qualified_application) OVER same)::BIGINT AS qualified_application,
       (sum(conversion) OVER same)::BIGINT AS conversion,
       (sum(clicks) OVER same)::BIGINT AS clicks,
       sum(w.spend_hour) OVER same / nullif(sum(w.clicks) OVER same, 0) AS bid_set,
       sum(spend_hour) OVER same AS spend_hour,
       sources, make_timestamp(epoch_us(last_updated_time)) AS last_updated_time
FROM warehouse_facts w
WINDOW same AS (PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id)
QUALIFY row_number() OVER (same ORDER BY w.last_updated_time DESC NULLS LAST, company_id DESC NULLS LAST, sources DESC) = 1
