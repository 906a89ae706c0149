SELECT job_id, date, hour, publisher_id, campaign_id, group_id, conversions FROM metrics WHERE conversions IS NOT NULL
