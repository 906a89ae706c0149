SELECT job_id, date, hour, publisher_id, campaign_id, group_id, qualified FROM metrics WHERE qualified IS NOT NULL
