SELECT job_id, date, hour, publisher_id, campaign_id, group_id, unqualified FROM metrics WHERE unqualified IS NOT NULL
