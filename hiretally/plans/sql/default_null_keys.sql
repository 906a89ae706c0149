SELECT create_time, ts, coalesce(job_id, 0) AS job_id, custom_track, bid, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id
FROM tracking
