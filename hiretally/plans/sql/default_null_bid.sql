SELECT create_time, ts, job_id, custom_track, cost AS bid, campaign_id, group_id, publisher_id
FROM decoded WHERE custom_track = 'click'
