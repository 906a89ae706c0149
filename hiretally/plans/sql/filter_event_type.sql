SELECT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM tracking WHERE custom_track = 'click'
