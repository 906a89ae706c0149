SELECT create_time, strftime(moment, '%Y-%m-%d %H:%M:%S') AS ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM timed
