SELECT lower(create_time) AS create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id,
       written AS write_time, count(*) OVER (PARTITION BY lower(create_time)) AS copies
FROM timed
QUALIFY row_number() OVER (
    PARTITION BY lower(create_time)
    ORDER BY written DESC, ts DESC NULLS LAST, job_id DESC NULLS LAST, custom_track DESC NULLS LAST, bid DESC NULLS LAST,
             campaign_id DESC NULLS LAST, group_id DESC NULLS LAST, publisher_id DESC NULLS LAST
) = 1
