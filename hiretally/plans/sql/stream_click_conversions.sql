WITH on_time AS (SELECT * FROM funnel WHERE job_id != 0 AND written <= moment + INTERVAL 2 HOUR)
SELECT DISTINCT lower(c.create_time) AS click_id, lower(a.create_time) AS conversion_id, visitor_id, job_id,
       a.second - c.second AS lag_seconds
FROM on_time c JOIN on_time a USING (visitor_id, job_id)
WHERE c.is_click = 1 AND a.is_conversion = 1 AND a.second - c.second BETWEEN 0 AND 3600
