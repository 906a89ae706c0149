WITH touched AS (
    SELECT DISTINCT dates FROM timed
    WHERE ts >= (SELECT coalesce(strftime(marked_at - INTERVAL 2 HOUR, '%Y-%m-%d %H:%M:%S'), mark) FROM warehouse_mark)
)
SELECT * FROM all_facts WHERE dates IN (SELECT dates FROM touched)
UNION ALL BY NAME
SELECT * EXCLUDE (last_updated_time) FROM warehouse_facts WHERE dates NOT IN (SELECT dates FROM touched)
