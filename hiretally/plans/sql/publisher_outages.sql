WITH times AS (SELECT DISTINCT publisher_id, moment FROM timed WHERE publisher_id != 0),
gaps AS (
    SELECT publisher_id, moment AS silent_from, lead(moment) OVER (PARTITION BY publisher_id ORDER BY moment) AS silent_until
    FROM times
)
SELECT *, date_diff('second', silent_from, coalesce(silent_until, (SELECT max(moment) FROM times))) AS silent_seconds
FROM gaps
WHERE silent_seconds >= 21600
