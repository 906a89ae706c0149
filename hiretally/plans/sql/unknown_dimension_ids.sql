WITH unknown_ids AS (
    SELECT 'job' AS dimension, job_id AS id, cost, written FROM decoded ANTI JOIN job ON job.id = job_id
    UNION ALL
    SELECT 'publisher', publisher_id, cost, written FROM decoded ANTI JOIN master_publisher p ON p.id = publisher_id
)
SELECT dimension, id, count(*) AS event_count, count(cost) AS clicks, coalesce(sum(cost), 0) AS spend,
       min(written) AS first_write, max(written) AS last_write
FROM unknown_ids
WHERE id IS NOT NULL
GROUP BY ALL
