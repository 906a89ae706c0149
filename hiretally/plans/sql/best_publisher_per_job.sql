WITH pairs AS (
    SELECT job_id, publisher_id, sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions, sum(cost) AS spend,
           sum(sum(is_conversion)) OVER (PARTITION BY job_id) / sum(sum(is_click)) OVER (PARTITION BY job_id) AS job_conversion_rate
    FROM funnel WHERE job_id != 0 AND publisher_id != 0 GROUP BY job_id, publisher_id
)
SELECT job_id, publisher_id, clicks, conversions, conversions / clicks AS conversion_rate, spend / conversions AS cost_per_conversion,
       count(*) OVER (PARTITION BY job_id) AS eligible_publishers, job_conversion_rate
FROM pairs
WHERE clicks >= 10 AND conversions >= 1
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY conversions / clicks DESC, clicks DESC, publisher_id) = 1
