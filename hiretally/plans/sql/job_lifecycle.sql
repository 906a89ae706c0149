WITH lives AS (
    SELECT id AS job_id, company_id, min(moment) FILTER (is_click = 1) AS first_click,
           min(moment) FILTER (is_conversion = 1) AS first_conversion, min(moment) FILTER (is_qualified = 1) AS first_qualified,
           count(cost) AS clicks, coalesce(sum(cost), 0) AS spend
    FROM job LEFT JOIN timed ON timed.job_id = job.id GROUP BY id, company_id
)
SELECT *,
       (SELECT coalesce(sum(cost), 0) FROM timed
        WHERE timed.job_id = lives.job_id AND moment <= coalesce(first_conversion, moment)) AS spend_before_conversion,
       date_diff('second', first_click, first_conversion) AS seconds_to_conversion,
       CASE WHEN first_qualified IS NOT NULL THEN 'qualified' WHEN first_conversion IS NOT NULL THEN 'applied'
            WHEN clicks > 0 THEN 'clicked' ELSE 'idle'
       END AS status
FROM lives
