WITH weeks AS (
    SELECT company_id, date_trunc('week', dates)::DATE AS week_start, job_id, sum(is_click)::BIGINT AS clicks,
           sum(is_conversion)::BIGINT AS conversions, sum(is_qualified)::BIGINT AS qualified, coalesce(sum(cost), 0) AS spend
    FROM timed JOIN job ON job.id = timed.job_id WHERE company_id IS NOT NULL GROUP BY ALL
)
SELECT company_id, week_start, (row_number() OVER (company ORDER BY qualified DESC, conversions DESC, job_id))::INT AS job_rank,
       job_id, clicks, conversions, qualified, spend, qualified / sum(qualified) OVER company AS share_of_company
FROM weeks
WHERE qualified > 0
WINDOW company AS (PARTITION BY company_id, week_start)
QUALIFY job_rank <= 3
