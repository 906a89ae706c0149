WITH starts AS (
    SELECT job_id, min(dates) AS started, date_trunc('week', min(dates))::DATE AS cohort_week
    FROM funnel WHERE is_click = 1 AND job_id != 0 GROUP BY job_id
),
cohorts AS (SELECT cohort_week, count(*) AS cohort_jobs FROM starts GROUP BY cohort_week)
SELECT cohort_week, (dates - started)::INT AS age_days, cohort_jobs, count(DISTINCT job_id) FILTER (is_click = 1) AS active_jobs,
       sum(is_click)::BIGINT AS clicks, sum(is_conversion)::BIGINT AS conversions, coalesce(sum(cost), 0) AS spend,
       sum(is_click) / cohort_jobs AS clicks_per_job
FROM funnel JOIN starts USING (job_id) JOIN cohorts USING (cohort_week)
WHERE is_click + is_conversion = 1 AND dates >= started
GROUP BY cohort_week, age_days, cohort_jobs
