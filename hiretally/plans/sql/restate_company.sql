SELECT job_id, w.company_id AS old_company_id, job.company_id AS new_company_id, count(*) AS fact_rows,
       min(dates) AS first_date, max(dates) AS last_date, sum(spend) AS spend
FROM stored_totals w LEFT JOIN job ON job.id = w.job_id
WHERE w.company_id IS DISTINCT FROM job.company_id
GROUP BY ALL
