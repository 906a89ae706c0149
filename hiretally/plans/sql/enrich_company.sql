SELECT metrics.*, job.company_id FROM metrics LEFT JOIN job ON job.id = metrics.job_id
