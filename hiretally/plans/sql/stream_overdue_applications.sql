WITH applied AS (
    SELECT visitor_id, job_id, min(moment) AS applied_at, applied_at + INTERVAL 72 HOUR AS deadline
    FROM funnel WHERE is_conversion = 1 AND visitor_id IS NOT NULL AND job_id != 0
    GROUP BY visitor_id, job_id
)
SELECT a.visitor_id, a.job_id, job.company_id, applied_at, deadline, min(v.moment) AS verdict_at
FROM applied a
LEFT JOIN (SELECT * FROM funnel WHERE is_qualified + is_unqualified = 1) v
       ON v.visitor_id = a.visitor_id AND v.job_id = a.job_id AND v.moment >= applied_at
LEFT JOIN job ON job.id = a.job_id
WHERE deadline < (SELECT max(moment) FROM timed)
GROUP BY ALL
HAVING verdict_at IS NULL OR verdict_at > deadline
