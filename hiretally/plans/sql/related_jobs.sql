WITH clicked AS (
    SELECT * FROM (SELECT DISTINCT visitor_id, job_id FROM funnel WHERE is_click = 1 AND visitor_id IS NOT NULL AND job_id != 0)
    QUALIFY count(*) OVER (PARTITION BY visitor_id) <= 50
),
sized AS (SELECT *, count(*) OVER (PARTITION BY job_id) AS audience FROM clicked),
pairs AS (
    SELECT a.job_id, b.job_id AS related_job_id, count(*) AS shared_visitors,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.visitor_id = b.visitor_id AND a.job_id != b.job_id
    GROUP BY a.job_id, b.job_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT job_id,
       (row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, shared_visitors DESC, related_job_id))::INT AS related_rank,
       related_job_id, shared_visitors, similarity
FROM pairs
QUALIFY related_rank <= 5
