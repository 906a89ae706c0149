WITH RECURSIVE clicked AS (SELECT * FROM funnel WHERE is_click = 1 AND visitor_id IS NOT NULL AND job_id != 0),
links AS (SELECT DISTINCT visitor_id, job_id FROM clicked GROUP BY visitor_id, job_id, dates HAVING count(*) >= 10),
reach(visitor_id, other) AS (
    SELECT visitor_id, visitor_id FROM links
    UNION
    SELECT reach.visitor_id, b.visitor_id FROM reach JOIN links a ON a.visitor_id = reach.other JOIN links b USING (job_id)
),
rings AS (
    SELECT reach.visitor_id, min(other) AS ring_id, count(DISTINCT other) AS ring_visitors, count(DISTINCT job_id) AS ring_jobs
    FROM reach JOIN links ON links.visitor_id = reach.other GROUP BY reach.visitor_id
)
SELECT visitor_id, ring_id, ring_visitors, ring_jobs, count(*) AS linked_clicks, sum(cost) AS linked_spend
FROM rings JOIN links USING (visitor_id) JOIN clicked USING (visitor_id, job_id)
WHERE ring_visitors >= 2
GROUP BY ALL
