WITH clicked AS (
    SELECT visitor_id, job_id, min(second) AS clicked_at
    FROM funnel WHERE is_click = 1 AND visitor_id IS NOT NULL AND job_id != 0 GROUP BY ALL
),
applied AS (
    SELECT visitor_id, job_id, min(second) AS applied_at
    FROM funnel JOIN clicked USING (visitor_id, job_id) WHERE is_conversion = 1 AND second >= clicked_at GROUP BY ALL
),
judged AS (
    SELECT visitor_id, job_id, first(custom_track ORDER BY second DESC, is_unqualified DESC) AS outcome
    FROM funnel JOIN applied USING (visitor_id, job_id)
    WHERE is_qualified + is_unqualified = 1 AND second >= applied_at GROUP BY ALL
)
SELECT job_id, count(*) AS clicked, count(applied_at) AS applied, count(*) FILTER (outcome = 'qualified') AS qualified,
       count(*) FILTER (outcome = 'unqualified') AS unqualified, count(applied_at) - count(outcome) AS waiting,
       median(applied_at - clicked_at) AS median_seconds_to_apply
FROM clicked LEFT JOIN applied USING (visitor_id, job_id) LEFT JOIN judged USING (visitor_id, job_id)
GROUP BY job_id
