WITH arrivals AS (SELECT *, date_trunc('week', written)::DATE AS week FROM decoded),
weeks AS (SELECT week, max(if(stored IS NULL, NULL, ts)) AS top FROM arrivals GROUP BY week),
marks AS (
    SELECT week,
           greatest('1998-01-01 23:59:59', max(top) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before,
           greatest('1998-01-01 23:59:59', max(top) OVER (ORDER BY week)) AS mark_after
    FROM weeks
),
-- A row is loaded by the first loading cycle that sees it, unless it is below that cycle's mark.
loaded AS (
    SELECT a.* REPLACE (m.week AS week)
    FROM arrivals a ASOF JOIN (SELECT * FROM marks WHERE mark_after > mark_before) m ON a.week <= m.week
    WHERE stored IS NOT NULL AND ts >= mark_before
)
SELECT week AS week_start, mark_before, mark_after, count(ts) AS loaded_rows,
       count(DISTINCT (coalesce(job_id, 0), dates, hours, coalesce(publisher_id, 0), coalesce(campaign_id, 0), coalesce(group_id, 0)))
           FILTER (ticks IS NOT NULL AND is_click + is_conversion + is_qualified + is_unqualified = 1) AS fact_rows,
       count(cost) FILTER (ticks IS NOT NULL) AS clicks,
       coalesce(sum(cost) FILTER (ticks IS NOT NULL), 0) AS spend
FROM marks LEFT JOIN loaded USING (week)
GROUP BY ALL
