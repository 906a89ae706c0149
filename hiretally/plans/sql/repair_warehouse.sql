WITH due AS (
    SELECT * FROM funnel
    WHERE (ts IS NULL OR ts <= (SELECT mark FROM warehouse_mark)) AND dates >= (SELECT min(written)::DATE FROM decoded)
),
sides AS (
    SELECT job_id, dates, 1 AS side, is_click AS clicks, is_conversion AS conversions, is_qualified AS qualified,
           is_unqualified AS disqualified, coalesce(cost, 0) AS spend
    FROM due
    UNION ALL BY NAME
    SELECT job_id, dates, -1 AS side, clicks, conversions, qualified, disqualified, spend FROM stored_totals
),
judged AS (
    SELECT *, min(side) OVER same = max(side) OVER same
              OR sum(side * clicks) OVER same != 0 OR sum(side * conversions) OVER same != 0
              OR sum(side * qualified) OVER same != 0 OR sum(side * disqualified) OVER same != 0
              OR abs(sum(side * spend) OVER same) >= 0.005 AS wrong
    FROM sides
    WHERE dates BETWEEN (SELECT min(dates) FROM due) AND (SELECT max(dates) FROM warehouse_facts)
    WINDOW same AS (PARTITION BY job_id, dates)
)
SELECT dates, count(DISTINCT job_id) FILTER (wrong) AS wrong_jobs,
       sum(if(side = -1, clicks, 0))::BIGINT AS clicks_before, sum(if(side = 1, clicks, 0))::BIGINT AS clicks_after,
       sum(if(side = -1, spend, 0)) AS spend_before, sum(if(side = 1, spend, 0)) AS spend_after
FROM judged
GROUP BY dates
HAVING wrong_jobs > 0
