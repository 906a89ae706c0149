WITH ordered AS (
    SELECT job_id, publisher_id, moment, bid, row_number() OVER timeline AS position, lag(bid) OVER timeline AS earlier
    FROM funnel WHERE is_click = 1 AND NOT isnan(bid)
    WINDOW timeline AS (PARTITION BY job_id, publisher_id ORDER BY moment, bid)
),
numbered AS (
    SELECT *, (sum((earlier IS DISTINCT FROM bid)::INT) OVER (PARTITION BY job_id, publisher_id ORDER BY position))::INT AS period
    FROM ordered
)
SELECT job_id, publisher_id, period, min(bid) AS bid, first(earlier ORDER BY position) AS previous_bid,
       min(moment) AS first_click, max(moment) AS last_click, count(*) AS clicks
FROM numbered
GROUP BY job_id, publisher_id, period
