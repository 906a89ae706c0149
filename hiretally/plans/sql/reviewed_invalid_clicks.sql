WITH
verdicts AS (
    SELECT lower(click_id) AS id, verdict FROM click_reviews WHERE verdict IN ('valid', 'invalid')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
days AS (
    SELECT publisher_id, dates, count(*) AS clicks, count(verdict) AS n, count(*) FILTER (verdict = 'invalid') AS k,
           k / nullif(n, 0) AS p, 1.96::DOUBLE AS z
    FROM (SELECT DISTINCT publisher_id, dates, lower(create_time) AS id FROM funnel WHERE is_click = 1)
    LEFT JOIN verdicts USING (id)
    GROUP BY publisher_id, dates
)
SELECT publisher_id, dates, clicks, n AS reviewed_clicks, k AS invalid_clicks, p AS invalid_share,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS least_invalid_share
FROM days
