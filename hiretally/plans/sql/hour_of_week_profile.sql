WITH counted AS (SELECT *, isodow(dates)::INT AS weekday FROM funnel WHERE is_click + is_conversion = 1),
grid AS (
    SELECT publisher_id, (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hours
    FROM (SELECT publisher_id, unnest(range(168)) AS cell FROM (SELECT DISTINCT publisher_id FROM counted))
),
cells AS (
    SELECT publisher_id, weekday, hours, count(cost) AS clicks, count(*) FILTER (is_conversion = 1) AS conversions,
           coalesce(sum(cost), 0) AS spend
    FROM grid LEFT JOIN counted USING (publisher_id, weekday, hours) GROUP BY ALL
)
SELECT *, conversions / nullif(clicks, 0) AS conversion_rate,
       clicks / nullif(sum(clicks) OVER (PARTITION BY publisher_id), 0) AS click_share
FROM cells
