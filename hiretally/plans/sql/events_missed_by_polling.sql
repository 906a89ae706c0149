WITH seen AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, written - INTERVAL 1 MICROSECOND) AS poll FROM decoded WHERE stored IS NOT NULL
),
marks AS (
    SELECT poll, max(max(ts)) OVER (ORDER BY poll ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM seen GROUP BY poll
)
SELECT written::DATE AS write_date, count(*) AS event_count, count(*) FILTER (ts < mark) AS missed_events,
       count(*) FILTER (ts = mark) AS boundary_events, count(cost) FILTER (ts < mark) AS missed_clicks,
       coalesce(sum(cost) FILTER (ts < mark), 0) AS missed_spend
FROM seen JOIN marks USING (poll)
GROUP BY ALL
