SELECT lower(right(create_time, 12)) AS node, count(*) AS event_count, count(*) - count(stored) AS unreadable_ts,
       min(skew) AS min_skew, max(skew) AS max_skew, median(skew) AS median_skew,
       count(*) FILTER (date_trunc('hour', stored) != date_trunc('hour', moment)) AS other_hour
FROM (SELECT *, epoch_us(stored) // 1000000 - second AS skew FROM timed)
GROUP BY node
