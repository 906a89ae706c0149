SELECT dates, count(*) AS row_count, count(DISTINCT lower(create_time)) FILTER (ticks IS NOT NULL) AS distinct_ids,
       min(written) AS first_write, max(written) AS last_write, coalesce(sum(strlen(page_url)), 0)::BIGINT AS url_bytes
FROM decoded
GROUP BY dates
