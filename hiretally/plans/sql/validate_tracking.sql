WITH checked AS (
    SELECT ticks IS NULL AS invalid_id,
           ticks IS NOT NULL AND count(*) OVER (PARTITION BY lower(create_time)) > 1 AS repeated_id,
           stored IS NULL AS bad_ts,
           is_click + is_conversion + is_qualified + is_unqualified = 0 AS unknown_type,
           is_click = 1 AND (bid IS NULL OR NOT isfinite(bid) OR bid < 0) AS bad_bid,
           job_id IS NULL OR campaign_id IS NULL OR group_id IS NULL OR publisher_id IS NULL AS missing_key
    FROM decoded
)
SELECT unnest(['invalid_id', 'repeated_id', 'bad_ts', 'unknown_type', 'bad_bid', 'missing_key', 'any_rule']) AS rule,
       unnest([count(*) FILTER (invalid_id), count(*) FILTER (repeated_id), count(*) FILTER (bad_ts),
               count(*) FILTER (unknown_type), count(*) FILTER (bad_bid), count(*) FILTER (missing_key),
               count(*) FILTER (invalid_id OR repeated_id OR bad_ts OR unknown_type OR bad_bid OR missing_key)]) AS failed_rows,
       count(*) AS total_rows
FROM checked
