WITH key_counts AS (
    SELECT dates, count(*) AS fact_keys, count(*) FILTER (copies > 1) AS split_keys,
           count(*) FILTER (companies > 1) AS company_conflicts
    FROM (SELECT dates, count(*) AS copies, count(DISTINCT company_id) AS companies
          FROM warehouse_facts GROUP BY dates, job_id, hours, publisher_id, campaign_id, group_id)
    GROUP BY dates
),
distinct_counts AS (
    SELECT dates, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (last_updated_time) FROM warehouse_facts) GROUP BY dates
)
SELECT dates, count(*) AS fact_rows, fact_keys, split_keys, company_conflicts,
       count(*) - any_value(distinct_rows) AS repeated_rows,
       count(*) - count(last_updated_time) AS unstamped_rows,
       count(*) FILTER (clicks <= 0 OR conversion <= 0 OR qualified_application <= 0 OR disqualified_application <= 0
                        OR coalesce(clicks, conversion, qualified_application, disqualified_application) IS NULL) AS bad_count_rows,
       count(*) FILTER ((clicks IS NULL) != (bid_set IS NULL) OR (clicks IS NULL) != (spend_hour IS NULL)
                        OR abs(bid_set * clicks - spend_hour) > 0.005) AS bad_spend_rows
FROM warehouse_facts JOIN key_counts USING (dates) JOIN distinct_counts USING (dates)
GROUP BY ALL
