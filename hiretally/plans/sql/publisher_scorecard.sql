WITH listing AS (
    SELECT id AS publisher_id, min(publisher_name) AS publisher_name FROM master_publisher WHERE id IS NOT NULL GROUP BY id
),
totals AS (
    SELECT publisher_id, publisher_name, listing.publisher_id IS NOT NULL AS listed, count(DISTINCT nullif(job_id, 0)) AS jobs,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions,
           coalesce(sum(qualified), 0)::BIGINT AS qualified, coalesce(sum(disqualified), 0)::BIGINT AS disqualified,
           coalesce(sum(spend), 0) AS spend
    FROM listing FULL JOIN stored_totals USING (publisher_id) GROUP BY ALL
)
SELECT *, if(clicks > 0, spend / clicks, NULL) AS cost_per_click,
       if(conversions > 0, spend / conversions, NULL) AS cost_per_conversion,
       if(qualified > 0, spend / qualified, NULL) AS cost_per_qualified,
       if(qualified + disqualified > 0, qualified / (qualified + disqualified), NULL) AS qualified_share
FROM totals
