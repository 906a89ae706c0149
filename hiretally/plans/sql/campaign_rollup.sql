SELECT CASE grouping(company_id, campaign_id, group_id, job_id)
            WHEN 0 THEN 'job' WHEN 1 THEN 'group' WHEN 3 THEN 'campaign' WHEN 7 THEN 'company' ELSE 'total'
       END AS rollup_level,
       company_id, campaign_id, group_id, job_id, count(DISTINCT publisher_id) AS publishers,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions,
       coalesce(sum(qualified), 0)::BIGINT AS qualified, coalesce(sum(disqualified), 0)::BIGINT AS disqualified,
       coalesce(sum(spend), 0) AS spend, if(sum(clicks) > 0, sum(spend) / sum(clicks), NULL) AS mean_bid
FROM stored_totals
GROUP BY ROLLUP (company_id, campaign_id, group_id, job_id)
