WITH compared AS (
    SELECT job_id, cost, coalesce(d.campaign_id, 0) AS campaign,
           count(*) OVER (PARTITION BY job_id, coalesce(d.campaign_id, 0)) AS frequency,
           coalesce(d.campaign_id, 0) != coalesce(job.campaign_id, 0) AS other_campaign,
           coalesce(d.group_id, 0) != coalesce(job.group_id, 0) AS other_group
    FROM decoded d JOIN job ON job.id = d.job_id
)
SELECT job_id, count(*) AS event_count, count(*) FILTER (other_campaign) AS campaign_mismatches,
       count(*) FILTER (other_group) AS group_mismatches,
       first(campaign ORDER BY frequency DESC, campaign) AS usual_campaign_id,
       coalesce(sum(cost) FILTER (other_campaign), 0) AS misplaced_spend
FROM compared
GROUP BY job_id
HAVING campaign_mismatches + group_mismatches > 0
