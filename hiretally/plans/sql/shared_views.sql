-- Views for the other statements. None of them depends on the session's time zone.
WITH
-- Every log row, with its id's time (null for an invalid id) and its ts if that is a real time.
decoded AS (
    SELECT *,
           CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                THEN TRY_CAST('0x' || create_time[16:18] || create_time[10:13] || create_time[1:8] AS BIGINT)
           END AS ticks,
           ticks // 10000000 - 12219292800 AS second,
           make_timestamp(second * 1000000) AS moment,
           CAST(moment AS DATE) AS dates,
           CAST(hour(moment) AS INT) AS hours,
           make_timestamp(epoch_us(write_time)) AS written,
           CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND ts >= '0001'
                THEN TRY_CAST(ts AS TIMESTAMP)
           END AS stored,
           CASE WHEN custom_track = 'click' THEN if(bid IS NULL OR isnan(bid), 0, bid) END AS cost,
           CAST(custom_track IS NOT DISTINCT FROM 'click' AS INT) AS is_click,
           CAST(custom_track IS NOT DISTINCT FROM 'conversion' AS INT) AS is_conversion,
           CAST(custom_track IS NOT DISTINCT FROM 'qualified' AS INT) AS is_qualified,
           CAST(custom_track IS NOT DISTINCT FROM 'unqualified' AS INT) AS is_unqualified
    FROM tracking
),
timed AS (SELECT * FROM decoded WHERE ticks IS NOT NULL),
-- Timed events of the four funnel types, with unknown ids as 0.
funnel AS (
    SELECT * REPLACE (coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
                      coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id)
    FROM timed
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
-- Each funnel event as a fact row of its own.
event_facts AS (
    SELECT f.job_id, dates, hours, publisher_id, job.company_id, f.campaign_id, f.group_id, ts, moment, written,
           nullif(is_unqualified, 0) AS disqualified_application, nullif(is_qualified, 0) AS qualified_application,
           nullif(is_conversion, 0) AS conversion, nullif(is_click, 0) AS clicks, cost AS spend_hour
    FROM funnel f LEFT JOIN job ON job.id = f.job_id
),
-- The funnel from four separate aggregates and full joins.
metrics AS (
    SELECT *
    FROM (SELECT job_id, dates AS date, hours AS hour, publisher_id, campaign_id, group_id,
                 avg(cost) AS bid_set, count(*) AS clicks, sum(cost) AS spend_hour
          FROM funnel WHERE is_click = 1 GROUP BY ALL)
    FULL JOIN (SELECT job_id, dates AS date, hours AS hour, publisher_id, campaign_id, group_id, count(*) AS conversions
               FROM funnel WHERE is_conversion = 1 GROUP BY ALL) USING (job_id, date, hour, publisher_id, campaign_id, group_id)
    FULL JOIN (SELECT job_id, dates AS date, hours AS hour, publisher_id, campaign_id, group_id, count(*) AS qualified
               FROM funnel WHERE is_qualified = 1 GROUP BY ALL) USING (job_id, date, hour, publisher_id, campaign_id, group_id)
    FULL JOIN (SELECT job_id, dates AS date, hours AS hour, publisher_id, campaign_id, group_id, count(*) AS unqualified
               FROM funnel WHERE is_unqualified = 1 GROUP BY ALL) USING (job_id, date, hour, publisher_id, campaign_id, group_id)
),
all_facts AS (
    SELECT m.job_id, date AS dates, hour AS hours, publisher_id, job.company_id, m.campaign_id, m.group_id,
           unqualified AS disqualified_application, qualified AS qualified_application, conversions AS conversion,
           clicks, bid_set, spend_hour, 'Cassandra' AS sources
    FROM metrics m LEFT JOIN job ON job.id = m.job_id
),
warehouse_mark AS (
    SELECT make_timestamp(epoch_us(max(last_updated_time))) AS marked_at,
           coalesce(strftime(marked_at, '%Y-%m-%d %H:%M:%S'), '1998-01-01 23:59:59') AS mark
    FROM warehouse_facts
),
-- Stored facts with null measures as 0, under the reports' names.
stored_totals AS (
    SELECT job_id, dates, publisher_id, company_id, campaign_id, group_id,
           coalesce(clicks, 0) AS clicks, coalesce(conversion, 0) AS conversions,
           coalesce(qualified_application, 0) AS qualified, coalesce(disqualified_application, 0) AS disqualified,
           coalesce(spend_hour, 0) AS spend
    FROM warehouse_facts
),
-- Every state that a job has had; the job table's own has no changed_at.
job_states AS (
    SELECT id, company_id, group_id, campaign_id, false AS deleted, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id
    FROM job
    UNION
    SELECT job_id, if(op = 'delete', NULL, company_id), if(op = 'delete', NULL, group_id),
           if(op = 'delete', NULL, campaign_id), op = 'delete', make_timestamp(epoch_us(changed_at)), change_id
    FROM job_changes WHERE op IN ('insert', 'update', 'delete')
),
final_jobs AS (
    SELECT * FROM job_states
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
