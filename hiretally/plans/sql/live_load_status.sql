WITH rows AS (SELECT *, coalesce(written < '2025-03-24' AND ts >= '1998-01-01 23:59:59', false) AS loaded FROM decoded),
reached AS (SELECT coalesce(max(ts), '1998-01-01 23:59:59') AS mark FROM rows WHERE loaded AND stored IS NOT NULL)
SELECT company_id, dates, count(*) FILTER (loaded) AS stored_events, coalesce(sum(cost) FILTER (loaded), 0) AS stored_spend,
       count(*) FILTER (NOT loaded AND ts >= mark) AS pending_events,
       count(*) FILTER (NOT loaded AND (ts IS NULL OR ts < mark)) AS missed_events, mark AS warehouse_mark,
       EXISTS (FROM rows, reached WHERE NOT loaded AND ts > mark) AS has_new_events
FROM reached, rows LEFT JOIN job ON job.id = coalesce(rows.job_id, 0)
WHERE ticks IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY company_id, dates, mark
