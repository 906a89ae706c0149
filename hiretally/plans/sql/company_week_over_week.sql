WITH weeks AS (
    SELECT company_id, date_trunc('week', dates)::DATE AS week_start, sum(clicks)::BIGINT AS clicks,
           sum(conversions)::BIGINT AS conversions, sum(spend) AS spend
    FROM stored_totals WHERE company_id IS NOT NULL GROUP BY ALL
),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks)
SELECT company_id, week_start, coalesce(w.clicks, 0) AS clicks, coalesce(w.conversions, 0) AS conversions,
       coalesce(w.spend, 0) AS spend, coalesce(e.clicks, 0) AS previous_clicks,
       coalesce(e.conversions, 0) AS previous_conversions, coalesce(e.spend, 0) AS previous_spend,
       if(e.spend > 0, coalesce(w.spend, 0) / e.spend, NULL) AS spend_ratio,
       CASE WHEN week_start = min(week_start) OVER (PARTITION BY company_id) THEN 'new'
            WHEN w.clicks IS NULL THEN 'stopped'
            WHEN e.clicks IS NULL THEN 'returned'
            ELSE 'kept'
       END AS status
FROM weeks w FULL JOIN earlier e USING (company_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM weeks)
