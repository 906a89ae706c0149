WITH lines AS (
    SELECT DISTINCT feed_id, make_timestamp(epoch_us(occurred_at)) AS moment, string_split(line, ',') AS fields
    FROM tracking_feed
    WHERE regexp_full_match(line, '([0-9]+(\.[0-9]+)?)?,[0-9]{0,18},(click|conversion|qualified|unqualified)(,[0-9]{0,18}){3}')
),
parsed AS (
    SELECT coalesce(TRY_CAST(fields[5] AS BIGINT), 0) AS job_id, moment::DATE AS dates, hour(moment)::INT AS hours,
           fields[3] AS kind, coalesce(TRY_CAST(fields[1] AS DOUBLE), 0) AS bid
    FROM lines
)
SELECT job_id, dates, hours, company_id,
       nullif(count(*) FILTER (kind = 'unqualified'), 0) AS disqualified_application,
       nullif(count(*) FILTER (kind = 'qualified'), 0) AS qualified_application,
       nullif(count(*) FILTER (kind = 'conversion'), 0) AS conversion,
       nullif(count(*) FILTER (kind = 'click'), 0) AS clicks,
       sum(bid) FILTER (kind = 'click') AS spend_hour
FROM parsed LEFT JOIN job ON job.id = parsed.job_id
GROUP BY ALL
