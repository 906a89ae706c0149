WITH effective AS (
    SELECT *, (deleted, company_id, group_id, campaign_id) AS state FROM job_states
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
boundaries AS (
    SELECT * FROM effective
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
),
periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to FROM boundaries)
SELECT id AS job_id, (row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST))::INT AS version,
       company_id, group_id, campaign_id, changed_at AS valid_from, valid_to
FROM periods
WHERE NOT deleted
