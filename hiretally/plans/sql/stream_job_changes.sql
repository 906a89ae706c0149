SELECT id, company_id, group_id, campaign_id, deleted, change_id AS last_change_id FROM final_jobs
