SELECT id, company_id, group_id, campaign_id FROM final_jobs WHERE NOT deleted
