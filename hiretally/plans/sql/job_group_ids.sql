SELECT group_id FROM job WHERE group_id IS NOT NULL
