SELECT * FROM all_facts
